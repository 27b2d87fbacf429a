import math

import numpy as np
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.operators import faults as Fa
from wardflow.operators import synth as G
from wardflow.plans.inputs import raw


def within(observed, n, p, sds=4):
    return abs(observed - n * p) <= sds * math.sqrt(n * p * (1 - p)) + 1


def test_missing_is_seeded_and_partition_independent(spark, sf001):
    r = raw(spark, sf001)
    _, a = Fa.inject_missing(r.repartition(1))
    _, b = Fa.inject_missing(r.repartition(7))
    rows_a = sorted(tuple(x) for x in a.collect())
    assert rows_a == sorted(tuple(x) for x in b.collect())
    eligible = r.agg(*[F.count(c).alias(c) for c in R.NULL_RATES]).first()
    got = {x["column_name"]: x["n"] for x in a.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c, rate in R.NULL_RATES.items():
        assert within(got.get(c, 0), eligible[c], rate), c


def test_dirty_table_changes_only_logged_cells(spark, tiny):
    r = raw(spark, tiny)
    dirty, ledger = Fa.inject_typos(r)
    logged = {(x["source_line"], x["column_name"]): x["new_value"] for x in ledger.collect()}
    before = {x["source_line"]: x for x in r.collect()}
    for row in dirty.collect():
        for c in ["department", "insurance_type", "gender"]:
            key = (row["source_line"], c)
            if key in logged:
                assert row[c] == logged[key] and row[c] != before[row["source_line"]][c]
            else:
                assert row[c] == before[row["source_line"]][c]


def test_code_errors_always_change(spark, sf001):
    _, ledger = Fa.inject_code_errors(raw(spark, sf001))
    rows = ledger.collect()
    assert rows and all(x["old_value"] != x["new_value"] for x in rows)


def test_exact_counts_for_copies_and_swaps(spark, sf001):
    r = raw(spark, sf001)
    n = r.count()
    table, copies = Fa.inject_duplicates(r)
    c = copies.collect()
    assert len(c) == math.floor(n * R.DUPLICATE_RATE)
    assert len({x["copied_source_line"] for x in c}) == len(c)
    top = r.agg(F.max("source_line")).first()[0]
    assert sorted(x["new_source_line"] for x in c) == list(range(top + 1, top + 1 + len(c)))
    assert table.count() == n + len(c)
    swapped, chosen = Fa.inject_swaps(r)
    ch = chosen.collect()
    k = math.floor(n * R.SWAP_RATE)
    assert len(ch) == k and sum(x["swap_type"] == "dates" for x in ch) == math.ceil(k / 2)
    one = ch[0]["source_line"]
    a = r.where(F.col("source_line") == one).first()
    b = swapped.where(F.col("source_line") == one).first()
    if ch[0]["swap_type"] == "dates":
        assert (b["admit_date"], b["discharge_date"]) == (a["discharge_date"], a["admit_date"])
    else:
        assert (b["first_name"], b["last_name"]) == (a["last_name"], a["first_name"])


def test_shuffle_positions_are_a_permutation(spark, sf001):
    r = raw(spark, sf001)
    pos = Fa.shuffle_rows(r).collect()
    assert sorted(x["position"] for x in pos) == list(range(1, len(pos) + 1))
    lines, places = zip(*((x["source_line"], x["position"]) for x in pos), strict=True)
    ranks = np.argsort(np.argsort(lines))
    assert abs(np.corrcoef(ranks, places)[0, 1]) < 4 / math.sqrt(len(pos))


def test_invalid_values_come_from_their_pools_at_their_rates(spark, sf001):
    r = raw(spark, sf001)
    _, ledger = Fa.inject_invalid_values(r)
    n, found = r.count(), {}
    for x in ledger.collect():
        found.setdefault(x["column_name"], []).append(x["new_value"])
    for c, (rate, pool) in R.INVALID_POOLS.items():
        already = r.where(F.col(c).cast("string").isin([str(v) for v in pool if v is not None]) | F.col(c).isNull()).count()
        assert n * rate - 4 * math.sqrt(n * rate) - 1 - already * rate <= len(found[c]) <= n * rate + 4 * math.sqrt(n * rate) + 1, c
    vitals = sum(len(found[c]) for c in R.IMPOSSIBLE_VITALS)
    assert 0 < vitals and within(vitals, n, R.IMPOSSIBLE_VITAL_RATE, 6)
    for c, pool in R.IMPOSSIBLE_VITALS.items():
        assert {float(v) for v in found[c]} <= set(map(float, pool))


def test_synthesis_laws(spark, sf001):
    r = raw(spark, sf001)
    ents = G.expand_entities(r.select("patient_id").distinct())
    per = ents.groupBy("patient_id").agg(F.count(F.lit(1)).alias("k"), F.max("visit_seq").alias("m")).collect()
    assert all(x["k"] == x["m"] and 1 <= x["k"] <= 4 for x in per)
    assert within(sum(x["k"] == 1 for x in per), len(per), 0.70)
    nums = G.draw_numeric(r).agg(F.min("temperature_draw"), F.max("temperature_draw"), F.avg("temperature_draw"),
                                 F.min("ed_visits_draw"), F.max("ed_visits_draw")).first()
    assert 94 <= nums[0] and nums[1] <= 106 and abs(nums[2] - 98.6) < 0.1 and nums[3] >= 0 and nums[4] <= 20
    follow = G.followup_rows(r).collect()
    assert all(x["readmitted_30day"] == 0 for x in follow)


def test_rank_search_among_crowded_draws(spark, monkeypatch):
    """Made-up draws that share their leading bits or are equal, so several levels are counted."""
    from wardflow.operators import faults

    monkeypatch.setattr(faults, "FEW_ROWS", 3)
    pairs = sorted([(i % 7 * 2.0**-50, i) for i in range(60)] + [(0.5, i) for i in range(60, 70)])
    df = spark.createDataFrame(pairs, "u double, id long")
    ranks = [1, 9, 10, 35, 60, 61, 70]
    assert faults.kth_smallest(df, "u", "id", ranks) == {k: pairs[k - 1] for k in ranks}


def test_lists_hold_each_code_of_the_department_at_its_rate(spark, sf001):
    r, catalog = raw(spark, sf001), spark.read.parquet(f"{sf001}/proc_catalog.parquet")
    codes: dict[str, set] = {}
    for x in catalog.collect():
        codes.setdefault(x["department"], set()).add(x["cpt_code"])
    rows = G.draw_list(r, catalog, cap=99).join(r.select("source_line", F.trim("department").alias("d")), "source_line").collect()
    assert len(rows) == r.count()
    for department, own in codes.items():
        drawn = [x["procedures_draw"] for x in rows if x["d"] == department]
        assert within(sum(map(len, drawn)), len(drawn) * len(own), 0.3), department
        assert all(set(x) <= own and x == sorted(set(x)) for x in drawn)
    assert max(len(x["procedures_draw"]) for x in G.draw_list(r, catalog, p=1.0, cap=2).collect()) == 2
