"""Queries without an exact SQL statement, checked against brute-force computations and laws."""

import math

from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.operators import faults as Fa
from wardflow.operators import synth as G
from wardflow.operators.audit import cleaning_audit
from wardflow.plans import faults, quality
from wardflow.plans.inputs import raw, table


def test_approx_distinct_within_tolerance(spark, sf001):
    got = {r["admit_month"]: r["approx_patients"] for r in quality.approx_distinct_patients_by_month(spark, sf001).collect()}
    r = raw(spark, sf001)
    month = F.when(F.col("admit_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.date_format(F.try_to_date("admit_date", "yyyy-MM-dd"), "yyyy-MM"))
    exact = {x["m"]: x["n"] for x in r.groupBy(month.alias("m")).agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n, m
        else:
            assert abs(got[m] - n) <= 0.05 * n, m


def test_charge_quantiles_rank_error(spark, sf001):
    out = {r["department"]: r for r in quality.charge_quantiles_by_department(spark, sf001).collect()}
    from wardflow.operators.clean import std_department
    from wardflow.operators.dedup import keep_first_encounter
    kept = keep_first_encounter(raw(spark, sf001))
    charge = F.abs("total_charges_usd")
    values = {}
    for x in kept.select(std_department("department").alias("d"), F.when(charge <= 1e7, charge).alias("c")).collect():
        values.setdefault(x["d"], [])
        if x["c"] is not None:
            values[x["d"]].append(x["c"])
    assert set(out) == set(values)
    for d, vals in values.items():
        vals.sort()
        row = out[d]
        assert row["charges"] == len(vals)
        if not vals:
            assert row["p50"] is None
            continue
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert v in vals
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * len(vals)), (d, name)


def test_draw_category_and_list_laws(spark, sf001):
    r = raw(spark, sf001)
    cat = table(spark, sf001, "dx_catalog")
    drawn = G.draw_category(r, cat).join(r.select("source_line", "primary_dx_code"), "source_line") \
             .join(cat.select(F.col("dx_code").alias("primary_dx_code"), "departments"), "primary_dx_code", "left")
    rows = drawn.collect()
    n = len(rows)
    for payer, w in R.PAYER_WEIGHTS.items():
        k = sum(x["payer_draw"] == payer for x in rows)
        assert abs(k - n * w) <= 4 * math.sqrt(n * w * (1 - w)) + 1, payer
    assert all((x["department_draw"] is None) == (x["departments"] is None) for x in rows)
    assert all(x["department_draw"] in x["departments"] for x in rows if x["departments"])
    procs = table(spark, sf001, "proc_catalog")
    lists = G.draw_list(r, procs).collect()
    by_dept = {}
    for p in procs.collect():
        by_dept.setdefault(p["department"], set()).add(p["cpt_code"])
    dept = {x["source_line"]: x["d"] for x in r.select("source_line", F.regexp_replace("department", r"(?U)^\s+|\s+$", "").alias("d")).collect()}
    for x in lists:
        codes = x["procedures_draw"]
        assert codes == sorted(set(codes)) and len(codes) <= 5
        assert set(codes) <= by_dept.get(dept[x["source_line"]], set())


def test_interval_amount_and_invalid_faults(spark, sf001):
    r = raw(spark, sf001)
    n = r.count()
    _, ledger = Fa.inject_interval_errors(r)
    rows = ledger.collect()
    stays = [float(x["new_value"]) for x in rows if x["column_name"] == "length_of_stay_days"]
    assert stays and all(30 <= s <= 120 and s == int(s) for s in stays)
    _, amounts = Fa.inject_amount_errors(r)
    eligible = r.where(F.col("total_charges_usd").isNotNull() & (F.col("total_charges_usd") != 0)).count()
    p = 1 - (1 - R.CHARGE_TIMES_100_RATE) * (1 - R.NEGATIVE_CHARGE_RATE)
    k = amounts.count()
    assert abs(k - eligible * p) <= 4 * math.sqrt(eligible * p * (1 - p)) + 1
    _, invalid = Fa.inject_invalid_values(r)
    per = {x["column_name"]: x["n"] for x in invalid.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c, (rate, _) in R.INVALID_POOLS.items():
        assert per.get(c, 0) <= n * rate + 4 * math.sqrt(n * rate) + 1, c


def test_dirty_job_counts(spark, tiny):
    counts = {x["issue_type"]: x["cells"] for x in faults.dirty_encounters_with_ledger(spark, tiny).collect()}
    n = raw(spark, tiny).count()
    copies = math.floor(n * R.DUPLICATE_RATE)
    assert counts.get("duplicate_row", 0) == copies
    swaps = math.floor((n + copies) * R.SWAP_RATE)
    assert counts.get("swapped_dates", 0) + counts.get("swapped_names", 0) == swaps
    assert counts.get("swapped_dates", 0) == math.ceil(swaps / 2)
    assert "missing_patient_satisfaction_score" not in counts


def test_audit_and_recall_are_consistent(spark, sf001):
    audit = {(x["rule"], x["column_name"]): x["changed"] for x in cleaning_audit(raw(spark, sf001)).collect()}
    from wardflow.operators.dedup import keep_first_encounter
    kept = keep_first_encounter(raw(spark, sf001).withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in ["patient_id", "admit_date"]}))
    lo, hi = R.CLEAN_BOUNDS["bmi"]
    assert audit[("null_out_of_range", "bmi")] == kept.where(F.col("bmi").isNotNull() & ~F.col("bmi").between(lo, hi)).count()
    assert audit[("fix_charge_sign", "total_charges_usd")] == kept.where(F.col("total_charges_usd") < 0).count()
    r = raw(spark, sf001)
    data = [c for c in r.columns if c != "source_line"]
    assert audit[("dedup_exact", "*")] == r.count() - r.select(*data).distinct().count()
    assert audit[("dedup_keep_first", "patient_id, admit_date")] == (
        r.select(*data).distinct().count() - r.select("patient_id", "admit_date").distinct().count())
    recall = quality.ledger_cleaning_recall(spark, sf001).collect()
    for x in recall:
        assert x["logged"] == x["row_removed"] + x["nulled"] + x["repaired"] + x["missed"]
    assert sum(x["logged"] for x in recall) == table(spark, sf001, "issue_log").count()


def test_model_constraints_and_calibration(spark, sf001):
    from wardflow.plans import model, readmissions

    report = {r["constraint_name"]: r["violations"] for r in model.model_constraint_report(spark, sf001).collect()}
    assert len(report) == 13
    # Keys are generated and every child row comes from the same keyed frame.
    assert report["pk_patients"] == 0 and report["pk_encounters"] == 0
    assert all(v == 0 for k, v in report.items() if k.startswith("fk_"))
    from wardflow.operators.dedup import keep_first_encounter
    kept = keep_first_encounter(raw(spark, sf001))
    blank_dept = kept.where(F.col("department").isNull() | (F.col("department") == "")).count()
    assert report["ck_encounters_department"] == blank_dept
    cal = readmissions.risk_calibration(spark, sf001).collect()
    assert sum(r["encounters"] for r in cal) == kept.count()
    assert all(r["risk_band"] <= r["mean_predicted"] < r["risk_band"] + 0.05 + 1e-9 for r in cal)


def test_cleaning_counts_its_changes_while_it_writes(spark, tiny, tmp_path):
    from wardflow.plans import cleaning, scoring

    cleaning.clean_encounters(spark, tiny, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "cleaning_audit.parquet")).collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, cleaning_audit(raw(spark, tiny)).collect()))
    assert sum(r["changed"] for r in stored) > 0
    assert scoring.train_readmission_model(spark, tiny).count() > 0  # the session can still apply models


def test_short_pseudonyms_merge_patients(spark, tiny, tmp_path):
    from wardflow.operators.quality import pseudonym_collisions
    from wardflow.plans import cleaning

    df = spark.createDataFrame([(f"PT{i}",) for i in range(20)] * 2 + [(None,)], "patient_id string")  # made up
    one, long = pseudonym_collisions(df, [1, 12]).orderBy("length").collect()
    assert one["patients"] == long["patients"] == long["pseudonyms"] == 20 and one["pseudonyms"] <= 16
    assert one["merged_patients"] >= 8 and one["largest_group"] >= 2 and (long["merged_patients"], long["largest_group"]) == (0, 1)
    assert [tuple(r) for r in pseudonym_collisions(df.limit(0), [4]).collect()] == [(4, 0, 0, 0, 0)]
    plain = pseudonym_collisions(df, [2]).first()
    assert any(pseudonym_collisions(df, [2], salt).first() != plain for salt in "abcd")
    ids = {r[0] for r in cleaning.clean_encounters(spark, tiny, str(tmp_path), length=20, salt="s").select("research_id").collect()}
    assert {len(i) for i in ids} == {20} and ids == {r[0] for r in cleaning.pseudonymize_patients(spark, tiny, 20, "s").select("research_id").collect()}


def test_planted_faults_are_in_the_written_table(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(faults, "run_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(faults, "ROWS_PER_FILE", 300)
    faults.dirty_encounters_with_ledger(spark, tiny)
    before = {r["source_line"]: r for r in raw(spark, tiny).collect()}
    dirty = spark.read.parquet(str(tmp_path / "dirty_encounters.parquet")).collect()
    assert [r["row_order"] for r in dirty] != sorted(r["source_line"] for r in dirty)
    assert sorted(r["row_order"] for r in dirty) == list(range(1, len(dirty) + 1))
    after = {r["source_line"]: r for r in dirty}
    ledger = spark.read.parquet(str(tmp_path / "ledger.parquet")).collect()
    copies = {r["row_key"]: int(r["details"].split()[-1]) for r in ledger if r["issue_type"] == "duplicate_row"}
    assert len(after) == len(dirty) == len(before) + len(copies) and set(after) == set(before) | set(copies)
    swapped = {r["row_key"]: r for r in ledger if r["issue_type"].startswith("swapped")}
    for key, row in after.items():
        old = before[copies.get(key, key)]
        a, b = ("admit_date", "discharge_date") if key in swapped and swapped[key]["issue_type"] == "swapped_dates" else ("first_name", "last_name")
        if key in swapped:
            assert (row[a], row[b]) == (old[b], old[a]) and swapped[key]["details"] == f"{a} {old[a] or 'null'}, {b} {old[b] or 'null'}"
        else:
            assert (row[a], row[b], row["admit_date"]) == (old[a], old[b], old["admit_date"])
    for r in ledger:
        if r["issue_type"].startswith(("missing_", "empty_")):
            column = r["issue_type"].split("_", 1)[1]
            assert after[r["row_key"]][column] in (None, "") and str(before[r["row_key"]][column]) == r["details"]
