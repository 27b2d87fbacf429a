import datetime as dt

from pyspark.sql import functions as F

from wardflow.operators import readmit as A
from wardflow.operators.keys import ids_by_draw, ids_by_row_key

from rows import raw_rows


def visit(line, pid, admit, discharge, flag=0, days=None, dx=None, sec=None, died=0):
    return {"source_line": line, "patient_id": pid, "admit_date": admit, "discharge_date": discharge,
            "readmitted_30day": flag, "days_to_readmission": days, "primary_dx_code": dx,
            "secondary_dx_codes": sec, "inpatient_mortality": died}


def timeline(spark):
    # One patient with gaps 0, 1, 30, 31 days after each discharge, one unparseable date,
    # and a second patient with a single visit.
    return raw_rows(spark, [
        visit(1, "P1", "2020-01-01", "2020-01-05", 1, 1.0, "I10", "E11.9|I50.9"),
        visit(2, "P1", "2020-01-05", "2020-01-06", 1, 1.0, "I10"),
        visit(3, "P1", "2020-01-07", "2020-01-10", 1, 3.0, "E11.9"),
        visit(4, "P1", "2020-02-09", "2020-02-10", 0),
        visit(5, "P1", "2020-03-12", "2020-03-13", 0),
        visit(6, "P1", "Unknown", "2020-03-20", 0),
        visit(7, "P2", "2021-01-01", "2021-01-02", 1, 5.0),
    ])


def test_derive_readmissions(spark):
    out = {r["source_line"]: r for r in A.derive_readmissions(timeline(spark)).collect()}
    assert out[1]["prev_discharge"] is None and out[1]["is_readmission_derived"] is False
    assert [out[i]["days_since_discharge"] for i in (2, 3, 4, 5)] == [0, 1, 30, 31]
    assert [out[i]["is_readmission_derived"] for i in (2, 3, 4, 5, 6)] == [False, True, True, False, False]
    assert out[6]["prev_discharge"] == dt.date(2020, 3, 13)


def test_links_and_linkage(spark):
    links = {r["index_source_line"]: (r["readmission_source_line"], r["gap_days"])
             for r in A.link_index_visits(timeline(spark)).collect()}
    assert links == {2: (3, 1), 3: (4, 30)}
    counts = {r["outcome"]: r["rows"] for r in A.validate_linkage(timeline(spark)).collect()}
    assert counts == {"agree_days_match": 1, "agree_days_differ": 1, "flag_without_readmission": 2,
                      "readmission_without_flag": 0, "neither": 3}
    mix = {r["class"]: (r["pairs"], r["share"]) for r in A.readmission_diagnosis_mix(timeline(spark)).collect()}
    assert mix == {"same": (0, 0.0), "related": (0, 0.0), "other": (2, 1.0)}


def test_ids_are_gapless_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("source_line"))
    a = {r["source_line"]: r["encounter_id"] for r in ids_by_row_key(df.repartition(1), "encounter_id", width=64).collect()}
    b = {r["source_line"]: r["encounter_id"] for r in ids_by_row_key(df.repartition(8), "encounter_id", width=64).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    assert all(a[x] < a[y] for x, y in zip(sorted(a), sorted(a)[1:]))


def test_ids_by_draw_rank_order(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("source_line"), F.rand(7).alias("u"))
    rows = ids_by_draw(df, "u", "pos", buckets=16).collect()
    ordered = sorted(rows, key=lambda r: (r["u"], r["source_line"]))
    assert [r["pos"] for r in ordered] == list(range(1, 2001))


def test_an_empty_payer_counts_as_none(spark):
    # Rows made up for the test; a payer of white space alone stays a group of its own.
    payers = ["", None, " ", " medicare\t", "Medicare"]
    df = raw_rows(spark, [dict(source_line=i, patient_id=f"PT{i}", admit_date="2024-01-01", discharge_date="2024-01-03", insurance_type=p)
                          for i, p in enumerate(payers)])
    found = {r["insurance_type"]: r["encounters"] for r in A.rate_by_payer_derived(df).collect()}
    assert found == {None: 2, "": 1, "Medicare": 2}
