"""A third of all rows on one key: results stay exact and the hot key is cut down before the shuffle."""

from pyspark.sql import functions as F

from wardflow.operators.dedup import keep_first_encounter
from wardflow.operators.quality import issue_report, visits_per_patient
from wardflow.schema import RAW_SCHEMA


def skewed_raw(spark, n=30000):
    # Made-up rows: every third row belongs to one placeholder patient on one date.
    hot = F.col("id") % 3 == 0
    cols = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMA.fields}
    cols.update({
        "source_line": (F.lit(n) - F.col("id")).cast("bigint"),
        "patient_id": F.when(hot, F.lit("PT000000000")).otherwise(F.format_string("PT%09d", F.col("id") % 5000 + 1)),
        "admit_date": F.when(hot, F.lit("2020-01-01")).otherwise(F.date_format(F.date_add(F.lit("2019-01-01"), (F.col("id") % 700).cast("int")), "yyyy-MM-dd")),
    })
    return spark.range(n).repartition(8).select(*[cols[f.name].alias(f.name) for f in RAW_SCHEMA.fields])


def test_hot_key_dedup_is_exact_and_limited_map_side(spark):
    df = skewed_raw(spark)
    kept = keep_first_encounter(df)
    hot = kept.where((F.col("patient_id") == "PT000000000") & (F.col("admit_date") == "2020-01-01")).collect()
    expected = df.where((F.col("patient_id") == "PT000000000")).agg(F.min("source_line")).first()[0]
    assert [r["source_line"] for r in hot] == [expected]
    assert kept.count() == df.select("patient_id", "admit_date").distinct().count()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_group_reports(spark):
    df = skewed_raw(spark)
    hist = {r["visits"]: r["patients"] for r in visits_per_patient(df).collect()}
    assert hist[10000] == 1 and sum(v * p for v, p in hist.items()) == 30000
    ledger = df.select(F.col("source_line").alias("row_key"),
                       F.when(F.col("patient_id") == "PT000000000", "hot").otherwise("cold").alias("issue_type"),
                       F.col("admit_date").alias("details"))
    rep = {r["issue_type"]: r for r in issue_report(ledger).collect()}
    assert rep["hot"]["issues"] == 10000 and len(rep["hot"]["examples"]) == 5
    firsts = ledger.where("issue_type = 'hot'").orderBy("row_key").limit(5).collect()
    assert rep["hot"]["examples"] == [r["details"] for r in firsts]


def test_issue_counts_merges_ledgers(spark):
    from wardflow.operators.quality import issue_counts

    a = spark.createDataFrame([(1, "x", "d"), (2, "y", "d")], "row_key bigint, issue_type string, details string")
    b = spark.createDataFrame([(3, "x", "d"), (4, "z", "d"), (5, "x", "d")], "row_key bigint, issue_type string, details string")
    assert [tuple(r) for r in issue_counts(a, b).collect()] == [("x", 3), ("y", 1), ("z", 1)]
    assert [tuple(r) for r in issue_counts(a, b, k=1).collect()] == [("x", 3)]
