import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow.operators.quality import MissingColumns
from wardflow.plans.extracts import stream_encounter_extracts, upsert_into
from wardflow.plans.inputs import extracts, raw
from wardflow.streaming.extracts import OUTPUT_COLUMNS, run_extract_stream


def batch_latest(ex):
    """The expected stream result, computed in batch: distinct rows, versions, latest row."""
    d = ex.dropDuplicates()
    w = d.groupBy("patient_id", "admit_date").agg(F.count(F.lit(1)).alias("versions"), F.max("extracted_at").alias("t"))
    return {(x["patient_id"], x["admit_date"]): (x["versions"], x["t"]) for x in w.collect()}


def test_stream_survives_restart(spark, sf001):
    ex = extracts(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing = os.path.join(work, "landing")
    # Two deliveries: the first weeks, then the rest (with the re-delivered rows).
    ex.where("extract_id <= 10").write.parquet(os.path.join(landing, "part1"))
    first = run_extract_stream(spark, landing + "/part1", f"{work}/latest", f"{work}/ckpt")
    assert first.count() > 0
    ex.where("extract_id > 10").write.mode("append").parquet(os.path.join(landing, "part1"))
    # A restart with the same checkpoint only takes the new files.
    out = run_extract_stream(spark, landing + "/part1", f"{work}/latest", f"{work}/ckpt")
    got = {(x["patient_id"], x["admit_date"]): (x["versions"], x["extracted_at"]) for x in out.collect()}
    assert got == batch_latest(ex)


def test_older_updates_are_not_read_after_the_whole_table_was_written(spark, tiny, tmp_path, monkeypatch):
    from wardflow.streaming import extracts as stream

    monkeypatch.setattr(stream, "WHOLE_EVERY", 2)
    ex = extracts(spark, tiny)
    for part in range(5):
        ex.where(F.col("extract_id") % 5 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        out = run_extract_stream(spark, str(tmp_path / "in"), str(tmp_path / "latest"), str(tmp_path / "progress"))
    assert {(x["patient_id"], x["admit_date"]): (x["versions"], x["extracted_at"]) for x in out.collect()} == batch_latest(ex)
    read = {f.split("/latest/")[1].rsplit("/", 1)[0] for f in stream.read_latest(spark, str(tmp_path / "latest")).inputFiles()}
    assert read == {"whole/3", "batches/4"}


def test_upsert_is_idempotent(spark, sf001):
    base, ex = raw(spark, sf001), extracts(spark, sf001)
    table_dir = tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"
    once = upsert_into(spark, base, ex, table_dir)
    rows_once = sorted((x["patient_id"], x["admit_date"], x["origin"], x["extract_id"]) for x in once.collect())
    twice = upsert_into(spark, base, ex, table_dir)
    rows_twice = sorted((x["patient_id"], x["admit_date"], x["origin"], x["extract_id"]) for x in twice.collect())
    assert rows_once == rows_twice
    keys = base.select("patient_id", "admit_date").union(ex.select("patient_id", "admit_date")).distinct().count()
    assert len(rows_once) == keys
    latest = {k: v for k, v in batch_latest(ex).items()}
    for pid, adm, origin, _ in rows_once:
        assert (origin == "extract") == ((pid, adm) in latest)


def test_continuous_stream_matches_batch(spark, tiny):
    from wardflow.streaming.extracts import read_latest, start_extract_stream

    ex = extracts(spark, tiny)
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    ex.write.parquet(f"{work}/landing")
    query = start_extract_stream(spark, f"{work}/landing", f"{work}/latest", f"{work}/ckpt", interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(x["patient_id"], x["admit_date"]): (x["versions"], x["extracted_at"])
           for x in read_latest(spark, f"{work}/latest").collect()}
    assert got == batch_latest(ex)


def test_upsert_rewrites_only_touched_months(spark, sf001):
    base, ex = raw(spark, sf001), extracts(spark, sf001)
    table_dir = tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"
    upsert_into(spark, base, ex.where("extract_id <= 5"), table_dir)

    def files():
        commit = max(int(n) for n in os.listdir(f"{table_dir}/commits"))
        rows = spark.read.parquet(f"{table_dir}/commits/{commit}").collect()
        assert {r["extract_id"] for r in rows} - {None} == set(range(1, commit + 5))
        return {r["month"]: r["run"] for r in rows if r["month"]}

    before = files()
    week = ex.where("extract_id = 6")
    touched = {r[0] for r in week.select(F.substring("admit_date", 1, 7)).distinct().collect()}
    merged = upsert_into(spark, base, ex.where("extract_id <= 6"), table_dir)
    after = files()
    assert {m for m in after if after[m] != before.get(m)} == touched
    assert merged.where(F.col("extract_id") == 6).count() > 0


def test_upsert_keeps_rows_without_a_date_and_survives_a_lost_run(spark, sf001):
    date = F.when(F.col("source_line") % 3 == 0, "").when(F.col("source_line") % 3 == 1, None).otherwise(F.col("admit_date"))
    base = raw(spark, sf001).orderBy("source_line").limit(60).withColumn("admit_date", date)
    ex = extracts(spark, sf001).where("extract_id = 1").limit(20).withColumn("admit_date", F.lit(""))
    table_dir = tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"
    upsert_into(spark, base, ex.limit(0), table_dir)
    # A run that ended before its commit has left files that nothing refers to.
    os.makedirs(f"{table_dir}/files/run=lost/admit_month_key=other")
    os.makedirs(f"{table_dir}/commits/1")
    merged = upsert_into(spark, base, ex, table_dir)
    keys = base.select("patient_id", "admit_date").union(ex.select("patient_id", "admit_date")).distinct()
    assert merged.count() == keys.count()
    assert merged.where("admit_date is null").count() == base.where("admit_date is null").select("patient_id").distinct().count()


def test_stream_reads_a_folder_of_part_files(spark, tiny):
    folder = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    extracts(spark, tiny).repartition(3).write.parquet(f"{folder}/encounter_extracts.parquet")
    rows = {tuple(r) for r in stream_encounter_extracts(spark, folder).select("patient_id", "admit_date", "versions").collect()}
    assert rows and rows == {tuple(r) for r in stream_encounter_extracts(spark, tiny).select("patient_id", "admit_date", "versions").collect()}


def test_stream_counts_rows_that_differ_in_which_value_is_missing(spark, tiny):
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    one = extracts(spark, tiny).limit(1)
    a = one.withColumns({"bmi": F.lit(5.0), "wbc_k_ul": F.lit(None).cast("double")})
    b = one.withColumns({"wbc_k_ul": F.lit(5.0), "bmi": F.lit(None).cast("double")})
    a.union(b).union(a).write.parquet(f"{work}/in")
    assert run_extract_stream(spark, f"{work}/in", f"{work}/latest", f"{work}/ckpt").first()["versions"] == 2


def test_stream_stops_at_a_missing_column_and_handles_no_rows(spark, tiny):
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    extracts(spark, tiny).drop("department").write.parquet(f"{work}/bad")
    with pytest.raises(MissingColumns, match="department"):
        run_extract_stream(spark, f"{work}/bad", f"{work}/latest", f"{work}/ckpt")
    assert not os.path.exists(f"{work}/latest")
    os.makedirs(f"{work}/empty")
    none = run_extract_stream(spark, f"{work}/empty", f"{work}/latest2", f"{work}/ckpt2")
    assert none.columns == OUTPUT_COLUMNS and none.count() == 0
