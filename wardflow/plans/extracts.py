"""Extract jobs: merge weekly extracts into the base table, as a batch upsert or as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import merge as M
from wardflow.plans.inputs import extracts, raw
from wardflow.runtime import finished, run_dir, table_path
from wardflow.schema import RAW_SCHEMA
from wardflow.streaming.alerts import watch_readmissions
from wardflow.streaming.extracts import run_extract_stream


PART = "admit_month_key"


def month_key() -> F.Column:
    """Partition key of the merged table: the month of the admit-date text, or `other` without one."""
    month = F.regexp_extract("admit_date", r"^\d{4}-\d{2}", 0)
    return F.when(month != "", month).otherwise("other")


def read_commit(spark: SparkSession, table_dir: str) -> tuple[int, dict[str, str], set[int]]:
    """The last commit: its number, the run that holds each month, and the extracts applied so far."""
    commits = finished(spark, f"{table_dir}/commits")
    if not commits:
        return -1, {}, set()
    rows = spark.read.parquet(f"{table_dir}/commits/{commits[-1]}").collect()
    return (commits[-1], {r["month"]: r["run"] for r in rows if r["month"] is not None},
            {r["extract_id"] for r in rows if r["extract_id"] is not None})


def read_months(spark: SparkSession, table_dir: str, months: dict[str, str]) -> DataFrame:
    paths = [f"{table_dir}/files/run={run}/{PART}={month}" for month, run in sorted(months.items())]
    schema = M.base_versions(spark.createDataFrame([], RAW_SCHEMA)).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_into(spark: SparkSession, base: DataFrame, new_extracts: DataFrame, table_dir: str) -> DataFrame:
    """Merge extracts not yet applied into the merged table stored under `table_dir`.

    The table is stored by admit month, and a run writes only the months its pending extracts
    touch, so a weekly run costs what the week touched. Files are never replaced: a run writes
    its months to a folder of its own (`files/run=...`) and then one small commit (`commits/<n>`)
    that says which run holds each month and which extracts are applied. A run that is killed
    before its commit leaves the table as it was and can simply be repeated; applied extracts
    are skipped, and applying one again would not change the table. Writes are rebalanced by
    month, so adaptive execution splits a large month over several tasks.
    """
    commit, months, applied = read_commit(spark, table_dir)

    def write_months(rows: DataFrame) -> dict[str, str]:
        run = uuid.uuid4().hex[:12]
        path = f"{table_dir}/files/run={run}"
        keyed = rows.withColumn(PART, month_key())
        keyed.hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        return {r[0]: run for r in spark.read.schema(keyed.schema).parquet(path).select(PART).distinct().collect()}

    def write_commit() -> None:
        rows = [(month, run, None) for month, run in months.items()] + [(None, None, i) for i in sorted(applied)]
        spark.createDataFrame(rows, "month string, run string, extract_id int").coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/commits/{commit}")

    pending = new_extracts.where(~F.col("extract_id").isin(applied)) if applied else new_extracts
    touched = pending.groupBy(month_key().alias("month")).agg(F.collect_set("extract_id").alias("ids")).collect()
    if commit < 0:  # the base and its first extracts are written together
        commit, months = int(bool(touched)), write_months(M.merge_into_base(base, pending))
        applied = {i for r in touched for i in r["ids"]}
        write_commit()
    elif touched:
        current = read_months(spark, table_dir, {r["month"]: months[r["month"]] for r in touched if r["month"] in months})
        months |= write_months(M.upsert_extracts(current, pending))
        applied |= {i for r in touched for i in r["ids"]}
        commit += 1
        write_commit()
    return read_months(spark, table_dir, months)


def upsert_encounter_extracts(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    table_dir = table_dir or f"{run_dir(spark, 'upsert_encounter_extracts')}/encounters"
    return upsert_into(spark, raw(spark, folder), extracts(spark, folder), table_dir).select(*M.MERGED_COLUMNS)


def _extract_files(folder: str) -> str:
    """The extract table as a pattern, since a file stream can't start from a single file; it also matches a folder of files."""
    source = table_path(folder, "encounter_extracts")
    return f"{source[:-1]}[{source[-1]}]"


def stream_encounter_extracts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or run_dir(spark, "stream_encounter_extracts")
    return run_extract_stream(spark, _extract_files(folder), f"{work}/latest", f"{work}/checkpoint")


def stream_readmission_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Patients who are back within 30 days of a discharge, found while the extracts stream in."""
    return watch_readmissions(spark, raw(spark, folder), _extract_files(folder), work or run_dir(spark, "stream_readmission_alerts"))


def list_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The values that weekly extracts corrected in encounters delivered before."""
    return M.list_corrections(raw(spark, folder), extracts(spark, folder))
