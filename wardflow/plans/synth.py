"""Synthesis jobs: rows and columns drawn from parameter tables for the raw encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import synth as G
from wardflow.plans.inputs import raw, table
from wardflow.runtime import run_dir

SEED = 42


def expand_entities(spark: SparkSession, folder: str) -> DataFrame:
    return G.expand_entities(raw(spark, folder).select("patient_id").distinct(), SEED)


def draw_category(spark: SparkSession, folder: str) -> DataFrame:
    return G.draw_category(raw(spark, folder), table(spark, folder, "dx_catalog"), SEED)


def draw_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return G.draw_numeric(raw(spark, folder), SEED)


def draw_list(spark: SparkSession, folder: str) -> DataFrame:
    return G.draw_list(raw(spark, folder), table(spark, folder, "proc_catalog"), SEED)


def add_followup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up rows of flagged encounters; also writes the table with them appended."""
    r = raw(spark, folder)
    out = run_dir(spark, "add_followup_rows")
    rows = G.followup_rows(r)
    rows.write.mode("overwrite").parquet(f"{out}/followups.parquet")
    stored = spark.read.parquet(f"{out}/followups.parquet")
    G.append_followups(r, stored).write.mode("overwrite").parquet(f"{out}/table.parquet")
    return stored
