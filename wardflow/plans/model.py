"""Six-table model jobs: surrogate keys, the tables, their join and the replace-all load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import model as M
from wardflow.operators.dedup import keep_first_encounter
from wardflow.operators.keys import staged_ids
from wardflow.operators.quality import model_constraint_report as constraint_report
from wardflow.operators.quality import require_columns
from wardflow.plans.inputs import raw
from wardflow.runtime import run_dir, table_path
from wardflow.schema import LAB_COLUMNS, VITAL_COLUMNS
from wardflow.sources.buckets import buckets_for, replace_bucketed
from wardflow.sources.sinks import count_tables


def _keyed(spark: SparkSession, folder: str, columns: Sequence[str] = M.MODEL_COLUMNS) -> DataFrame:
    return M.keyed_clean(raw(spark, folder), f"{run_dir(spark, 'keyed_clean')}/rows", columns)


def assign_encounter_ids(spark: SparkSession, folder: str) -> DataFrame:
    kept = keep_first_encounter(raw(spark, folder)).select("source_line")
    return staged_ids(kept, f"{run_dir(spark, 'assign_encounter_ids')}/rows", "encounter_id")


def table_patients(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_patients(_keyed(spark, folder, M.PATIENT_COLUMNS))


def table_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_encounters(_keyed(spark, folder, M.ENCOUNTER_COLUMNS))


def table_vitals(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_vitals(_keyed(spark, folder, VITAL_COLUMNS))


def table_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_lab_results(_keyed(spark, folder, LAB_COLUMNS))


def table_encounter_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_encounter_outcomes(_keyed(spark, folder, M.OUTCOME_COLUMNS))


def table_ed_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_ed_utilization(_keyed(spark, folder, ["research_id", "ed_visits_past_6mo"]))


def store_model(keyed: DataFrame, target: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Replace the six tables under `target` by those of the keyed clean rows, in buckets by encounter_id."""
    return replace_bucketed(M.encounter_model(keyed), target, "encounter_id", buckets or buckets_for(keyed.count()))


def join_encounter_model(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Store the six tables in buckets and join them back into the wide view."""
    return M.join_encounter_model(store_model(_keyed(spark, folder), f"{run_dir(spark, 'join_encounter_model')}/model", buckets))


def normalize_encounter_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean raw encounters and replace the six model tables under `target`; row count per table.

    Fails before writing if a required column is missing. The keyed clean frame is written
    once to the shared folder, which cuts the lineage, and each table is projected from it.
    """
    require_columns({"raw_encounters": spark.read.parquet(table_path(folder, "raw_encounters"))})
    return count_tables(store_model(_keyed(spark, folder), target or f"{run_dir(spark, 'normalize_encounter_model')}/model"))


def model_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Declared keys and limits of the six-table model, checked on the tables built from the
    raw encounters; one row per constraint with its violation count."""
    return constraint_report(M.encounter_model(_keyed(spark, folder)))
