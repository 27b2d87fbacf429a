"""Quality and profiling jobs over the raw encounters, the extracts, the ledger and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import audit as A
from wardflow.operators import quality as Q
from wardflow.operators.clean import std_department
from wardflow.operators.dedup import keep_first_encounter
from wardflow.plans.model import table_patients
from wardflow.plans.inputs import extracts, raw, table
from wardflow.runtime import table_path
from wardflow.schema import RAW_DATA_COLUMNS


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: spark.read.parquet(table_path(folder, name)) for name in ["raw_encounters", "encounter_extracts"]}
    return Q.check_required_columns(spark, tables)


def count_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.count_range_violations(raw(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.missing_profile(raw(spark, folder), RAW_DATA_COLUMNS)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    ex = extracts(spark, folder)
    return Q.duplicate_count({"raw_encounters": (raw(spark, folder), RAW_DATA_COLUMNS),
                              "encounter_extracts": (ex, ex.columns)})


def visits_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return Q.visits_per_patient(raw(spark, folder))


def mean_and_max_visits(spark: SparkSession, folder: str) -> DataFrame:
    return Q.mean_and_max_visits(raw(spark, folder))


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reidentification_risk(table_patients(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = raw(spark, folder)
    return Q.value_counts(r, "department", k=10).unionByName(Q.value_counts(r, "insurance_type"))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(raw(spark, folder), Q.standardized_categoricals())


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dataset_overview(raw(spark, folder), len(RAW_DATA_COLUMNS))


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.constraint_report(table(spark, folder, "warehouse_patients"), table(spark, folder, "warehouse_encounters"))


def generation_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.issue_report(table(spark, folder, "issue_log"))


def approx_distinct_patients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_distinct_by_month(raw(spark, folder))


def charge_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    kept = keep_first_encounter(raw(spark, folder))
    charge = F.abs(F.col("total_charges_usd"))
    return Q.charge_quantiles(kept, std_department("department"), F.when(charge <= 10_000_000, charge))


def pseudonym_collisions(spark: SparkSession, folder: str, salt: str = "") -> DataFrame:
    return Q.pseudonym_collisions(raw(spark, folder), salt=salt)


def ledger_cleaning_recall(spark: SparkSession, folder: str) -> DataFrame:
    return A.ledger_cleaning_recall(raw(spark, folder), table(spark, folder, "issue_log"))
