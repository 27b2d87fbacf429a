"""Cleaning jobs: the single-rule views and the whole clean-and-write job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.hashing import PSEUDONYM_LENGTH, pseudonym
from wardflow.functions.text import blank_to_null
from wardflow.operators import audit
from wardflow.operators import clean as C
from wardflow.operators.audit import cleaning_audit as audit_rules
from wardflow.operators.codes import comorbidity_pairs as pair_codes
from wardflow.operators.codes import repair_diagnosis_codes as repair_codes
from wardflow.operators.dedup import dedup_exact, keep_first_encounter
from wardflow.operators.quality import require_columns
from wardflow.operators.release import people, release_rows
from wardflow.operators.repair import repair_encounters as repair_rows
from wardflow.plans.inputs import raw, table
from wardflow.runtime import run_dir, table_path
from wardflow.schema import LAB_COLUMNS, VITAL_COLUMNS
from wardflow.sources.encounters import read_raw_csv, read_raw_encounters
from wardflow.sources.sinks import write_csv, write_parquet

log = logging.getLogger(__name__)

PREVIEW_ROWS = 1000


def read_raw_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw encounters with the fixed schema; missing-value tokens become nulls."""
    return read_raw_encounters(spark, table_path(folder, "raw_encounters"))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder)
    return df.withColumns({f.name: blank_to_null(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, T.StringType)})


def dedup_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_exact(raw(spark, folder))


def dedup_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return keep_first_encounter(raw(spark, folder))


def standardize_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    return C.standardize_categoricals(raw(spark, folder)).select("source_line", "department", "gender", "insurance_type")


def parse_dates_stay_age(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_dates_stay_age(raw(spark, folder)).select(
        "source_line", "admit_date", "discharge_date", "length_of_stay_days", "age", "birth_year")


def clean_vitals_labs(spark: SparkSession, folder: str) -> DataFrame:
    return C.null_out_of_range(raw(spark, folder)).select("source_line", *VITAL_COLUMNS, *LAB_COLUMNS)


def clean_charges(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_charges(raw(spark, folder)).select("source_line", "total_charges_usd", "charge_sign_corrected")


def clean_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_satisfaction(raw(spark, folder)).select("source_line", "patient_satisfaction_score")


def validate_zip(spark: SparkSession, folder: str) -> DataFrame:
    return C.validate_zip(raw(spark, folder)).select("source_line", "zip_code")


def clean_outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_outcome_flags(raw(spark, folder)).select(
        "source_line", "readmitted_30day", "days_to_readmission", "readmission_days_missing",
        "inpatient_mortality", "discharge_disposition")


def clean_ed_visits(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_ed_visits(raw(spark, folder)).select("source_line", "ed_visits_past_6mo")


def pseudonymize_patients(spark: SparkSession, folder: str, length: int = PSEUDONYM_LENGTH, salt: str = "") -> DataFrame:
    return raw(spark, folder).select("source_line", pseudonym("patient_id", length, salt).alias("research_id"))


def write_clean(clean: DataFrame, out_dir: str) -> str:
    """Write the clean table as Parquet and as header CSV; returns the Parquet path."""
    parquet_path = f"{out_dir}/clean_encounters.parquet"
    write_parquet(clean, parquet_path)
    # The CSV is written from the stored Parquet so the cleaning runs once.
    spark = clean.sparkSession
    write_csv(spark.read.parquet(parquet_path), f"{out_dir}/clean_encounters.csv")
    return parquet_path


def clean_encounters(spark: SparkSession, folder: str, out_dir: str | None = None, length: int = PSEUDONYM_LENGTH, salt: str = "") -> DataFrame:
    """Whole cleaning job: check required columns, deduplicate, clean, de-identify, write.

    Stops before writing if a required column is missing. Writes the clean table as
    Parquet and CSV (neither holds patient_id, names or birth date), logs how many values
    each rule changed, and returns the written table. The rules' changes are counted while the
    table is written. `length` and `salt` are those of the patients' pseudonyms.
    """
    source = spark.read.parquet(table_path(folder, "raw_encounters"))
    require_columns({"raw_encounters": source})
    raw_df = raw(spark, folder)
    out_dir = out_dir or run_dir(spark, "clean_encounters")
    # Models can't be applied in a session that has observed a table, so the table is written in one of its own.
    kept, changes = audit.observe_rules(keep_first_encounter(raw(spark.newSession(), folder)))
    path = write_clean(C.clean_rows(kept, length=length, salt=salt), out_dir)
    audit.audit_report(raw_df, changes.get).write.mode("overwrite").parquet(f"{out_dir}/cleaning_audit.parquet")
    for row in spark.read.parquet(f"{out_dir}/cleaning_audit.parquet").orderBy("step", "column_name").collect():
        log.info("rule %s on %s changed %d values", row["rule"], row["column_name"], row["changed"])
    return spark.read.parquet(path)


def clean_csv_delivery(spark: SparkSession, path: str, out_dir: str | None = None, length: int = PSEUDONYM_LENGTH, salt: str = "") -> DataFrame:
    """The cleaning job for encounters delivered as header CSV files under `path`.

    The first row of an encounter is the first in file order. Stops before cleaning if a file
    lacks a required column. Writes the clean table as Parquet and CSV and returns it.
    """
    clean = C.clean_rows(keep_first_encounter(read_raw_csv(spark, path)), length=length, salt=salt).drop("source_line")
    return spark.read.parquet(write_clean(clean, out_dir or run_dir(spark, "clean_csv_delivery")))


def clean_preview(spark: SparkSession, folder: str, out_dir: str | None = None, n: int = PREVIEW_ROWS) -> DataFrame:
    """Preview run: the first n cleaned rows in source order, written as header CSV."""
    source = spark.read.parquet(table_path(folder, "raw_encounters"))
    require_columns({"raw_encounters": source})
    out_dir = out_dir or run_dir(spark, "clean_preview")
    preview = C.clean_encounters(raw(spark, folder)).orderBy("source_line").limit(n)
    write_csv(preview, f"{out_dir}/clean_preview.csv")
    return preview


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_rules(raw(spark, folder))


def find_remaining_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Faults that are still in the cleaned encounters, for analysts to look at first."""
    return audit.find_remaining_issues(raw(spark, folder))


def repair_diagnosis_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Primary diagnosis codes that aren't in the catalog, repaired where only one code fits."""
    return repair_codes(keep_first_encounter(raw(spark, folder)), table(spark, folder, "dx_catalog"))


def comorbidity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pair_codes(keep_first_encounter(raw(spark, folder)))


def repair_encounters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean encounter table with repaired dates, codes and charges, and return these columns."""
    path = f"{out_dir or run_dir(spark, 'repair_encounters')}/repaired_encounters.parquet"
    kept = keep_first_encounter(raw(spark, folder))
    repair_rows(kept, table(spark, folder, "dx_catalog"), table(spark, folder, "proc_catalog")).write.parquet(path)
    stored = spark.read.parquet(path)
    flags = [c for c in stored.columns if c.endswith("_repaired")]
    for name, n in stored.agg(*[F.count_if(c).alias(c) for c in flags]).first().asDict().items():
        log.info("%s in %d encounters", name, n)
    return stored.select("source_line", "admit_date", "discharge_date", "length_of_stay_days", "primary_dx_code", "total_charges_usd")


def safe_harbor_release(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write a table that may leave the hospital to `<out_dir>/release` and return its rows with their source_line.

    Rows are written in random order. Which patient a name stands for is kept apart, in a folder
    of the job's own, and is never written to `out_dir`.
    """
    own, kept = run_dir(spark, "safe_harbor_release"), keep_first_encounter(raw(spark, folder))
    people(kept).write.parquet(f"{own}/people")
    rows = release_rows(kept, spark.read.parquet(f"{own}/people"))
    rows.withColumn("draw", F.uuid()).write.parquet(f"{own}/rows")
    stored = spark.read.parquet(f"{own}/rows")
    stored.orderBy("draw").drop("draw", "source_line").write.parquet(f"{out_dir or own}/release")
    return stored.drop("draw")
