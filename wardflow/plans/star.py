"""Star-schema jobs: coercion, dimensions, key lookups, facts and the appending load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import star as S
from wardflow.operators.keys import staged_ids
from wardflow.plans.inputs import raw, table
from wardflow.runtime import run_dir
from wardflow.schema import RAW_SCHEMA
from wardflow.sources.encounters import read_inferred_csv
from wardflow.sources.loads import Load, committed, read_loaded
from wardflow.sources.sinks import count_tables

log = logging.getLogger(__name__)


def coerce_for_load(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["age", "visit_number", "length_of_stay_days", "days_to_readmission", "bp_systolic", "bp_diastolic",
            "gender", "race_ethnicity", "state", "insurance_type", "department", "zip_code"]
    return S.coerce_for_load(raw(spark, folder).select("source_line", *cols))


def dim_patients(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_patients(raw(spark, folder))


def attach_fingerprint_id(spark: SparkSession, folder: str) -> DataFrame:
    r = raw(spark, folder)
    return S.attach_fingerprint_id(r, S.fingerprints(r))


def lookup_patient_id(spark: SparkSession, folder: str) -> DataFrame:
    r = raw(spark, folder)
    return S.lookup_patient_id(r, S.dim_patients(r))


def fact_encounters(spark: SparkSession, folder: str) -> DataFrame:
    r = raw(spark, folder)
    return S.fact_encounters(r, S.dim_patients(r))


def split_codes(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_codes(raw(spark, folder))


def dim_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_diagnoses(S.encounter_keys(raw(spark, folder)))


def dim_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_procedures(S.encounter_keys(raw(spark, folder)))


def dim_vitals(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_vitals(S.encounter_keys(raw(spark, folder)))


STAR_TABLES = ["dim_patients", "fact_encounters", "dim_diagnoses", "dim_procedures", "dim_vitals"]


def load_star(spark: SparkSession, raw_df: DataFrame, warehouse: str, label: str | None = None, numbered: bool = False) -> dict[str, DataFrame]:
    """Append one load of raw rows to the star tables under `warehouse` and return all tables.

    New patient keys and encounter ids start above the stored maxima; parents are written
    before children. Fact rows look patients up over all stored dimension rows. All five tables
    change at once, so a load that is killed can be repeated. A load whose `label` is there
    already is left out. `numbered` tells that source_line counts the rows from 1 without gaps, as
    in rows read from CSV: encounter ids then follow from it, and no row is shuffled to get one.
    """
    stored = read_loaded(spark, warehouse, STAR_TABLES)
    if label is not None and label in committed(spark, warehouse).values():
        return stored
    max_pk = stored["dim_patients"].agg(F.coalesce(F.max("patient_key"), F.lit(0)).alias("m")).first()["m"]
    max_enc = stored["fact_encounters"].agg(F.coalesce(F.max("encounter_id"), F.lit(0)).alias("m")).first()["m"]

    load, stage = Load(spark, warehouse), f"{run_dir(spark, 'star_stage')}/keyed"
    if numbered:
        raw_df.select(*dict.fromkeys([*S.ENCOUNTER_COLUMNS, *S.FINGERPRINT])).write.parquet(stage)
        raw_df = spark.read.parquet(stage)
    new_patients = S.dim_patients(raw_df).withColumn("patient_key", F.col("patient_key") + F.lit(max_pk))
    new_patients = load.append("dim_patients", conform(new_patients, stored["dim_patients"]))
    if numbered:
        keyed = raw_df.withColumn("encounter_id", F.col("source_line") + F.lit(max_enc))
    else:
        keyed = staged_ids(raw_df.select(*S.ENCOUNTER_COLUMNS), stage, "encounter_id", start=max_enc + 1)
    load.append("fact_encounters", conform(S.keyed_facts(keyed, stored["dim_patients"].unionByName(new_patients)), stored["fact_encounters"]))
    for name, rows in [("dim_diagnoses", S.dim_diagnoses(keyed)), ("dim_procedures", S.dim_procedures(keyed)), ("dim_vitals", S.dim_vitals(keyed))]:
        load.append(name, conform(rows, stored[name]))
    load.commit(label)
    return read_loaded(spark, warehouse, STAR_TABLES)


def open_warehouse(spark: SparkSession, warehouse: str, patients: DataFrame, encounters: DataFrame) -> None:
    """Create the star tables if `warehouse` has none: patients and facts from stored rows, the
    child tables empty. Stays are stored with their fraction."""
    if committed(spark, warehouse):
        return
    keyed = S.encounter_keys(spark.createDataFrame([], RAW_SCHEMA))
    load = Load(spark, warehouse)
    load.append("dim_patients", patients)
    load.append("fact_encounters", encounters.withColumn("length_of_stay_days", F.col("length_of_stay_days").cast("double")))
    for name, rows in [("dim_diagnoses", S.dim_diagnoses(keyed)), ("dim_procedures", S.dim_procedures(keyed)), ("dim_vitals", S.dim_vitals(keyed))]:
        load.append(name, rows)
    load.commit()


def conform(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Cast new rows to the stored table's column types, so appended files share one schema."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in stored.schema.fields])


def load_star_schema(spark: SparkSession, folder: str, warehouse: str | None = None, label: str | None = None) -> DataFrame:
    """Append raw encounters to a warehouse, which at first holds the stored patient and encounter
    rows; returns the row count of every star table after loading."""
    warehouse = warehouse or f"{run_dir(spark, 'load_star_schema')}/warehouse"
    open_warehouse(spark, warehouse, table(spark, folder, "warehouse_patients"),
                   table(spark, folder, "warehouse_encounters"))
    return count_tables(load_star(spark, raw(spark, folder), warehouse, label))


def load_cleaned_csv(spark: SparkSession, path: str, warehouse: str) -> dict[str, DataFrame]:
    """Fill a new warehouse from the cleaning job's CSV files, whose column types are found from their rows."""
    rows, none = read_inferred_csv(spark, path), spark.createDataFrame([], RAW_SCHEMA)
    patients = S.dim_patients(none)
    open_warehouse(spark, warehouse, patients, S.fact_encounters(none, patients))
    tables = load_star(spark, rows, warehouse, numbered=True)
    for row in count_tables(tables).collect():
        log.info("%s has %d rows", row["table_name"], row["rows"])
    return tables


def encounter_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Each stored encounter with its patient's ZIP code and how many diagnoses and procedures it has."""
    def count(name: str, column: str) -> DataFrame:
        return tables[name].groupBy("encounter_id").agg(F.count(F.lit(1)).alias(column))

    facts = tables["fact_encounters"].join(tables["dim_patients"].select("patient_key", "zip_code"), "patient_key", "left")
    facts = facts.join(count("dim_diagnoses", "diagnoses"), "encounter_id", "left").join(count("dim_procedures", "procedures"), "encounter_id", "left")
    return facts.select("encounter_id", "patient_key", "zip_code", "admit_date", "department", "primary_dx_code", "total_charges_usd",
                        F.coalesce("diagnoses", F.lit(0)).alias("diagnoses"), F.coalesce("procedures", F.lit(0)).alias("procedures"))
