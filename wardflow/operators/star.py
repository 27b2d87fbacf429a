"""Star-schema loading: load coercions, patient fingerprints, key lookups, facts and children."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_iso_date
from wardflow.functions.text import col_, split_list, strip_ws, whitespace_to_null
from wardflow.operators.keys import ids_by_row_key

FINGERPRINT = ["age", "gender", "race_ethnicity", "state", "zip_code", "insurance_type", "visit_number"]
LOOKUP = ["age", "gender", "insurance_type", "zip_code"]
#: What the facts and their child tables are made from.
ENCOUNTER_COLUMNS = [
    "source_line", *LOOKUP, "admit_date", "discharge_date", "length_of_stay_days", "department", "admit_type", "primary_dx_code",
    "primary_dx_description", "total_charges_usd", "discharge_disposition", "readmitted_30day", "days_to_readmission", "inpatient_mortality",
    "secondary_dx_codes", "procedure_codes", "bp_systolic", "bp_diastolic", "o2_saturation_pct", "bmi", "creatinine_mg_dl", "hba1c_pct",
]
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TEXT_COLUMNS = ["gender", "race_ethnicity", "state", "insurance_type", "department"]
INT_COLUMNS = ["age", "visit_number", "length_of_stay_days", "days_to_readmission", "bp_systolic", "bp_diastolic"]


def to_int(c: str | Column) -> Column:
    """Truncate toward zero to an integer (through double, so '65.7' and 65.7 give 65)."""
    v = col_(c).try_cast("double")
    return F.when(~F.isnan(v), v).try_cast("int")


def load_zip(c: str | Column = "zip_code", width: int = 5) -> Column:
    """Whitespace-only to null; a numeric value becomes its integer part zero-padded to `width`."""
    s = strip_ws(whitespace_to_null(c))
    num = F.when(s.rlike(NUMBER), s).try_cast("double")  # the cast alone also takes 60614F
    num = F.when(~F.isnan(num) & (F.abs(num) < 1e18), num)
    text = num.try_cast("long").cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def coerce_lookup(c: str) -> Column:
    """A lookup column as loaded: truncated age, text with whitespace-only as null, padded ZIP."""
    if c == "age":
        return to_int(c)
    if c == "zip_code":
        return load_zip(c)
    return whitespace_to_null(c)


def coerce_for_load(df: DataFrame) -> DataFrame:
    """Load types: whitespace-only text to null (other text untrimmed), integers truncated, ZIPs padded."""
    exprs = {c: whitespace_to_null(c) for c in TEXT_COLUMNS if c in df.columns}
    exprs.update({c: to_int(c) for c in INT_COLUMNS if c in df.columns})
    if "zip_code" in df.columns:
        exprs["zip_code"] = load_zip("zip_code")
    return df.withColumns(exprs)


def fingerprints(raw: DataFrame) -> DataFrame:
    """Distinct raw 7-tuples numbered 1..D by the smallest source_line holding each.

    Grouping treats null as equal to null, and the partial aggregation collapses a tuple
    shared by many rows on the map side.
    """
    first = raw.groupBy(*FINGERPRINT).agg(F.min("source_line").alias("_first_line"))
    return ids_by_row_key(first, "patient_key", key="_first_line").drop("_first_line")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join where null keys match each other; Spark still hash-partitions on the keys."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def attach_fingerprint_id(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """source_line and the key of the row's exact 7-column fingerprint."""
    return null_safe_join(raw.select("source_line", *FINGERPRINT), dim.select(*FINGERPRINT, F.col("patient_key").alias("fingerprint_id")),
                          FINGERPRINT, "left").select("source_line", "fingerprint_id")


def dim_patients(raw: DataFrame) -> DataFrame:
    """Patient dimension rows: one per fingerprint, values coerced for loading."""
    fp = fingerprints(raw)
    return coerce_for_load(fp).select(
        "patient_key", "age", "gender", "race_ethnicity", "state", "zip_code", "insurance_type",
        F.col("visit_number").alias("visits_in_dataset"))


def lookup_table(dim: DataFrame) -> DataFrame:
    """Highest patient_key per coerced (age, gender, insurance_type, zip_code)."""
    return dim.groupBy(*LOOKUP).agg(F.max("patient_key").alias("patient_key"))


def lookup_patient_id(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """source_line and the highest patient key whose coerced lookup columns equal the row's."""
    rows = raw.select("source_line", *[coerce_lookup(c).alias(c) for c in LOOKUP])
    return null_safe_join(rows, lookup_table(dim), LOOKUP, "left").select("source_line", "patient_key")


def fact_encounters(raw: DataFrame, dim: DataFrame, start: int | Column = 1) -> DataFrame:
    """Fact rows with generated encounter ids (file order), looked-up patients and flags 0 for null.

    `dim` holds coerced patient rows (patient_key and the lookup columns); the highest key
    matching the row's coerced (age, gender, insurance_type, zip_code) wins.
    """
    return keyed_facts(encounter_keys(raw, start), dim)


def keyed_facts(keyed: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows of encounters that have their `encounter_id`."""
    rows = keyed.select("*", *[coerce_lookup(c).alias(f"_lk_{c}") for c in LOOKUP])
    table = lookup_table(dim).select("patient_key", *[F.col(c).alias(f"_lk_{c}") for c in LOOKUP])
    facts = null_safe_join(rows, table, [f"_lk_{c}" for c in LOOKUP], "left")
    return facts.select(
        "encounter_id", "patient_key",
        parse_iso_date("admit_date").alias("admit_date"), parse_iso_date("discharge_date").alias("discharge_date"),
        "length_of_stay_days",
        *[whitespace_to_null(c).alias(c) for c in ["department", "admit_type", "primary_dx_code", "primary_dx_description"]],
        "total_charges_usd", whitespace_to_null("discharge_disposition").alias("discharge_disposition"),
        F.coalesce("readmitted_30day", F.lit(0)).alias("readmitted_30day"),
        to_int("days_to_readmission").alias("days_to_readmission"),
        F.coalesce("inpatient_mortality", F.lit(0)).alias("inpatient_mortality"))


def encounter_keys(raw: DataFrame, start: int | Column = 1) -> DataFrame:
    return ids_by_row_key(raw, "encounter_id", start=start)


def dim_diagnoses(keyed: DataFrame) -> DataFrame:
    """Principal code at sequence 1 (if not blank); secondary items from sequence 2."""
    principal = keyed.where(whitespace_to_null("primary_dx_code").isNotNull()).select(
        "encounter_id", F.lit(1).alias("dx_sequence"), F.lit("Principal").alias("dx_type"),
        F.col("primary_dx_code").alias("icd10_cm_code"),
        whitespace_to_null("primary_dx_description").alias("dx_description"))
    secondary = keyed.select("encounter_id", F.posexplode(split_list("secondary_dx_codes")).alias("_pos", "icd10_cm_code")).select(
        "encounter_id", (F.col("_pos") + 2).cast("int").alias("dx_sequence"), F.lit("Secondary").alias("dx_type"),
        "icd10_cm_code", F.lit(None).cast("string").alias("dx_description"))
    return principal.unionByName(secondary)


def dim_procedures(keyed: DataFrame) -> DataFrame:
    items = keyed.select("encounter_id", F.posexplode(split_list("procedure_codes")).alias("_pos", "cpt_code"))
    return items.select(
        "encounter_id", (F.col("_pos") + 1).cast("int").alias("proc_sequence"),
        F.when(F.col("_pos") == 0, "Principal").otherwise("Secondary").alias("proc_type"),
        "cpt_code", F.lit(None).cast("string").alias("proc_description"))


def dim_vitals(keyed: DataFrame) -> DataFrame:
    return keyed.select("encounter_id", to_int("bp_systolic").alias("bp_systolic"), to_int("bp_diastolic").alias("bp_diastolic"),
                        "o2_saturation_pct", "bmi", "creatinine_mg_dl", "hba1c_pct")


def split_codes(df: DataFrame) -> DataFrame:
    return df.select("source_line", split_list("secondary_dx_codes").alias("secondary_codes"),
                     split_list("procedure_codes").alias("procedures"))
