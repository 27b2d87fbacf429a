"""Fixed schemas of the encounter tables and the column groups the rules work on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 data columns of a raw encounter row, in the order the source writes them.
RAW_DATA_FIELDS: list[tuple[str, T.DataType]] = [
    ("patient_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("date_of_birth", T.StringType()),
    ("age", T.DoubleType()),
    ("gender", T.StringType()),
    ("race_ethnicity", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("insurance_type", T.StringType()),
    ("visit_number", T.IntegerType()),
    ("admit_date", T.StringType()),
    ("admit_time", T.StringType()),
    ("discharge_date", T.StringType()),
    ("length_of_stay_days", T.DoubleType()),
    ("department", T.StringType()),
    ("admit_type", T.StringType()),
    ("primary_dx_code", T.StringType()),
    ("primary_dx_description", T.StringType()),
    ("secondary_dx_codes", T.StringType()),
    ("procedure_codes", T.StringType()),
    ("procedure_descriptions", T.StringType()),
    ("medications", T.StringType()),
    ("attending_provider_id", T.StringType()),
    ("bp_systolic", T.DoubleType()),
    ("bp_diastolic", T.DoubleType()),
    ("heart_rate_bpm", T.DoubleType()),
    ("o2_saturation_pct", T.DoubleType()),
    ("temperature_f", T.DoubleType()),
    ("bmi", T.DoubleType()),
    ("total_charges_usd", T.DoubleType()),
    ("readmitted_30day", T.IntegerType()),
    ("days_to_readmission", T.DoubleType()),
    ("discharge_disposition", T.StringType()),
    ("patient_satisfaction_score", T.DoubleType()),
    ("inpatient_mortality", T.IntegerType()),
    ("has_pcp", T.BooleanType()),
    ("lives_alone", T.BooleanType()),
    ("has_transportation", T.BooleanType()),
    ("ed_visits_past_6mo", T.LongType()),
    ("glucose_mg_dl", T.DoubleType()),
    ("creatinine_mg_dl", T.DoubleType()),
    ("potassium_meq_l", T.DoubleType()),
    ("sodium_meq_l", T.DoubleType()),
    ("wbc_k_ul", T.DoubleType()),
    ("hemoglobin_g_dl", T.DoubleType()),
    ("hba1c_pct", T.DoubleType()),
    ("lactate_mmol_l", T.DoubleType()),
    ("troponin_ng_ml", T.DoubleType()),
]

RAW_DATA_COLUMNS: list[str] = [name for name, _ in RAW_DATA_FIELDS]

# Labs measured only for some diagnoses; every other data column is required.
OPTIONAL_LABS = ["hba1c_pct", "lactate_mmol_l", "troponin_ng_ml"]
REQUIRED_COLUMNS: list[str] = [c for c in RAW_DATA_COLUMNS if c not in OPTIONAL_LABS]

ROW_KEY = "source_line"

RAW_SCHEMA = T.StructType(
    [T.StructField(ROW_KEY, T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in RAW_DATA_FIELDS]
)

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.IntegerType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in RAW_DATA_FIELDS]
)


VITAL_COLUMNS = [
    "bp_systolic", "bp_diastolic", "heart_rate_bpm", "o2_saturation_pct", "temperature_f", "bmi",
]
LAB_COLUMNS = [
    "glucose_mg_dl", "creatinine_mg_dl", "potassium_meq_l", "sodium_meq_l", "wbc_k_ul",
    "hemoglobin_g_dl", "hba1c_pct", "lactate_mmol_l", "troponin_ng_ml",
]
SOCIAL_FACTORS = ["has_pcp", "lives_alone", "has_transportation"]

# Columns of the clean wide table, in output order.
CLEAN_COLUMNS = [
    "source_line", "research_id", "age", "gender", "race_ethnicity", "state", "zip_code",
    "insurance_type", "visit_number", "admit_date", "admit_time", "discharge_date",
    "length_of_stay_days", "department", "admit_type", "primary_dx_code", "primary_dx_description",
    "secondary_dx_codes", "procedure_codes", "procedure_descriptions", "medications",
    "attending_provider_id", *VITAL_COLUMNS, "total_charges_usd", "readmitted_30day",
    "days_to_readmission", "discharge_disposition", "patient_satisfaction_score",
    "inpatient_mortality", *SOCIAL_FACTORS, "ed_visits_past_6mo", *LAB_COLUMNS, "birth_year",
    "charge_sign_corrected", "readmission_days_missing",
]

IDENTIFIER_COLUMNS = ["first_name", "last_name", "patient_id"]
