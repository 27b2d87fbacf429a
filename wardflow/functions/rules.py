"""Rule constants of the cleaning, scoring and fault-planting jobs.

The values are domain facts that results depend on, so they are stated as plain data
and passed to the operators as defaults; callers can supply their own.
"""

from __future__ import annotations

# Inclusive plausibility bounds used by cleaning: values outside become null.
CLEAN_BOUNDS: dict[str, tuple[float, float]] = {
    "bp_systolic": (50, 300),
    "bp_diastolic": (20, 200),
    "heart_rate_bpm": (20, 300),
    "o2_saturation_pct": (50, 100),
    "temperature_f": (90, 108),
    "bmi": (10, 80),
    "glucose_mg_dl": (20, 800),
    "creatinine_mg_dl": (0.1, 20),
    "potassium_meq_l": (1.5, 9),
    "sodium_meq_l": (100, 180),
    "wbc_k_ul": (0.5, 100),
    "hemoglobin_g_dl": (3, 22),
    "hba1c_pct": (3, 20),
    "lactate_mmol_l": (0.2, 30),
    "troponin_ng_ml": (0, 50),
}

# Tighter inclusive ranges the source itself reports as plausibility warnings.
SOURCE_RANGE_CHECKS: dict[str, tuple[float, float]] = {
    "heart_rate_bpm": (30, 180),
    "o2_saturation_pct": (70, 100),
    "temperature_f": (94, 106),
    "bp_systolic": (60, 220),
}

# Case-sensitive spelling variants mapped to canonical values.
DEPARTMENT_ALIASES: dict[str, list[str]] = {
    "Emergency": ["Emergancy", "emergancy", "Emrgency", "emrgency", "emergency", "EMERGENCY", "ER"],
    "Cardiology": ["Cardio", "cardio", "Cardiolgy", "cardiolgy", "CARDIOLOGY", "cardiology"],
}
GENDER_ALIASES: dict[str, list[str]] = {
    "Male": ["male", "MALE", "M"],
    "Female": ["female", "FEMALE", "F"],
}
GENDER_VALUES = ["Male", "Female", "Non-binary", "Unknown"]
PAYER_ALIASES: dict[str, list[str]] = {
    "Medicare": ["Medcare", "medcare", "Medicre", "medicre", "Medicar", "medicar", "medicare", "MEDICARE"],
}

# Discharge dispositions accepted as stored (exact match).
DISPOSITIONS = [
    "Home", "Skilled Nursing Facility", "Home Health", "AMA", "Expired", "Rehab", "Transfer",
    "Hospice", "Long-term Acute Care",
]

CHARGE_CAP = 10_000_000.0
SATISFACTION_RANGE = (1, 10)
ED_VISITS_RANGE = (0, 20)
READMIT_WINDOW = (1, 30)
AGE_RANGE = (0, 120)
DAYS_PER_YEAR = 365.25

# Readmission risk: diagnoses with an extra +0.08.
HIGH_RISK_READMIT_CODES = [
    "I50.9", "A41.9", "N18.6", "J44.1", "I50.20", "I50.22", "I50.30", "A41.51", "N17.9", "J44.0",
]
# Severity points in hundredths, for readmission and mortality risk.
READMIT_SEVERITY_POINTS = {"low": 0, "medium": 3, "high": 8, "critical": 12}
MORTALITY_SEVERITY_POINTS = {"low": 0, "medium": 1, "high": 4, "critical": 10}

# Base charge per department (USD); anything else uses the default.
DEPARTMENT_BASE_CHARGE: dict[str, float] = {
    "ICU": 15000, "Oncology": 12000, "General Surgery": 10000, "Orthopedics": 9000,
    "Cardiology": 8000, "Neurology": 7000, "Nephrology": 7000, "Pulmonology": 6500,
    "OB/GYN": 6000, "Internal Medicine": 5000, "Emergency": 4500, "Psychiatry": 4500,
    "Pediatrics": 4000, "Radiology": 3000,
}
DEFAULT_BASE_CHARGE = 5000.0
CHARGE_PER_STAY_DAY = 0.295
ADMIT_TYPE_MULTIPLIER = {"Emergency": 1.25, "Trauma": 1.40}

# Seasonal weights of a diagnosis: in a peak month, next to one, otherwise.
SEASONAL_PEAK, SEASONAL_SHOULDER, SEASONAL_OFF, NON_SEASONAL = 1.8, 1.3, 0.6, 1.0

# Fault rates: share of non-null cells set to null.
NULL_RATES: dict[str, float] = {
    "age": 0.03, "race_ethnicity": 0.05, "length_of_stay_days": 0.03,
    "bp_systolic": 0.06, "bp_diastolic": 0.06, "heart_rate_bpm": 0.06,
    "o2_saturation_pct": 0.06, "temperature_f": 0.06, "bmi": 0.08,
    "total_charges_usd": 0.04, "days_to_readmission": 0.08,
    "glucose_mg_dl": 0.10, "creatinine_mg_dl": 0.10, "potassium_meq_l": 0.10,
    "sodium_meq_l": 0.10, "wbc_k_ul": 0.10, "hemoglobin_g_dl": 0.10,
    "patient_satisfaction_score": 0.20,
}
# Fault rates: share of cells set to the empty string.
EMPTY_RATES: dict[str, float] = {
    "discharge_disposition": 0.04, "attending_provider_id": 0.05, "primary_dx_description": 0.03,
}
TYPO_RATE = 0.02
# Misspellings planted for a clean value.
TYPO_VARIANTS: dict[str, dict[str, list[str]]] = {
    "department": DEPARTMENT_ALIASES,
    "insurance_type": PAYER_ALIASES,
    "gender": {
        "Male": ["M", "F", "male", "female", "MALE", "FEMALE", ""],
        "Female": ["M", "F", "male", "female", "MALE", "FEMALE", ""],
    },
}
CODE_ERROR_RATE = 0.06
# Invalid values planted per column: (rate, pool).
INVALID_POOLS: dict[str, tuple[float, list]] = {
    "date_of_birth": (0.03, ["", "N/A", "Unknown", "1900-01-01"]),
    "gender": (0.02, ["M", "F", "male", "female", "MALE", "FEMALE", ""]),
    "zip_code": (0.03, ["N/A", "", "0000", "99999", "XXXXX"]),
    "patient_satisfaction_score": (0.02, [0.0, 11.0, 99.0, -1.0]),
}
# In this share of rows one vital gets an impossible value from its pool.
IMPOSSIBLE_VITAL_RATE = 0.01
IMPOSSIBLE_VITALS: dict[str, list[float]] = {
    "o2_saturation_pct": [150.0, -5.0, 999.0],
    "heart_rate_bpm": [0.0, 500.0, -10.0],
    "temperature_f": [50.0, 150.0, 0.0],
}
CHARGE_TIMES_100_RATE = 0.02
NEGATIVE_CHARGE_RATE = 0.015
LONG_STAY_RATE, LONG_STAY_DAYS = 0.015, (30, 120)
EARLY_DISCHARGE_RATE, EARLY_DISCHARGE_DAYS = 0.005, (1, 5)
DUPLICATE_RATE = 0.009
SWAP_RATE = 0.005

# Encounters per patient and their probabilities, and the study period.
VISIT_COUNT_WEIGHTS = {1: 0.70, 2: 0.18, 3: 0.08, 4: 0.04}
STUDY_START, STUDY_END = "2019-01-01", "2024-12-31"
PAYER_WEIGHTS: dict[str, float] = {
    "Medicare": 0.28, "Medicaid": 0.15, "Private": 0.40, "Uninsured": 0.08,
    "Worker's Comp": 0.04, "Tricare": 0.03, "VA": 0.02,
}
