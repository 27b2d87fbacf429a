"""Cleaning and de-identification rules for encounter rows.

Each rule is a column expression, so a chain of rules compiles into one projection inside
whole-stage codegen. The operators below apply them to DataFrames; `clean_encounters`
composes the whole job: one deduplication shuffle followed by a single fused projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date
from wardflow.functions.hashing import PSEUDONYM_LENGTH, pseudonym
from wardflow.functions.text import blank_to_null, col_, map_aliases, strip_ws
from wardflow.operators.dedup import keep_first_encounter
from wardflow.schema import CLEAN_COLUMNS, IDENTIFIER_COLUMNS, LAB_COLUMNS, VITAL_COLUMNS

# --- categorical spellings -------------------------------------------------------------


def std_department(c: str | Column = "department") -> Column:
    """'' to null, strip whitespace of any kind, then the Emergency and Cardiology aliases."""
    return map_aliases(strip_ws(blank_to_null(c)), R.DEPARTMENT_ALIASES)


def std_gender(c: str | Column = "gender") -> Column:
    """'' to null, strip, aliases; anything outside the four values (null too) is Unknown."""
    s = map_aliases(strip_ws(blank_to_null(c)), R.GENDER_ALIASES)
    return F.when(s.isin(R.GENDER_VALUES), s).otherwise(F.lit("Unknown"))


def std_payer(c: str | Column = "insurance_type") -> Column:
    """'' to null, strip, then the Medicare aliases; other values stay stripped."""
    return map_aliases(strip_ws(blank_to_null(c)), R.PAYER_ALIASES)


def standardize_categoricals(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "department": std_department("department"),
        "gender": std_gender("gender"),
        "insurance_type": std_payer("insurance_type"),
    })


# --- dates, stay and age ---------------------------------------------------------------


def stay_days(admit: Column, discharge: Column) -> Column:
    """Discharge minus admit in days; negative or unknown is null; 0 stays."""
    d = F.datediff(discharge, admit)
    return F.when(d >= 0, d)


def age_at_admission(admit: Column, birth: Column, raw_age: Column) -> Column:
    """Whole years (days / 365.25, half-even) when both dates parse, else the raw age;
    then outside 0..120 is null."""
    computed = F.bround(F.datediff(admit, birth) / F.lit(R.DAYS_PER_YEAR), 0)
    age = F.when(admit.isNotNull() & birth.isNotNull(), computed).otherwise(raw_age.cast("double"))
    lo, hi = R.AGE_RANGE
    return F.when(age.between(lo, hi), age)


def parse_dates_stay_age(df: DataFrame) -> DataFrame:
    """Parse the dates, recompute stay and age from them and keep only the birth year."""
    admit = parse_iso_date("admit_date")
    discharge = parse_iso_date("discharge_date")
    birth = parse_iso_date("date_of_birth")
    return df.withColumns({
        "admit_date": admit,
        "discharge_date": discharge,
        "length_of_stay_days": stay_days(admit, discharge).try_cast("smallint"),
        "age": age_at_admission(admit, birth, F.col("age")).try_cast("smallint"),
        "birth_year": F.year(birth).try_cast("smallint"),
    }).drop("date_of_birth")


# --- measurements ----------------------------------------------------------------------


def null_outside(c: str | Column, lo: float, hi: float) -> Column:
    """Null unless within the inclusive bounds; never clamps."""
    c = col_(c)
    return F.when(c.between(lo, hi), c)


def null_out_of_range(df: DataFrame, bounds: dict[str, tuple[float, float]] = R.CLEAN_BOUNDS) -> DataFrame:
    """Null every value outside its column's inclusive bounds; absent columns are skipped."""
    return df.withColumns({c: null_outside(c, lo, hi) for c, (lo, hi) in bounds.items() if c in df.columns})


def clean_charges(df: DataFrame, cap: float = R.CHARGE_CAP) -> DataFrame:
    """Absolute value with a sign-correction flag, then charges above the cap become null."""
    c = F.col("total_charges_usd")
    a = F.abs(c)
    return df.withColumns({
        "charge_sign_corrected": F.when(c < 0, 1).otherwise(0),
        "total_charges_usd": F.when(a <= cap, a),
    })


def clean_satisfaction(df: DataFrame) -> DataFrame:
    return df.withColumn("patient_satisfaction_score", null_outside("patient_satisfaction_score", *R.SATISFACTION_RANGE))


def clean_ed_visits(df: DataFrame) -> DataFrame:
    return df.withColumn("ed_visits_past_6mo", null_outside("ed_visits_past_6mo", *R.ED_VISITS_RANGE))


# --- ZIP codes -------------------------------------------------------------------------


def valid_zip5(c: str | Column = "zip_code") -> Column:
    """'' to null, strip, left-pad shorter values with '0' to 5; null unless 5 ASCII digits."""
    s = strip_ws(blank_to_null(c))
    padded = F.when(F.length(s) < 5, F.lpad(s, 5, "0")).otherwise(s)
    return F.when(padded.rlike(r"^[0-9]{5}$"), padded)


def zip3(c: str | Column = "zip_code", digits: int = 3) -> Column:
    """A valid ZIP generalized to its first `digits` characters, as text."""
    return F.substring(valid_zip5(c), 1, digits)


def validate_zip(df: DataFrame) -> DataFrame:
    return df.withColumn("zip_code", zip3("zip_code"))


# --- outcome flags ---------------------------------------------------------------------


def outcome_columns(flag: Column, days: Column, died_flag: Column, disposition: Column,
                    with_disposition: bool = True) -> dict[str, Column]:
    """The readmission/mortality/disposition rules, in order, as one set of expressions:

    (1) flag 0 nulls the days; (2) disposition kept only if one of the listed values;
    (3) died and flagged: flag 0, days null; (4) died with a disposition: Expired;
    (5) flagged with days outside 1..30: days null, flag kept; (6) missing-days flag.
    """
    lo, hi = R.READMIT_WINDOW
    days1 = F.when(flag == 0, F.lit(None)).otherwise(days)
    died = F.coalesce(died_flag == 1, F.lit(False))
    dead_readmit = died & F.coalesce(flag == 1, F.lit(False))
    flag2 = F.when(dead_readmit, F.lit(0)).otherwise(flag)
    days2 = F.when(dead_readmit, F.lit(None)).otherwise(days1)
    days3 = F.when(F.coalesce(flag2 == 1, F.lit(False)) & ~F.coalesce(days2.between(lo, hi), F.lit(False)),
                   F.lit(None)).otherwise(days2)
    out = {
        "readmitted_30day": flag2.cast("int"),
        "days_to_readmission": days3.try_cast("tinyint"),
        "readmission_days_missing": F.when(F.coalesce(flag2 == 1, F.lit(False)) & days3.isNull(), 1).otherwise(0),
    }
    if with_disposition:
        disp1 = F.when(disposition.isin(R.DISPOSITIONS), disposition)
        out["discharge_disposition"] = F.when(died & disp1.isNotNull(), F.lit("Expired")).otherwise(disp1)
    return out


def clean_outcome_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(outcome_columns(F.col("readmitted_30day"), F.col("days_to_readmission"),
                                          F.col("inpatient_mortality"), F.col("discharge_disposition")))


# --- de-identification -----------------------------------------------------------------


def pseudonymize(df: DataFrame, col: str = "patient_id", length: int = PSEUDONYM_LENGTH, salt: str = "") -> DataFrame:
    """Add research_id = hex SHA-256 prefix of the identifier; skipped if the column is absent."""
    if col not in df.columns:
        return df
    return df.withColumn("research_id", pseudonym(col, length, salt))


def drop_identifiers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in IDENTIFIER_COLUMNS if c in df.columns])


# --- whole chain -----------------------------------------------------------------------

_PLAIN_TEXT = [
    "race_ethnicity", "state", "admit_time", "admit_type", "primary_dx_code", "primary_dx_description",
    "secondary_dx_codes", "procedure_codes", "procedure_descriptions", "medications", "attending_provider_id",
]


def clean_columns(length: int = PSEUDONYM_LENGTH, salt: str = "") -> dict[str, Column]:
    """Every clean column as an expression over one raw row (no deduplication)."""
    admit = parse_iso_date("admit_date")
    discharge = parse_iso_date("discharge_date")
    birth = parse_iso_date("date_of_birth")
    charge = F.col("total_charges_usd")
    abs_charge = F.abs(charge)
    exprs: dict[str, Column] = {
        "source_line": F.col("source_line"),
        "research_id": pseudonym("patient_id", length, salt),
        "age": age_at_admission(admit, birth, F.col("age")).try_cast("smallint"),
        "gender": std_gender("gender"),
        "zip_code": zip3("zip_code"),
        "insurance_type": std_payer("insurance_type"),
        "visit_number": F.col("visit_number"),
        "admit_date": admit,
        "discharge_date": discharge,
        "length_of_stay_days": stay_days(admit, discharge).try_cast("smallint"),
        "department": std_department("department"),
        "total_charges_usd": F.when(abs_charge <= R.CHARGE_CAP, abs_charge),
        "charge_sign_corrected": F.when(charge < 0, 1).otherwise(0),
        "patient_satisfaction_score": null_outside("patient_satisfaction_score", *R.SATISFACTION_RANGE),
        "inpatient_mortality": F.col("inpatient_mortality"),
        "ed_visits_past_6mo": null_outside("ed_visits_past_6mo", *R.ED_VISITS_RANGE),
        "birth_year": F.year(birth).try_cast("smallint"),
    }
    for c in _PLAIN_TEXT:
        exprs[c] = blank_to_null(c)
    for c in ["has_pcp", "lives_alone", "has_transportation"]:
        exprs[c] = F.col(c)
    for c in VITAL_COLUMNS + LAB_COLUMNS:
        exprs[c] = null_outside(c, *R.CLEAN_BOUNDS[c])
    exprs.update(outcome_columns(F.col("readmitted_30day"), F.col("days_to_readmission"),
                                 F.col("inpatient_mortality"), F.col("discharge_disposition")))
    return exprs


def clean_rows(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS, length: int = PSEUDONYM_LENGTH, salt: str = "") -> DataFrame:
    """Apply every cleaning and de-identification rule to each row, in one projection.

    `length` and `salt` are those of the patients' pseudonyms.
    """
    exprs = clean_columns(length, salt)
    return df.select(*[exprs[c].alias(c) for c in columns])


def clean_encounters(raw: DataFrame) -> DataFrame:
    """The whole cleaning job: keep the first row per encounter key, then clean it."""
    return clean_rows(keep_first_encounter(raw))
