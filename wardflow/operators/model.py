"""The six-table relational model of clean encounters.

All six tables derive from one keyed clean frame: kept rows numbered 1..N by file order.
Jobs should persist or write that frame once and project the tables from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardflow.operators import clean as C
from wardflow.operators.dedup import keep_first, keep_first_in_place
from wardflow.operators.keys import staged_ids
from wardflow.schema import LAB_COLUMNS, VITAL_COLUMNS

ENCOUNTER_COLUMNS = [
    "encounter_id", "research_id", "admit_date", "discharge_date", "length_of_stay_days", "age", "department",
    "insurance_type", "total_charges_usd", "charge_sign_corrected", "discharge_disposition", "patient_satisfaction_score",
]
OUTCOME_COLUMNS = ["encounter_id", "readmitted_30day", "days_to_readmission", "readmission_days_missing", "inpatient_mortality"]
PATIENT_COLUMNS = ["research_id", "gender", "birth_year", "zip_code"]
#: The clean columns that the six tables hold.
MODEL_COLUMNS = [*PATIENT_COLUMNS, *ENCOUNTER_COLUMNS[2:], *VITAL_COLUMNS, *LAB_COLUMNS, *OUTCOME_COLUMNS[1:], "ed_visits_past_6mo"]


def keyed_clean(raw: DataFrame, stage: str, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Clean rows of the kept encounters with encounter_id 1..N in file order, written to `stage` once."""
    wanted = ["source_line", *[c for c in columns if c not in ("source_line", "encounter_id")]]
    return staged_ids(C.clean_rows(keep_first_in_place(raw), wanted), stage, "encounter_id")


def table_patients(keyed: DataFrame) -> DataFrame:
    """One row per pseudonymous patient with the fields of their first kept row."""
    first = keep_first(keyed.select("research_id", "encounter_id", "gender", "birth_year", "zip_code"),
                       ["research_id"], "encounter_id")
    return first.select(*PATIENT_COLUMNS)


def table_encounters(keyed: DataFrame) -> DataFrame:
    return keyed.select(*ENCOUNTER_COLUMNS)


def table_vitals(keyed: DataFrame) -> DataFrame:
    return keyed.select("encounter_id", *VITAL_COLUMNS)


def table_lab_results(keyed: DataFrame) -> DataFrame:
    return keyed.select("encounter_id", *LAB_COLUMNS)


def table_encounter_outcomes(keyed: DataFrame) -> DataFrame:
    return keyed.select(*OUTCOME_COLUMNS)


def table_ed_utilization(keyed: DataFrame) -> DataFrame:
    return keyed.select("encounter_id", "research_id", "ed_visits_past_6mo")


def encounter_model(keyed: DataFrame) -> dict[str, DataFrame]:
    return {
        "patients": table_patients(keyed),
        "encounters": table_encounters(keyed),
        "vitals": table_vitals(keyed),
        "lab_results": table_lab_results(keyed),
        "encounter_outcomes": table_encounter_outcomes(keyed),
        "ed_utilization": table_ed_utilization(keyed),
    }


def join_encounter_model(tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the wide view: the five encounter tables on encounter_id, patients on research_id.

    Tables stored in buckets by encounter_id join on it without a shuffle.
    """
    enc = tables["encounters"]
    wide = (enc.join(tables["vitals"], "encounter_id")
               .join(tables["lab_results"], "encounter_id")
               .join(tables["encounter_outcomes"], "encounter_id")
               .join(tables["ed_utilization"].drop("research_id"), "encounter_id")
               .join(tables["patients"], "research_id"))
    return wide.select(
        "encounter_id", "research_id", "gender", "birth_year", "zip_code", *ENCOUNTER_COLUMNS[2:],
        *VITAL_COLUMNS, *LAB_COLUMNS, *OUTCOME_COLUMNS[1:], "ed_visits_past_6mo")
