"""Repair of what cleaning leaves alone: dates in the wrong order, inflated charges and broken codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date
from wardflow.operators.clean import clean_columns, stay_days
from wardflow.operators.codes import repair_diagnosis_codes
from wardflow.operators.dedup import keep_first
from wardflow.operators.score import estimate_charges
from wardflow.schema import CLEAN_COLUMNS

#: A charge this many times the expected one has had its decimal point moved by two places.
INFLATED = 10


def repair_encounters(kept: DataFrame, catalog: DataFrame, procedures: DataFrame) -> DataFrame:
    """Clean rows with repaired dates, stays, codes and charges, and a flag for each kind of repair.

    A discharge before the admission is exchanged with it if the recorded stay fits the days
    between them, and worked out from the recorded stay if it doesn't. Rows that turn out to be
    the same admission of a patient are one encounter, of which the first in file order stays.
    """
    codes = repair_diagnosis_codes(kept, catalog).select("source_line", "repaired_dx_code")
    rows = kept.join(codes, "source_line", "left").join(estimate_charges(kept, procedures), "source_line", "left")
    admit, discharge, stay = parse_iso_date("admit_date"), parse_iso_date("discharge_date"), F.col("length_of_stay_days")
    days = F.datediff(admit, discharge)
    backwards = F.coalesce((days > 0) & stay.isNotNull(), F.lit(False))
    swapped = backwards & (F.abs(stay - days) < 1)
    new_admit = F.when(swapped, discharge).otherwise(admit)
    new_discharge = F.when(swapped, admit).when(backwards, F.date_add(admit, stay.cast("int"))).otherwise(discharge)
    charge = F.abs("total_charges_usd")
    inflated = F.coalesce(charge > INFLATED * F.col("expected_charges"), F.lit(False))
    charge = F.when(inflated, charge / 100).otherwise(charge)
    clean = clean_columns()
    clean |= {"admit_date": new_admit, "discharge_date": new_discharge,
              "length_of_stay_days": stay_days(new_admit, new_discharge).try_cast("smallint"),
              "primary_dx_code": F.coalesce("repaired_dx_code", clean["primary_dx_code"]),
              "total_charges_usd": F.when(charge <= R.CHARGE_CAP, charge)}
    rows = rows.select(F.col("patient_id").alias("_patient"), *[clean[c].alias(c) for c in CLEAN_COLUMNS], backwards.alias("dates_repaired"),
                       F.col("repaired_dx_code").isNotNull().alias("code_repaired"), inflated.alias("charge_repaired"))
    rows = rows.withColumn("_undated", F.when(F.col("admit_date").isNull(), F.col("source_line")))
    return keep_first(rows, ["_patient", "admit_date", "_undated"]).drop("_patient", "_undated")
