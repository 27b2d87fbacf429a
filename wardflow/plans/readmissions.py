"""Readmission analysis jobs over the deduplicated raw encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import readmit
from wardflow.operators.clean import clean_rows
from wardflow.operators.dedup import keep_first_encounter
from wardflow.operators.predict import readmission_odds_ratios as odds_ratios
from wardflow.operators.score import with_readmission_risk
from wardflow.plans.inputs import raw, table

MEDICATION_OF_INTEREST = "Warfalen"


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return keep_first_encounter(raw(spark, folder))


def readmission_rate_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per cleaned payer, readmissions derived from admission gaps."""
    return readmit.rate_by_payer_derived(_kept(spark, folder))


def derive_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.derive_readmissions(_kept(spark, folder)).select(
        "source_line", "prev_discharge", "days_since_discharge", "is_readmission_derived")


def validate_linkage(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.validate_linkage(_kept(spark, folder))


def link_index_visits(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.link_index_visits(_kept(spark, folder))


def rate_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.rate_by_diagnosis(_kept(spark, folder), table(spark, folder, "dx_catalog"))


def rate_by_insurance(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.rate_by_insurance(_kept(spark, folder))


def rate_by_social_factor(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.rate_by_social_factor(_kept(spark, folder))


def rate_by_stay(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.rate_by_stay(_kept(spark, folder))


def readmission_timing(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.readmission_timing(_kept(spark, folder))


def rate_by_department_age(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.rate_by_department_age(_kept(spark, folder))


def rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.rate_by_month(_kept(spark, folder))


def find_by_medication(spark: SparkSession, folder: str, name: str = MEDICATION_OF_INTEREST) -> DataFrame:
    return readmit.find_by_medication(_kept(spark, folder), name)


def readmission_diagnosis_mix(spark: SparkSession, folder: str) -> DataFrame:
    return readmit.readmission_diagnosis_mix(_kept(spark, folder))


def rate_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per attending provider of the deduplicated encounters."""
    return readmit.rate_by_provider(_kept(spark, folder))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return with_readmission_risk(_kept(spark, folder), table(spark, folder, "dx_catalog"))


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Observed readmission rate per predicted-risk band of the deduplicated encounters."""
    return readmit.risk_calibration(_scored(spark, folder))


def excess_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions of each department against those its patients' risk leads one to expect."""
    return readmit.excess_readmissions(_scored(spark, folder))


def readmission_study(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rates for every factor of interest, with readmissions derived from the dates."""
    return readmit.readmission_study(_kept(spark, folder))


def reconcile_medications(spark: SparkSession, folder: str) -> DataFrame:
    """What happened to each medication between an index stay and its readmission."""
    return readmit.reconcile_medications(_kept(spark, folder))


def readmission_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return odds_ratios(clean_rows(_kept(spark, folder)), table(spark, folder, "dx_catalog"))
