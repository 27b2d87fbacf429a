"""Reports on bed use and length of stay, over the encounters as the cleaning job leaves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import stays
from wardflow.operators.clean import clean_encounters
from wardflow.plans.inputs import raw


def length_of_stay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stays.length_of_stay_outliers(clean_encounters(raw(spark, folder)))


def daily_census(spark: SparkSession, folder: str) -> DataFrame:
    return stays.daily_census(clean_encounters(raw(spark, folder)))
