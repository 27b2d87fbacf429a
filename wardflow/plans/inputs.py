"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.runtime import table_path
from wardflow.sources.encounters import read_encounters, read_extracts, read_table


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_encounters(spark, table_path(folder, "raw_encounters"))


def extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_extracts(spark, table_path(folder, "encounter_extracts"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name))
