"""Builders of small raw encounter frames for tests."""

from pyspark.sql import SparkSession

from wardflow.schema import RAW_SCHEMA


def raw_rows(spark: SparkSession, rows: list[dict]):
    """Raw encounter rows with every unspecified column null."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)
