"""Tables stored in buckets by a key, so that joins on it need no shuffle.

Parquet files don't tell which bucket they are, so the session's catalog has to. A table is
registered under a new name each time it is written or opened; its files stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_BUCKET = 1 << 18


def buckets_for(rows: int) -> int:
    """Number of buckets for a table, so that each holds a task's worth of rows."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def _register(spark: SparkSession, schema: StructType, path: str, key: str, buckets: int) -> str:
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Replace the table at `path`, one file for each bucket, and open it."""
    name = _register(df.sparkSession, df.schema, path, key, buckets)
    df.repartition(buckets, key).write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """A table that `write_bucketed` has stored with the same key and number of buckets, in an earlier session too."""
    return spark.table(_register(spark, spark.read.parquet(path).schema, path, key, buckets))


def replace_bucketed(tables: dict[str, DataFrame], folder: str, key: str, buckets: int) -> dict[str, DataFrame]:
    """Replace each table under `folder` and open it; those without the key are stored as they come."""
    opened = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        if key in df.columns:
            opened[name] = write_bucketed(df, path, key, buckets)
        else:
            df.write.mode("overwrite").parquet(path)
            opened[name] = df.sparkSession.read.parquet(path)
    return opened
