"""Gapless surrogate keys without a single-partition sort.

A global row_number() would pull every row into one task. Instead rows are bucketed by a
function that never decreases along the order, numbered inside each bucket, and shifted by
the running total of the bucket sizes. Only the per-bucket counts (one row per bucket) are
ordered globally; adaptive execution broadcasts that small table when it is small enough
and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Row keys in a bucket, so that even a small table is numbered in several tasks.
DEFAULT_BUCKET_WIDTH = 1 << 14
DRAW_BUCKETS = 4096


def sequential_ids(df: DataFrame, order: Sequence[str], id_col: str, bucket: Column, start: int | Column = 1) -> DataFrame:
    """Add `id_col` = start, start+1, ... over rows in ascending `order` (ties must not occur).

    `bucket` must be non-decreasing in `order`, so every row of bucket b precedes every
    row of bucket b+1.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(inside))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(offsets, "_bucket")
            .withColumn(id_col, (F.col("_offset") + F.col("_rn") - 1 + start_col).cast("bigint"))
            .drop("_bucket", "_offset", "_rn"))


def ids_by_row_key(df: DataFrame, id_col: str, key: str = "source_line", width: int = DEFAULT_BUCKET_WIDTH,
                   start: int | Column = 1) -> DataFrame:
    """Number rows 1..N (or from `start`) in ascending order of an integer row key."""
    return sequential_ids(df, [key], id_col, F.floor(F.col(key) / F.lit(width)), start)


def staged_ids(df: DataFrame, stage: str, id_col: str, key: str = "source_line", width: int = DEFAULT_BUCKET_WIDTH,
               start: int | Column = 1) -> DataFrame:
    """The same numbers as `ids_by_row_key`, for an input that is too costly to compute twice.

    The rows are written to `stage` once, each bucket sorted in one file, and a row's number
    follows from its place there and the sizes of the buckets before its own.
    """
    placed = df.withColumn("_bucket", F.floor(F.col(key) / F.lit(width))).repartition("_bucket").sortWithinPartitions("_bucket", key)
    placed.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stage)
    stored = df.sparkSession.read.parquet(stage)
    sizes = stored.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start_col = start if isinstance(start, Column) else F.lit(start)
    shifts = sizes.select("_bucket", (before - F.col("_first") + start_col).alias("_shift"))
    return stored.join(shifts, "_bucket").withColumn(id_col, (F.col("_row") + F.col("_shift")).cast("bigint")).drop("_bucket", "_row", "_shift")


def ids_by_draw(df: DataFrame, draw: str, id_col: str, key: str = "source_line", buckets: int = DRAW_BUCKETS) -> DataFrame:
    """Number rows 1..N in ascending order of a uniform draw in [0, 1), ties by `key`."""
    return sequential_ids(df, [draw, key], id_col, F.floor(F.col(draw) * F.lit(buckets)))
