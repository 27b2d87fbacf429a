"""Deduplication that keeps the first row in a given order.

`keep_first` is a row_number() window filtered to 1. Spark plans that as a partial
WindowGroupLimit before the shuffle, so each map task forwards only its first row per key:
a key held by millions of copies reaches its reducer as one row per map task. Because the
window reads only the keys and the order column, Catalyst still prunes unused columns down
to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.runtime import run_dir

#: Hashes that may be sent to every task, of 8 bytes each.
MOST_HASHES = 4_000_000


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "source_line") -> DataFrame:
    """One row per key: the row with the smallest `order` value, all columns unchanged.

    Keys are compared exactly as stored; nulls form their own key value.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def split_by_hash(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that differ from all others in `columns`, and those that may have an equal.

    Only a hash of each row is shuffled to find out. The hashes that several rows have are sent
    to the rows if they are few enough; if not, every row counts as one that may have an equal.
    """
    spark, row_hash = df.sparkSession, F.xxhash64(*columns).alias("_hash")
    path = run_dir(spark, "row_hashes")
    df.select(row_hash).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash").write.parquet(path)
    shared = spark.read.parquet(path)
    if shared.count() > MOST_HASHES:
        return df.limit(0), df
    hashed, shared = df.withColumn("_hash", row_hash), F.broadcast(shared)
    return hashed.join(shared, "_hash", "left_anti").drop("_hash"), hashed.join(shared, "_hash", "left_semi").drop("_hash")


def rows_with_keys_of(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys may also occur in `other`; rows are left out only if their keys surely don't.

    Only a hash of the keys is shuffled. All rows are returned if too many keys occur in both.
    """
    path, key_hash = run_dir(df.sparkSession, "shared_keys"), F.xxhash64(*keys)
    found = other.select(key_hash.alias("_hash")).distinct()
    df.select(key_hash.alias("_hash")).distinct().join(found, "_hash", "left_semi").write.parquet(path)
    shared = df.sparkSession.read.parquet(path)
    if shared.count() > MOST_HASHES:
        return df
    return df.withColumn("_hash", key_hash).join(F.broadcast(shared), "_hash", "left_semi").drop("_hash")


def dedup_exact(df: DataFrame, order: str = "source_line") -> DataFrame:
    """Drop rows equal to an earlier row in every column except `order` (null equals null).

    Only rows that may have an equal are compared, so unique rows stay where they are.
    """
    data = [c for c in df.columns if c != order]
    unique, others = split_by_hash(df, data)
    return unique.unionByName(others.groupBy(*data).agg(F.min(order).alias(order)))


def keep_first_encounter(df: DataFrame, order: str = "source_line") -> DataFrame:
    """One row per encounter key (patient_id, admit_date as unparsed text), earliest in file order."""
    return keep_first(df, ["patient_id", "admit_date"], order)


def keep_first_in_place(df: DataFrame, keys: Sequence[str] = ("patient_id", "admit_date"), order: str = "source_line") -> DataFrame:
    """The same rows as `keep_first`, for wide rows of which most have a key of their own: these are not shuffled."""
    unique, others = split_by_hash(df, keys)
    return unique.unionByName(keep_first(others, keys, order))
