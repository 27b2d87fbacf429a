"""Joins with a lookup table whose keys may be held by a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than one in so many of all rows, so there are fewer such keys than this.
FREQUENT = 1000


def look_up(rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner", n: str = "n") -> DataFrame:
    """Join `rows` with a `table` of unique keys, without gathering a frequent key's rows in one task.

    Column `n` of the table tells about how many rows hold its key. The frequent keys, fewer than
    FREQUENT by their definition, are sent to the rows; all others are joined by a shuffle, where
    none has more than its small share. Both inputs are read several times, so they should be
    written tables. `how` is "inner" or "left"; keys with a null match nothing.
    """
    total = table.agg(F.coalesce(F.sum(n), F.lit(0)).alias("n")).first()["n"]
    often = F.col(n) * FREQUENT > total
    frequent = F.broadcast(table.where(often))
    rare = rows.join(F.broadcast(table.where(often).select(*on)), on, "left_anti")
    return rows.join(frequent, on).unionByName(rare.join(table.where(~often), on, how))
