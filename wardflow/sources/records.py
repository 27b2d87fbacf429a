"""Records of large CSV files, read by many tasks although quoted fields may hold line breaks.

A line break ends a record only if an even number of quotes comes before it in the file, which
no task can tell from its own part. So each task counts, for the lines of its part, how often
the quotes have opened or closed so far; the counts of whole parts then add up along the file,
and every line learns whether it begins in a quoted field. Lines are written with their counts
first, so that all later steps see the same parts, and only records of several lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.runtime import ship_package

QUOTE = '"'
_COUNTED = "file string, block long, line long, value string, turns long, odd boolean, outside long, inside long"


def _count_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line what comes before it in its part: lines with an odd number of quotes (`turns`),
    and lines that begin a record if the part begins `outside` of a quoted field or `inside` of one."""
    seen: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        files, blocks, values = batch.columns
        odd = np.asarray(pc.count_substring(values, QUOTE)) % 2 == 1
        text = ~np.asarray(pc.is_in(values, pa.array(["", "\r"])))
        counts = np.zeros((4, len(odd)), np.int64)
        places = list(zip(files.to_pylist(), blocks.to_pylist(), strict=True))
        edges = [i for i in range(len(places)) if i == 0 or places[i] != places[i - 1]]
        for start, end in zip(edges, [*edges[1:], len(places)], strict=True):
            before = seen.get(places[start], np.zeros(4, np.int64))  # lines, turns, outside, inside
            turned = (before[1] + np.cumsum(odd[start:end]) - odd[start:end]) % 2 == 1
            steps = np.stack([np.ones(end - start, np.int64), odd[start:end], ~turned & text[start:end], turned & text[start:end]])
            total = before[:, None] + np.cumsum(steps, axis=1)
            counts[:, start:end] = total - steps
            seen = {places[start]: total[:, -1]}
        line, turns, outside, inside = map(pa.array, counts)
        yield pa.RecordBatch.from_arrays([files, blocks, line, values, turns, pa.array(odd), outside, inside], names=[c.split()[0] for c in _COUNTED.split(", ")])


def read_records(spark: SparkSession, path: str | list[str], stage: str) -> DataFrame:
    """`file`, `header`, `number` and `value` of each CSV record.

    `header` is true for the first record of each file. `number` counts the others from 0 over
    all files, in order of their paths. `value` is the record's text. Empty lines between records
    are left out. Lines with their counts are written to `stage`.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    lines.mapInArrow(_count_turns, _COUNTED).write.option("compression", "zstd").parquet(stage)
    lines = spark.read.parquet(stage)

    # One row for each part of a file; what comes before a part decides how its lines are read.
    blank, turned = F.col("value").isin("", "\r"), F.col("turns") % 2 == 1
    parts = lines.groupBy("file", "block").agg(F.count_if("odd").alias("turns"), F.count_if(~blank & ~turned).alias("outside"), F.count_if(~blank & turned).alias("inside"))

    def before(column: str | Column, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = parts.withColumn("turns_before", before("turns", Window.partitionBy("file").orderBy("block")))
    quoted = F.col("turns_before") % 2 == 1
    begun = F.when(quoted, F.col("inside")).otherwise(F.col("outside"))  # records that begin before a line, or in a part
    headers = F.when((F.col("block") == 0) & (F.col("outside") > 0), 1).otherwise(0)
    parts = parts.withColumn("numbers_before", before(begun - headers, Window.orderBy("file", "block")))
    rows = lines.join(F.broadcast(parts.select("file", "block", "turns_before", "numbers_before")), ["file", "block"])
    number = F.col("numbers_before") + begun - F.when(F.col("block") == 0, 1).otherwise(0)
    rows = rows.select("file", "block", "line", "value", "odd", (F.col("turns_before") + F.col("turns")).alias("turns"),
                       F.struct(((F.col("block") == 0) & (F.col("outside") == 0)).alias("header"), number.alias("number")).alias("place"))

    alone = (F.col("turns") % 2 == 0) & ~F.col("odd")
    single = rows.where(alone & ~blank).select("file", "place.*", "value")
    pieces = F.sort_array(F.collect_list(F.struct("block", "line", "place", "value"))).alias("pieces")
    several = rows.where(~alone).groupBy("file", F.expr("turns div 2").alias("field")).agg(pieces)
    several = several.select("file", F.col("pieces")[0]["place"].alias("place"), F.array_join("pieces.value", "\n").alias("value"))
    records = single.unionByName(several.select("file", "place.*", "value"))
    return records.withColumn("value", F.regexp_replace("value", "\r$", ""))
