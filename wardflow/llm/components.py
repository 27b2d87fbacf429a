"""Connected components of a table of links, by turns of two kinds of star.

Each round links every node's larger neighbours to its smallest one, then every node's smaller
neighbours likewise, until each component is a star around its smallest member. The number of
rounds grows with the logarithm of the longest chain. Each round is written to the shared
folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """`node` and `component`, the smallest node that it is connected to, for every node with a link.

    `links` has the long columns `a` and `b`, in any order and possibly repeated; links of a node
    with itself and those with a null don't count. Rounds are written to folders under `path`.
    """
    spark, before, turn = links.sparkSession, None, 0
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    while True:
        stars.write.parquet(f"{path}/{turn}")
        stars = spark.read.parquet(f"{path}/{turn}")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select("node", F.col("low").alias("component"))
        before, turn = now, turn + 1
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
        large = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "node").select(F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("lowest").alias("low"))
        stars = small.where("node <> low").distinct()
