"""Appending to several tables at once: readers see a whole load or nothing of it.

Each load writes to folders of its own, `<folder>/<table>/<run>`, and then one small commit,
`<folder>/loads/<number>`, which names the run. Only runs with a commit are read. A load that is
killed therefore changes nothing and can be repeated; what it has written is never read.
Loads into the same folder must follow one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardflow.runtime import finished


class Load:
    """A load into the tables under `folder`, visible after `commit`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.run = spark, folder.rstrip("/"), uuid.uuid4().hex[:12]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write new rows for a table and return them as stored."""
        path = f"{self.folder}/{name}/{self.run}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, label: str | None = None) -> None:
        """Make all rows visible at once; the label tells later whether this load was done."""
        number = max(finished(self.spark, f"{self.folder}/loads"), default=-1) + 1
        row = self.spark.createDataFrame([(self.run, label)], "run string, label string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/loads/{number}")  # over one that was cut off


def committed(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """The runs that readers see and their labels, in order."""
    paths = [f"{folder.rstrip('/')}/loads/{n}" for n in finished(spark, f"{folder.rstrip('/')}/loads")]
    return {r["run"]: r["label"] for path in paths for r in spark.read.parquet(path).collect()}


def read_loaded(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables with the rows of all committed loads; every load must have written every table."""
    runs = committed(spark, folder)
    return {name: spark.read.parquet(*[f"{folder.rstrip('/')}/{name}/{run}" for run in runs]) for name in names}
