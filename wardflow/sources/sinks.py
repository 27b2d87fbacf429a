"""Writers: CSV and Parquet outputs and tables that are replaced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, overwritten. Padding and quotes are written as they are, so text round-trips."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"')
       .csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet, overwritten; a `.csv` suffix is replaced by `.parquet`."""
    if path.endswith(".csv"):
        path = path[: -len(".csv")] + ".parquet"
    df.write.mode("overwrite").parquet(path)


def replace_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Replace (overwrite) each table under `folder`; returns the written paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, rows) row per stored table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
