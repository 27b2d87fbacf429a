"""Readers that bind encounter tables to their fixed schemas."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.runtime import run_dir
from wardflow.schema import EXTRACT_SCHEMA, RAW_SCHEMA, REQUIRED_COLUMNS
from wardflow.sources.records import read_records

# Text tokens that the source's readers treat as missing (exact, case-sensitive).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


class SchemaMismatch(ValueError):
    """Raised when an input lacks a required column or stores it with another type."""


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    """Timestamps without a time zone are accepted where timestamps are expected."""
    return isinstance(actual, T.TimestampNTZType) and isinstance(expected, T.TimestampType)


def schema_problems(actual: T.StructType, expected: T.StructType, required: list[str]) -> list[str]:
    """Missing required columns and type mismatches, as readable messages."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            if f.name in required:
                problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType and not _compatible(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    return problems


def bind_schema(df: DataFrame, expected: T.StructType, required: list[str]) -> DataFrame:
    """Select the expected columns in order with their fixed types; absent optional ones as typed nulls.

    Fails if a required column is missing or has another type; nothing is inferred.
    """
    problems = schema_problems(df.schema, expected, required)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    present = set(df.columns)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
          for f in expected.fields]
    )


def read_encounters(spark: SparkSession, path: str) -> DataFrame:
    """Raw encounter rows (source_line + 49 data columns) bound to the fixed schema."""
    return bind_schema(spark.read.parquet(path), RAW_SCHEMA, ["source_line", *REQUIRED_COLUMNS])


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Weekly extract rows (extract_id, extracted_at + 49 data columns) bound to the fixed schema."""
    return bind_schema(spark.read.parquet(path), EXTRACT_SCHEMA, ["extract_id", "extracted_at", *REQUIRED_COLUMNS])


def missing_tokens_to_null(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """In every string column, a value equal to a missing-value token becomes null."""
    return df.withColumns(
        {f.name: F.when(~F.col(f.name).isin(tokens), F.col(f.name))
         for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    )


def read_raw_encounters(spark: SparkSession, path: str) -> DataFrame:
    """Raw encounters with the fixed schema and the source's missing-value tokens as nulls."""
    return missing_tokens_to_null(read_encounters(spark, path))


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


_CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _typed(field: T.StructField) -> Column:
    """A text column cast to its fixed type; missing-value tokens and bad values become null."""
    text = F.when(~F.col(field.name).isin(MISSING_TOKENS), F.col(field.name))
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.BooleanType):
        return F.when(F.lower(text).isin("true", "1"), True).when(F.lower(text).isin("false", "0"), False)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        return text.try_cast("double").try_cast(field.dataType)
    return text.try_cast(field.dataType)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw encounters from header CSV files, numbered 1..N in file order as source_line.

    Columns are bound by name in each file, whatever their order, and have fixed types: nothing
    is inferred, and a bad number becomes null instead of failing the job. Fails if a file lacks
    a required column; absent optional ones are null. Files are ordered by path. A large file is
    read by many tasks, even if quoted fields hold line breaks.
    """
    required = T.StructType([T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS])
    records = read_records(spark, path, f"{run_dir(spark, 'csv_records')}/lines")
    headers = records.where("header").select("file", F.col("value").alias("names"))
    variants = {r["names"]: next(csv.reader([r["names"]])) for r in headers.select("names").distinct().collect()}
    for names in variants.values():
        problems = schema_problems(T.StructType([T.StructField(c, T.StringType()) for c in names]), required, REQUIRED_COLUMNS)
        if problems:
            raise SchemaMismatch("; ".join(problems))
    fields = [f for f in RAW_SCHEMA.fields if f.name != "source_line"]
    parts = [spark.createDataFrame([], RAW_SCHEMA)]
    for header, names in variants.items():
        rows = records.where("not header")
        if len(variants) > 1:
            rows = rows.join(headers.where(F.col("names") == header), "file", "left_semi")
        values = F.from_csv("value", ", ".join(f"c{i} string" for i in range(len(names))), _CSV_OPTIONS)
        rows = rows.select((F.col("number") + 1).alias("source_line"), values.alias("v"))
        text = rows.select("source_line", *[F.col(f"v.c{i}").alias(name) for i, name in enumerate(names) if name in RAW_SCHEMA.names])
        parts.append(text.select("source_line", *[(_typed(f) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]))
    return reduce(DataFrame.unionByName, parts)


#: What all values of a column must look like for it to get a type. Numbers are those that keep every
#: character when they are written again, so codes such as 0212 or 2E10 stay text.
_TYPES = {
    "boolean": "^(true|false)$",
    "bigint": "^(0|-?[1-9][0-9]{0,17})$",
    "double": r"^-?(0|[1-9][0-9]*)(\.[0-9]+(E-?[0-9]+)?)?$",
}


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files with column types found from all rows, and `source_line` numbering these in file order.

    A column without values, and dates, stay text. Missing-value tokens become null. Fails if
    nothing lies at the path or if files have different headers.
    """
    records = read_records(spark, path, f"{run_dir(spark, 'csv_records')}/lines")
    headers = [r["value"] for r in records.where("header").select("value").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise SchemaMismatch("the files have different headers" if headers else f"no header in {path}")
    names = next(csv.reader(headers))
    values = F.from_csv("value", ", ".join(f"c{i} string" for i in range(len(names))), _CSV_OPTIONS)
    rows = records.where("not header").select((F.col("number") + 1).alias("source_line"), values.alias("v"))
    text = missing_tokens_to_null(rows.select("source_line", *[F.col(f"v.c{i}").alias(name) for i, name in enumerate(names)]))
    fits = text.agg(*[F.every(F.col(f"`{name}`").rlike(pattern)).alias(f"{kind} {i}") for i, name in enumerate(names) for kind, pattern in _TYPES.items()]).first()
    kinds = [next((kind for kind in _TYPES if fits[f"{kind} {i}"]), "string") for i in range(len(names))]
    return text.select("source_line", *[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in zip(names, kinds, strict=True)])
