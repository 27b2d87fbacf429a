"""What the corpus operators share: reading a table and running a function over Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wardflow.runtime import ship_package, table_path

#: Rows that one call of a batch function gets, so that its working memory stays small.
ROWS_AT_ONCE = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def map_columns(df: DataFrame, columns: list[Column | str], function: Callable[..., list[pa.Array]],
                schema: str) -> DataFrame:
    """Rows of `schema` that `function` makes of the given columns, a block of rows at a time.

    The function gets one Arrow array per column and returns one per field of the schema; it
    may return fewer or more rows than it got. Only the named columns leave the JVM.
    """
    ship_package(df.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(function(*part.columns), names=names)

    return df.select(*columns).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, verdict: Callable[[pa.Array], pa.Array], text: str = "text") -> DataFrame:
    """The rows, with all their columns, for whose text `verdict` returns true."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part.filter(verdict(part.column(at)))

    return docs.mapInArrow(run, docs.schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, none for a null."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def send_file(spark: SparkSession, path: str) -> str:
    """Send a file to all workers; returns the name that SparkFiles knows it by."""
    name = path.rsplit("/", 1)[-1]
    if not any(sent.endswith(f"/{name}") for sent in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path)
    return name


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
