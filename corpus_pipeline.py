"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage reads what the one before it has written, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import language, packing, repetition, secrets, simhash, tables
from wardflow.runtime import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Short documents and those that mostly repeat themselves go."""
    return repetition.keep_good(docs)


def drop_unclear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a clear language go; the languages are learned from the labelled ones."""
    return language.keep_known(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one(docs, run_dir(spark, "simhash"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials in the texts are replaced by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, cut and placed into sequences of equal length."""
    return packing.pack(docs, tables.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language", drop_unclear_language),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to `documents` and returns the packed pieces."""
    path = run_dir(spark, "corpus")
    docs = tables.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
