"""Token ids on disk: one small zstandard frame per document, all sharing a trained dictionary.

A store is a Parquet table of blocks. Each block holds the ids of consecutive documents:

    bytes 0-31    SHA-256 of the dictionary
    bytes 32-35   width of an id in bytes, 2 or 4
    bytes 36-39   number of documents n
    then          n + 1 offsets of 8 bytes, from the first frame on
    then          n frames, each the compressed little-endian ids of one document

Columns beside the blocks tell which documents they hold, so one document takes reading one
block, and of that only its own frame is decompressed. The dictionary lies next to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import tables, wordtokens
from wardflow.runtime import run_dir

#: Documents the dictionary is trained on, about, and its size in bytes.
SAMPLE, DICTIONARY_BYTES = 1000, 64 << 10
#: Bytes that a document gives to the dictionary's training at most, from its start.
SAMPLE_BYTES = 16 << 10
#: A block ends with the document that takes it over this size.
BLOCK_BYTES = 1 << 20
BLOCKS = "part int, start long, n_tokens long, first_id long, last_id long, doc_ids array<long>, content binary"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for frames like the samples; of few samples, their own bytes serve as one."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def pack_block(frames: list[bytes], dictionary: bytes, width: int) -> bytes:
    offsets = np.cumsum([0, *map(len, frames)]).astype("<u8")
    return sha256(dictionary).digest() + np.array([width, len(frames)], "<u4").tobytes() + offsets.tobytes() + b"".join(frames)


class Reader:
    """Reads documents out of blocks that were written with a dictionary."""

    def __init__(self, dictionary: bytes):
        self.digest = sha256(dictionary).digest()
        self.decompress = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(dictionary)).decompress

    def document(self, block: bytes, place: int) -> np.ndarray:
        """Ids of the document at a place in a block."""
        if block[:32] != self.digest:
            raise ValueError("the block was written with another dictionary")
        width, n = np.frombuffer(block, "<u4", 2, 32).tolist()
        start, end = np.frombuffer(block, "<u8", 2, 40 + 8 * place).tolist()
        frames = 40 + 8 * (n + 1)
        return np.frombuffer(self.decompress(block[frames + start:frames + end]), f"<u{width}").astype("<u4")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write them to `path` in ascending order of their ids.

    `tokenizer` is the path of a tokenizer file. A null text is an empty one, which has the end
    id alone. Rows that repeat an id follow each other, in the order of their texts; rows
    without an id come first. Other columns play no part.
    """
    spark = docs.sparkSession
    name = tables.send_file(spark, tokenizer)
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    width = 2 if wordtokens.vocabulary_size(tokenizer) <= 1 << 16 else 4

    def serialize(texts: pa.Array) -> list[bytes]:
        return [ids.astype(f"<u{width}").tobytes() for ids in wordtokens.encode_all(texts, name, end_id)]

    share = SAMPLE / max(rows.count(), 1)
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).distinct()
    starts = tables.map_columns(drawn, ["text"], lambda texts: [pa.array([ids[:SAMPLE_BYTES] for ids in serialize(texts)], pa.binary())], "ids binary")
    samples = starts.limit(2 * SAMPLE).collect()  # copies are drawn once, so hardly ever more than the limit
    dictionary = train_dictionary(sorted(bytes(row["ids"]) for row in samples))
    spark.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        compress = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary), write_content_size=True).compress
        keys, frames, size, n_tokens = [], [], 0, 0

        def block() -> pa.RecordBatch:
            known = [k for k in keys if k is not None] or [None]
            values = [part, start, n_tokens, known[0], known[-1], keys, pack_block(frames, dictionary, width)]
            kinds = [pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, tables.ROWS_AT_ONCE):
                some = batch.slice(at, tables.ROWS_AT_ONCE)
                for key, raw in zip(some["doc_id"].to_pylist(), serialize(some["text"]), strict=True):
                    keys.append(key)
                    frames.append(compress(raw))
                    size += len(frames[-1])
                    n_tokens += len(raw) // width
                    if size >= BLOCK_BYTES:
                        yield block()
                        start += n_tokens
                        keys, frames, size, n_tokens = [], [], 0, 0
        if frames:
            yield block()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])


def fetch(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """Ids of one document, from the only block that can hold it; one array for each row with this id."""
    reader = Reader(read_dictionary(spark, path))
    found = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).select("doc_ids", "content").collect()
    return [reader.document(bytes(row["content"]), i) for row in found for i, key in enumerate(row["doc_ids"]) if key == doc_id]


def summarise_store(spark: SparkSession, path: str) -> DataFrame:
    """Reads a store back: for each document its place among all ids, their number and a CRC-32 of them."""
    dictionary = read_dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(parts: pa.Array, starts: pa.Array, keys: pa.Array, contents: pa.Array) -> list[pa.Array]:
        reader, rows = Reader(dictionary), []
        for part, start, ids, content in zip(*(x.to_pylist() for x in (parts, starts, keys, contents)), strict=True):
            for place, key in enumerate(ids):
                tokens = reader.document(content, place)
                rows.append((part, key, start, len(tokens), crc32(tokens)))
                start += len(tokens)
        return [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True) if rows else [[]] * 5, [pa.int32(), *[pa.int64()] * 4], strict=True)]

    found = tables.map_columns(blocks, ["part", "start", "doc_ids", "content"], run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each task that wrote the store
    before = totals.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the ids of every row of `documents` to a new store in the shared folder and summarises it from there."""
    path = run_dir(spark, "token-store")
    write_store(tables.read(spark, folder, "documents"), path, tokenizer or tables.tokenizer_file("word_bpe_49k.json"))
    return summarise_store(spark, path)
