"""Packing token sequences of a fixed length so that each costs a model about the same.

Attention makes a long document dearer than short ones with as many tokens. Documents are
therefore placed in descending order of length, each into the sequence that costs least so far
and still has room, and cut only where the room ends. Every task packs its own documents, a
block at a time, and hands the tokens that don't fill a sequence on to its next block.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import tables, wordtokens

LENGTH = 2048
#: Width of the model that costs are estimated for. A piece of n tokens costs n + n * n / (6 * WIDTH).
WIDTH = 1024
#: A task's sequence numbers begin at its own number times this.
TASK_STRIDE = 1 << 36
FIELDS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
          "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.list_(pa.int32())}


def cost(n: int, width: int = WIDTH) -> float:
    """Relative cost of training on a piece: linear for the layers, quadratic for attention."""
    return n + n * n / (6 * width)


def place(pieces: list[tuple[int, int, int]], rooms: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Distribute pieces (document, start, length) over sequences with the given rooms.

    The rooms must add up to the pieces. Returns (document, start, length, sequence, offset).
    """
    placed = []
    used = [0] * len(rooms)
    cheapest = [(0.0, i) for i in range(len(rooms))]
    heapify(cheapest)
    for doc, start, length in sorted(pieces, key=lambda piece: -piece[2]):
        while length:
            spent, i = heappop(cheapest)
            n = min(length, rooms[i] - used[i])
            placed.append((doc, start, n, i, used[i]))
            used[i] += n
            start, length = start + n, length - n
            if used[i] < rooms[i]:
                heappush(cheapest, (spent + cost(n), i))
    return placed


def hold_back(pieces: list[tuple[int, int, int]], n: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Split off the last n tokens of a list of pieces; returns what stays and what was split off."""
    stay, held = list(pieces), []
    while n:
        doc, start, length = stay.pop()
        cut = min(n, length)
        held.append((doc, start + length - cut, cut))
        if cut < length:
            stay.append((doc, start, length - cut))
        n -= cut
    return stay, held


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 1, with_ids: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    `tokenizer` is the path of a tokenizer file. All sequences are `length` tokens long but for
    the last ones of each task, whose lengths are powers of two, so nothing is padded. A null
    text is an empty one, which has the end id alone, so every row is packed; repeated rows are
    packed each, and other columns play no part. `ids` holds a piece's tokens if asked for.
    """
    name = tables.send_file(docs.sparkSession, tokenizer)
    tables.ship_package(docs.sparkSession)
    fields = {k: v for k, v in FIELDS.items() if with_ids or k != "ids"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() * TASK_STRIDE
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        pieces: list[tuple[int, int, int]] = []

        def rows(rooms: list[int]) -> pa.RecordBatch:
            out = []
            for doc, start, n, sequence, offset in place(pieces, rooms):
                tokens = ids[doc][start:start + n]
                base = starts[doc]
                out.append((keys[doc], base + start, n, crc32(tokens.tobytes()), base + totals[doc], first + sequence, offset, tokens.view(np.int32)))
            columns = zip(*out, strict=True) if out else [[]] * len(FIELDS)
            return pa.RecordBatch.from_arrays([pa.array(values, FIELDS[k]) for k, values in zip(FIELDS, columns, strict=True) if k in fields], names=list(fields))

        starts: list[int] = []
        totals: list[int] = []
        for batch in batches:
            for at in range(0, batch.num_rows, tables.ROWS_AT_ONCE):
                some = batch.slice(at, tables.ROWS_AT_ONCE)
                new = wordtokens.encode_all(some["text"], name, end_id)
                pieces += [(len(ids) + i, 0, len(x)) for i, x in enumerate(new)]
                ids += new
                keys += some["doc_id"].to_pylist()
                starts += [0] * len(new)
                totals += map(len, new)
                n, rest = divmod(sum(piece[2] for piece in pieces), length)
                pieces, held = hold_back(pieces, rest)
                yield rows([length] * n)
                first += n
                # Of the documents, only the tokens that were held back are still needed.
                kept = [(keys[doc], ids[doc][start:start + k], starts[doc] + start, totals[doc] - start) for doc, start, k in held]
                keys, ids, starts, totals = (list(x) for x in zip(*kept, strict=True)) if kept else ([], [], [], [])
                pieces = [(i, 0, len(x)) for i, x in enumerate(ids)]
        rest = sum(piece[2] for piece in pieces)
        yield rows([1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1])

    kinds = {"ids": "array<int>"}
    return (docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, ", ".join(f"{k} {kinds.get(k, 'long')}" for k in fields)))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Packs every row of `documents`; each piece comes with a CRC-32 of its ids in place of them."""
    return pack(tables.read(spark, folder, "documents"), tokenizer or tables.tokenizer_file("word_bpe_49k.json"), with_ids=False)
