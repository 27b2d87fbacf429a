"""Ranked lexical search: the documents that match a query best, by term impacts.

A batch of queries is answered in one pass over the texts. Each document's impacts, one for each
query term it holds, are folded into a short sketch: terms are hashed to its coordinates, and a
coordinate keeps the largest impact. Looking up a query's terms in the sketch therefore gives an
upper bound of the document's score. Only documents whose bound reaches the score of the last
one on the list so far are scored exactly, the highest bounds first.

Every task keeps its own best list for each query, and the lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardflow.llm import tables

#: Documents on a query's list.
BEST = 50
#: Queries answered in one pass over the documents; more are answered in further passes.
QUERIES_AT_ONCE = 1000
#: Coordinates of a sketch.
SKETCH = 1024
#: Documents scored exactly at a time before the bounds are looked at again.
STEP = 64
#: Lists are merged in this many groups of tasks first.
MERGE_GROUPS = 256

#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are lowered.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return text.translate(_TERM_BYTES).split()


class Batch:
    """Queries as arrays of term numbers, and the statistics that weigh the terms."""

    def __init__(self, texts: list[str | None]):
        words = [sorted(set(terms((text or "").encode("utf-8", "replace")))) for text in texts]
        self.numbers = {word: i for i, word in enumerate(sorted({w for query in words for w in query}))}
        self.queries = [np.array([self.numbers[w] for w in query], np.int64) for query in words]
        self.coordinate = np.array([crc32(word) % SKETCH for word in self.numbers], np.int64)
        self.lookups = np.zeros((SKETCH, len(texts)))
        for i, query in enumerate(self.queries):
            np.add.at(self.lookups[:, i], self.coordinate[query], 1)
        self.weights = np.zeros(len(self.numbers), np.int64)
        self.n_docs = self.n_terms = 0

    def weigh(self, counts: dict[int, int]) -> None:
        """Set the weights from the documents per term, all documents with a term (at -1) and all terms (at -2)."""
        self.n_docs, self.n_terms = counts.get(-1, 0), counts.get(-2, 0)
        self.weights = np.array([floor(1000 * log((2 * self.n_docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(self.numbers))], np.int64)

    def count(self, texts: list[bytes]) -> dict[int, int]:
        """What `weigh` needs, for some of the texts."""
        counts = {-1: 0, -2: 0}
        for text in texts:
            words = terms(text)
            counts[-1] += bool(words)
            counts[-2] += len(words)
            for word in self.numbers.keys() & words:
                counts[self.numbers[word]] = counts.get(self.numbers[word], 0) + 1
        return counts

    def impacts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where a document holds a query term, as document * number of terms + term in ascending order, and its impact there."""
        size = max(len(self.numbers), 1)
        found, lengths = [np.empty(0, np.int64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = terms(text)
            lengths[i] = len(words)
            numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
            found.append(numbers[numbers >= 0] + i * size)
        places, times = np.unique(np.concatenate(found), return_counts=True)
        longer = 50 + 50 * lengths * self.n_docs // max(self.n_terms, 1)
        return places, self.weights[places % size] * (1_000_000_000 * times // (1000 * times + 20 * longer[places // size]))


class BestList:
    """The best (score, document) pairs of a query so far; equal scores rank by id, those without one last."""

    def __init__(self, size: int):
        self.size, self.rows = size, []

    @property
    def least(self) -> int:
        """The score that a document needs to get on the list."""
        return self.rows[-1][0] if len(self.rows) == self.size else 1

    def add(self, scores: list[int], ids: list[int | None]) -> None:
        least = self.least
        self.rows += [row for row in zip(scores, ids, strict=True) if row[0] >= least]
        self.rows = sorted(self.rows, key=lambda row: (-row[0], row[1] is None, row[1]))[:self.size]


def rank_block(batch: Batch, ids: list[int | None], texts: list[bytes], lists: list[BestList]) -> None:
    """Put documents on the lists of the queries that they match well enough."""
    places, impacts = batch.impacts(texts)
    if not len(places):
        return
    size = len(batch.numbers)
    sketches = np.zeros((len(texts), len(batch.lookups)))
    np.maximum.at(sketches, (places // size, batch.coordinate[places % size]), impacts)
    bounds = (sketches @ batch.lookups).astype(np.int64)
    for query, bound, best in zip(batch.queries, bounds.T, lists, strict=True):
        rest = np.flatnonzero(bound >= best.least)
        rest = rest[np.argsort(-bound[rest], kind="stable")]
        while len(rest) and bound[rest[0]] >= best.least:
            now, rest = rest[:STEP], rest[STEP:]
            wanted = now[:, None] * size + query
            at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            scores = np.where(places[at] == wanted, impacts[at], 0).sum(1)
            best.add(scores.tolist(), [ids[i] for i in now.tolist()])


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", query: str = "text") -> DataFrame:
    """`item_id`, `rank`, `doc_id` and `score` of the `best` documents for each query, of those that share a term with it.

    Every document is considered. Null and empty texts have no terms, so such a document matches
    nothing and such a query finds nothing. Repeated rows rank one after the other; documents
    without an id come last among equal scores. Queries may repeat, and get a list each. Other
    columns play no part.
    """
    spark, found = docs.sparkSession, None
    tables.ship_package(spark)
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    names = StructType([StructField("query", LongType()), StructField("item_id", queries.schema[item_id].dataType)])
    items = queries.select(queries[item_id], queries[query].cast("string")).toLocalIterator()
    while (some := list(islice(items, QUERIES_AT_ONCE))) or found is None:
        lists = _best_documents(rows, Batch([row[1] for row in some]), best)
        named = lists.join(spark.createDataFrame([(i, row[0]) for i, row in enumerate(some)], names), "query").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.unionByName(named)
    return found


def _best_documents(rows: DataFrame, batch: Batch, size: int) -> DataFrame:
    """`query` by its place in the batch, `rank`, `doc_id` and `score`."""
    def count(texts: pa.Array) -> list[pa.Array]:
        counts = batch.count(tables.utf8(texts))
        return [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())]

    totals = tables.map_columns(rows, ["text"], count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    batch.weigh({row["term"]: row["n"] for row in totals.collect()})  # no more rows than the queries have terms, and two

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [BestList(size) for _ in batch.queries]
        for some in batches:
            for start in range(0, some.num_rows, tables.ROWS_AT_ONCE):
                part = some.slice(start, tables.ROWS_AT_ONCE)
                rank_block(batch, part["doc_id"].to_pylist(), tables.utf8(part["text"]), lists)
        out = [(i, doc, score) for i, best in enumerate(lists) for score, doc in best.rows]
        columns = zip(*out, strict=True) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query", "doc_id", "score"])

    lists = rows.mapInArrow(run, "query long, doc_id long, score long").withColumn("task", F.spark_partition_id() % MERGE_GROUPS)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    merged = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query", "task").orderBy(*order))).where(F.col("rank") <= size)
    return merged.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= size).drop("task")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of `documents` that match each item of `benchmark` best."""
    return search(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
