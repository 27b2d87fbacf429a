"""Removal of passages that occur more than once, within a document or across documents.

A passage is a window of words. Comparing all windows would shuffle more than the texts
themselves, so documents are matched on seeds first. From each window the short run of words
with the smallest hash is taken as its anchor. Neighbouring windows mostly share theirs, and
equal windows have equal anchors at equal places, wherever they stand.

Documents are then joined on their anchors. An anchor found once has no repeated window. Where all places
of an anchor agree on all the words that its windows reach, to the left and to the right, every
window there is repeated. Only where they agree in part are the windows themselves compared, to
find how far each match extends. The union of all repeated windows is that of all maximal
repeats of at least the window's length.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import tables
from wardflow.llm.skew import look_up
from wardflow.runtime import run_dir

#: Words in a window, and in the anchors that windows are matched on.
WINDOW, ANCHOR = 35, 8
#: Words whose hashes a worker remembers at a time.
REMEMBERED = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _FACTOR
    return x ^ x >> np.uint64(29)


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words, put together from those of half as many."""
    single = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    out, have, power, size = np.zeros(len(words) + 1, np.uint64), 0, single, 1
    while True:
        if length & size:
            n = len(words) - have - size + 1
            out, have = _mix(~out[:n]) + power[have:have + n], have + size
        size *= 2
        if size > length:
            return out
        power = _mix(power[:len(power) - size // 2]) + power[size // 2:]


def find_seeds(words: list[bytes], window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where consecutive windows begin to share an anchor, the anchor's hash and that of all words they reach."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    short, long = run_hashes(words, anchor), run_hashes(words, window)
    at = np.lib.stride_tricks.sliding_window_view(short, window - anchor + 1).argmin(1)
    place = at + np.arange(len(long))
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    reach = np.add.reduceat(_mix(long + at.astype(np.uint64) * _FACTOR), starts)
    return starts, short[place[starts]], reach


def _key(text: Column) -> list[Column]:
    """Two hashes that stand for a text; a null text counts as an empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def _texts_with_seeds(docs: DataFrame, text: str, window: int, anchor: int) -> DataFrame:
    """A row for each text of a window or more: its key, how many rows have it, and its seeds."""
    def run(k1: pa.Array, k2: pa.Array, texts: pa.Array) -> list[pa.Array]:
        rows = []
        for i, value in enumerate(tables.utf8(texts)):
            words = value.split()
            if len(words) >= window:
                starts, anchors, reach = find_seeds(words, window, anchor)
                rows.append((i, len(words) - window + 1, starts, anchors.view(np.int64), reach.view(np.int64)))
        at, n, starts, anchors, reach = zip(*rows, strict=True) if rows else [[]] * 5
        at = pa.array(at, pa.int64())
        return [k1.take(at), k2.take(at), pa.array(n, pa.int32()), pa.array(starts, pa.list_(pa.int32())), pa.array(anchors, pa.list_(pa.int64())), pa.array(reach, pa.list_(pa.int64()))]

    found = tables.map_columns(docs, [*_key(docs[text]), docs[text].cast("string").alias("text")], run,
                               "k1 long, k2 long, windows int, starts array<int>, anchors array<long>, reach array<long>")
    seeds = F.first(F.struct("windows", "starts", "anchors", "reach")).alias("seeds")
    return found.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n"), seeds).select("k1", "k2", "n", "seeds.*")


def _compare_windows(docs: DataFrame, partial: DataFrame, text: str, window: int) -> DataFrame:
    """`k1`, `k2`, `n`, `start` and `hash` of each window in the ranges that `partial` lists for a text."""
    def run(k1: pa.Array, k2: pa.Array, n: pa.Array, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> list[pa.Array]:
        places, hashes = [], []
        for value, first, stop in zip(tables.utf8(texts), starts.to_pylist(), stops.to_pylist(), strict=True):
            at = np.concatenate([np.arange(a, b) for a, b in zip(first, stop, strict=True)])
            places.append(at)
            hashes.append(run_hashes(value.split(), window)[at].view(np.int64))
        return [k1, k2, n, pa.array(places, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))]

    texts = docs.select(*_key(docs[text]), docs[text].cast("string").alias("text")).groupBy("k1", "k2").agg(F.first("text").alias("text"))
    found = tables.map_columns(texts.join(partial, ["k1", "k2"]), ["k1", "k2", "n", "text", "ranges.start", "ranges.stop"], run,
                               "k1 long, k2 long, n long, starts array<int>, hashes array<long>")
    return found.select("k1", "k2", "n", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select("k1", "k2", "n", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))


def repeated_windows(docs: DataFrame, path: str, window: int = WINDOW, anchor: int = ANCHOR, text: str = "text") -> DataFrame:
    """The windows that occur anywhere else: `k1`, `k2` for the text, `n` rows that have it, and `ranges`.

    A range is a struct of the first window's `start` and the `stop` after the last one. Texts
    without a repeated window have no row. Texts and words are compared by their 64-bit hashes.
    """
    spark = docs.sparkSession
    _texts_with_seeds(docs, text, window, anchor).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    seeds = texts.select("n", F.explode(F.arrays_zip("anchors", "reach")).alias("seed"))
    anchors = seeds.groupBy(F.col("seed.anchors").alias("anchor")).agg(F.sum("n").alias("n"), (F.min("seed.reach") != F.max("seed.reach")).alias("in_part"))
    anchors.where("n > 1").write.parquet(f"{path}/anchors")

    stops = F.concat(F.slice("starts", 2, F.size("starts")), F.array("windows")).alias("stops")
    places = texts.select("k1", "k2", F.col("n").alias("copies"), F.explode(F.arrays_zip("anchors", "starts", stops)).alias("s"))
    places = places.select("k1", "k2", "copies", F.col("s.anchors").alias("anchor"), F.col("s.starts").alias("start"), F.col("s.stops").alias("stop"))
    matches = look_up(places, spark.read.parquet(f"{path}/anchors"), ["anchor"]).where("in_part or copies = 1")
    matches.select("k1", "k2", "copies", "start", "stop", "in_part").write.parquet(f"{path}/matches")
    matches = spark.read.parquet(f"{path}/matches")

    ranges = F.collect_list(F.struct("start", "stop")).alias("ranges")
    partial = matches.where("in_part").groupBy("k1", "k2").agg(F.first("copies").alias("n"), ranges)
    _compare_windows(docs, partial, text, window).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    windows.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").write.parquet(f"{path}/repeated")
    extended = look_up(windows.where("n = 1").drop("n"), spark.read.parquet(f"{path}/repeated"), ["hash"])

    # Of a text that several rows have, every window is repeated.
    whole = texts.where("n > 1").select("k1", "k2", "n", F.array(F.struct(F.lit(0).alias("start"), F.col("windows").alias("stop"))).alias("ranges"))
    single = matches.where("copies = 1 and not in_part").select("k1", "k2", "start", "stop").unionByName(extended.select("k1", "k2", "start", (F.col("start") + 1).alias("stop")))
    return whole.unionByName(single.groupBy("k1", "k2").agg(F.lit(1).cast("long").alias("n"), ranges))


def remove_repeats(docs: DataFrame, path: str, window: int = WINDOW, anchor: int = ANCHOR, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `text`, the words that are left with single spaces between them.

    Words are parted by ASCII white space. A word goes if it lies in a window of `window` words
    that also starts anywhere else, in the same document or another, whichever comes first; all
    places of a repeated passage are emptied. Repeated rows are repeats of each other. A null or
    empty text has no words, and nothing is removed from texts shorter than a window. Rows
    without an id, or with a repeated one, count like any other; other columns play no part.
    Intermediate tables are written under `path`.
    """
    repeated_windows(docs, path, window, anchor, text).write.parquet(f"{path}/ranges")
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"), *_key(docs[text]))

    def run(ids: pa.Array, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> list[pa.Array]:
        n_words, n_removed, kept = [], [], []
        for value, first, stop in zip(tables.utf8(texts), starts.to_pylist(), stops.to_pylist(), strict=True):
            words = value.split()
            n_words.append(len(words))
            if first:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.subtract.at(edges, np.array(stop) + (window - 1), 1)
                words = list(compress(words, np.cumsum(edges)[:-1] == 0))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

    found = look_up(rows, docs.sparkSession.read.parquet(f"{path}/ranges"), ["k1", "k2"], "left")
    return tables.map_columns(found, ["doc_id", "text", "ranges.start", "ranges.stop"], run, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every row of `documents` has and loses, and a digest of those it keeps."""
    kept = remove_repeats(tables.read(spark, folder, "documents"), run_dir(spark, "repeats"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
