"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the vectors to eight random directions and decodes the result to
the nearest point of the E8 lattice, the densest packing in eight dimensions. A vector is filed
under that point and the neighbouring lattice points nearest to it, so that similar vectors share
at least one cell of some table. Vectors that share a cell are compared by cosine.

Cells are compared in blocks of bounded size. A pair that shares several cells counts in the
first of them alone, so a task can add up links without listing them, however many there are.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import tables
from wardflow.llm.components import connected_components
from wardflow.llm.skew import look_up
from wardflow.runtime import run_dir

#: Smallest cosine of linked vectors.
COSINE = 0.98
#: Tables, lattice points per table that a vector is filed under, and the size of the projected unit sphere in lattice units.
TABLES, POINTS, SCALE = 8, 3, 1.5
#: Vectors of a cell that are compared at once with as many others.
BLOCK = 1024

#: The 240 shortest vectors of the lattice: its neighbours of zero.
NEIGHBOURS = np.array([[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
                      + [signs for signs in product((0.5, -0.5), repeat=8) if signs.count(-0.5) % 2 == 0])


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole numbers with an even sum, or all of them plus a half."""
    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        rows = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(y - point)[rows].argmax(1)
        point[rows, worst] += np.where(y[rows, worst] >= point[rows, worst], 1, -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys of the cells that unit vectors are filed under, sorted within each row; labels never share one but by chance."""
    n, size = vectors.shape
    mix = np.random.default_rng(size).integers(1, 1 << 62, (TABLES, 10), dtype=np.uint64) * 2 + 1
    keys = []
    for table in range(TABLES):
        x = vectors @ np.random.default_rng((table, size)).normal(0, SCALE, (size, 8))
        home = nearest_points(x)
        near = np.argpartition(-((x - home) @ NEIGHBOURS.T), POINTS - 1, axis=1)[:, :POINTS - 1]
        for point in (home, *(home + NEIGHBOURS[near[:, i]] for i in range(POINTS - 1))):
            doubled = (2 * point).astype(np.int64).view(np.uint64)
            key = (doubled * mix[table, :8]).sum(1, dtype=np.uint64) + labels.view(np.uint64) * mix[table, 8] + mix[table, 9]
            keys.append((key ^ key >> np.uint64(31)) * mix[0, 9])
    return np.sort(np.stack(keys, 1).view(np.int64), axis=1)


def compare(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, cell: int, side: np.ndarray, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Links among the vectors of a block: their number per vector, and the smallest id each is connected to here.

    Pairs that share an earlier cell are left to that one. If `side` has two values, only pairs
    of different sides are compared.
    """
    linked = vectors @ vectors.T >= cosine
    if side.any() and not side.all():
        linked &= side[:, None] != side[None]
    np.fill_diagonal(linked, False)
    at = np.flatnonzero(linked.any(1))
    linked, low = linked[np.ix_(at, at)], ids.copy()
    row, column = np.nonzero(keys[at] < cell)
    _, number = np.unique(keys[at][row, column], return_inverse=True)
    filed = np.zeros((len(at), number.max(initial=-1) + 1), np.float32)
    filed[row, number] = 1
    linked &= filed @ filed.T == 0
    links = np.zeros(len(ids), np.int64)
    links[at] = linked @ copies[at]
    known = ids[at]
    while len(at):
        lower = np.minimum(known, np.where(linked, known[None], np.iinfo(np.int64).max).min(1))
        if (lower == known).all():
            break
        known = lower
    low[at] = known
    return links, low


def near_duplicates(embeddings: DataFrame, path: str, cosine: float = COSINE, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for each vector.

    Vectors are linked if their labels are equal and their cosine is at least `cosine`;
    `component_id` is the smallest id reached over links, and the vector with that id is kept.
    A vector that is null, zero or holds a null or a number that isn't finite links with
    nothing, nor does one without a label, nor vectors of different lengths. Equal vectors are
    compared as one. Rows that repeat an id, or have none, count as vectors of their own; a group
    in which no vector has an id has no `component_id`, and its vectors are kept. Other columns
    play no part. Intermediate tables are written under `path`.
    """
    spark = embeddings.sparkSession
    vector = F.transform(embeddings[embedding].cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 is 0.0
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(embeddings[vec_id].cast("long").alias("vec_id"), embeddings[label].cast("long").alias("label"), vector.alias("vector"))
    rows = rows.withColumn("usable", usable).withColumn("hash", F.xxhash64("label", "vector"))
    classes = rows.where("usable").groupBy("hash", "label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = classes.withColumn("key", F.monotonically_increasing_id())  # ids can be null or repeated

    def file(hashes: pa.Array, labels: pa.Array, vectors: pa.Array, ids: pa.Array, copies: pa.Array, numbers: pa.Array) -> list[pa.Array]:
        sizes = np.diff(np.asarray(vectors.offsets))
        keys = np.zeros((len(ids), TABLES * POINTS), np.int64)
        units: list[np.ndarray] = [np.empty(0)] * len(ids)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            x = np.stack([np.asarray(vectors[i].values) for i in at.tolist()])
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            keys[at] = cells(x, np.asarray(labels)[at])
            for i, unit in zip(at, x, strict=True):
                units[i] = unit
        return [hashes, labels, vectors, ids, copies, numbers, pa.array(units, pa.list_(pa.float64())), pa.array(list(keys), pa.list_(pa.int64()))]

    tables.map_columns(classes, ["hash", "label", "vector", "id", "copies", "key"], file,
                       "hash long, label long, vector array<double>, id long, copies long, key long, unit array<double>, cells array<long>").write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    filed = vectors.select("key", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = filed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = filed.join(shared, "cell").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    members = members.select("key", "cell", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.select("key", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("long").alias("side"))

    def compare_block(block: pa.Table) -> pa.Table:
        ids = block["key"].to_numpy()
        units, keys = (np.stack(block[name].to_numpy()) for name in ("unit", "cells")) if len({len(u) for u in block["unit"]}) == 1 else (np.zeros((len(ids), 1)), np.zeros((len(ids), 1), np.int64))
        links, low = compare(ids, units, block["copies"].to_numpy(), keys, block["cell"][0].as_py(), block["side"].to_numpy(), cosine)
        at = np.flatnonzero(links)
        return pa.table({"key": ids[at], "links": links[at], "low": low[at]})

    tables.ship_package(spark)
    (members.join(vectors.select("key", "copies", "unit", "cells"), "key").groupBy("cell", "i", "j")
     .applyInArrow(compare_block, "key long, links long, low long").write.parquet(f"{path}/links"))
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links.select(F.col("key").alias("a"), F.col("low").alias("b")), f"{path}/groups")
    members = vectors.select("key", "id").join(groups, F.col("key") == F.col("node"), "left").select("key", "id", F.coalesce("component", "key").alias("component"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = members.join(smallest, "component").select("key", "component_id")
    found = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = vectors.select("hash", "label", "vector", "key", "copies").join(found, "key", "left").join(groups, "key")
    named.select("hash", "label", "vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id").write.parquet(f"{path}/named")
    linked = look_up(rows.where("usable"), spark.read.parquet(f"{path}/named"), ["hash", "label", "vector"], n="copies").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return linked.unionByName(alone).select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.equal_null("vec_id", component).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicates for every row of `embeddings`."""
    return near_duplicates(tables.read(spark, folder, "embeddings"), run_dir(spark, "lattice"))
