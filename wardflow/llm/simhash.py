"""Near-duplicate documents by SimHash, with fingerprints joined by a general pigeonhole principle.

A document's fingerprint has a bit set if over half of its shingles' hashes have it, so similar
documents differ in few bits. Their 64 bits are divided into parts, and each part i is given a
threshold t_i. If the thresholds add up to the allowed distance less the number of parts plus
one, two fingerprints within that distance agree up to t_i bits in at least one part. Each
fingerprint is therefore looked up under every value within t_i of its own, part by part, and
what is found is verified over all bits.

Bits that tend to agree go to one part, where they do least harm, and the thresholds are chosen
by dynamic programming so that as few pairs as possible need verifying.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import tables
from wardflow.llm.components import connected_components
from wardflow.llm.skew import look_up
from wardflow.runtime import run_dir

BITS = 64
#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, DISTANCE = 3, 3
SEED = 42
#: Two parts of 32 bits keep chance matches rare up to billions of fingerprints.
PARTS = 2


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text in UTF-8. Case of A-Z and white space don't matter; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and `print`, the fingerprint as a signed long, for each document."""
    def run(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        return [ids, pa.array(np.array([fingerprint(t, shingle) for t in tables.utf8(texts)], np.uint64).view(np.int64))]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")], run, "doc_id long, print long")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, at [i, j], with their number at [BITS, BITS]."""
    def run(values: pa.Array) -> list[pa.Array]:
        bits = np.unpackbits(np.asarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits = np.c_[bits, np.ones(len(bits), np.uint8)].astype(np.float64)
        together = (bits.T @ bits).astype(np.int64).ravel()
        return [pa.array(np.arange(len(together))), pa.array(together)]

    out = np.zeros((BITS + 1) ** 2, np.int64)
    for row in tables.map_columns(prints, ["print"], run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row["cell"]] = row["n"]
    return out.reshape(BITS + 1, BITS + 1)


def group_bits(together: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Divide the bits into equal parts, each built around a bit by adding those most correlated with it."""
    n = max(together[BITS, BITS], 1)
    share = together[BITS, :BITS] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together[:BITS, :BITS] / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [max(free, key=lambda bit: related[bit, free].sum())]
        free.remove(group[0])
        while free and len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            group.append(max(free, key=lambda bit: related[bit, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def thresholds(together: np.ndarray, groups: list[list[int]], distance: int = DISTANCE) -> list[int]:
    """The threshold of each part, -1 to leave it out, for the fewest lookups and expected candidates.

    For each part the chance that two fingerprints differ in at most t of its bits follows from
    how often each bit is set. The best thresholds that add up to what the distance needs are
    then built up part by part.
    """
    n = max(int(together[BITS, BITS]), 1)
    share = together[BITS, :BITS] / n
    differ = 2 * share * (1 - share)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of thresholds, each counted from -1
    for group in groups:
        chance = np.zeros(distance + 2)
        chance[0] = 1.0
        for bit in group:
            chance[1:] = chance[1:] * (1 - differ[bit]) + chance[:-1] * differ[bit]
            chance[0] *= 1 - differ[bit]
        costs = [0.0]
        for t in range(distance + 1):
            lookups = sum(1 for k in range(t + 1) for _ in combinations(group, k))
            costs.append(lookups + n * float(chance[:t + 1].sum()))
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, extra in enumerate(costs):
                if total + t <= distance + 1 and spent + extra < step.get(total + t, (np.inf,))[0]:
                    step[total + t] = spent + extra, [*chosen, t - 1]
        best = step
    return best[distance + 1][1]


def similar_pairs(prints: DataFrame, distance: int = DISTANCE, parts: int = PARTS) -> DataFrame:
    """All pairs of different fingerprints within the distance, as `a` < `b`; a pair may come once per part."""
    together = bit_statistics(prints)
    groups = group_bits(together, parts)
    pairs = None
    for group, most in zip(groups, thresholds(together, groups, distance), strict=True):
        if most < 0:
            continue
        signed = lambda bits: int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))
        changes = F.array(*(F.lit(signed(bits)).cast("long") for k in range(most + 1) for bits in combinations(group, k)))
        value = F.col("print").bitwiseAND(F.lit(signed(group)).cast("long"))
        probes = prints.select(F.col("print").alias("a"), value.alias("own"), F.explode(changes).alias("change")).select("a", F.col("own").bitwiseXOR(F.col("change")).alias("value"))
        # Spark's size estimate leaves out the explosion, so it would broadcast the probes.
        index = prints.select(F.col("print").alias("b"), value.alias("value")).hint("merge")
        near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
        found = probes.join(index, (probes["value"] == index["value"]) & near).select("a", "b")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def near_duplicates(docs: DataFrame, path: str, shingle: int = SHINGLE, distance: int = DISTANCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `fingerprint` in hexadecimal and `component_id` for each document.

    The component is named by the smallest id that can be reached over links between documents
    whose fingerprints differ in at most `distance` bits. Documents without a word, nulls
    included, share fingerprint zero and are linked like any other. Equal fingerprints are
    compared as one, so copies cost nothing. A row without an id gets its component but names
    none; repeated rows get equal results, and other columns play no part. Intermediate tables
    are written under `path`.
    """
    spark = docs.sparkSession
    fingerprints(docs, shingle, doc_id, text).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    documents.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    connected_components(similar_pairs(prints, distance), f"{path}/links").write.parquet(f"{path}/linked")
    linked = spark.read.parquet(f"{path}/linked")
    member = prints.join(linked, prints["print"] == linked["node"]).select("print", "component", "first")
    smallest = member.unionByName(prints.join(linked.select("component").distinct(), F.col("print") == F.col("component")).select("print", "component", "first"))
    names = smallest.groupBy("component").agg(F.min("first").alias("smallest"))
    grouped = smallest.join(names, "component").select("print", "smallest")
    prints.join(grouped, "print", "left").select("print", "n", F.coalesce("smallest", "first").alias("component_id")).write.parquet(f"{path}/classes")
    return look_up(documents, spark.read.parquet(f"{path}/classes"), ["print"]).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest id.

    All columns stay. Rows are numbered and grouped by that number, so a text found nowhere else
    stays even if its id is null or repeated. A row without an id stands for its group only if
    no other has one.
    """
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(f"{path}/rows")
    rows = docs.sparkSession.read.parquet(f"{path}/rows")
    ids = rows.select("key", F.col("row")[doc_id].alias("id"), F.col("row")[text].alias("text"))
    groups = near_duplicates(ids, path, doc_id="key").select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    kept = ids.select("key", "id").join(groups, "key").groupBy("component_id").agg(first).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every row of `documents`."""
    return near_duplicates(tables.read(spark, folder, "documents"), run_dir(spark, "simhash"))
