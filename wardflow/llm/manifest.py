"""A Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each row.

Every row is a leaf. The leaves of a group are numbered in order, and each run of FANOUT
neighbours is hashed to a node of the next level, until one is left: the group's subroot. The
subroots are put together to the root in the same way. With the siblings on its way to the root,
anyone who holds one row can tell whether it belongs to the dataset, without any other row.

A level is built by joining its nodes with themselves: the first node of each run meets the
others by their distance from it, and its row then holds the whole run and gives the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes that are hashed to one of the next level.
FANOUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, and a dash for a null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number(rows: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Adds `at`, each row's place in its `tree` from 0 by the columns of `order`, nulls first, and the tree's `size`.

    The rows are sorted over many tasks, and a tree may span any number of them. Only their
    counts, a row for each task and each tree in it, are put in line.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = _write(ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), path)
    parts = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def next_level(nodes: DataFrame) -> DataFrame:
    """The runs of a level: `tree`, `at` and `size` of the parents, their `hash`, and `members`, the hashes of the run."""
    many, slot = nodes.where("size > 1"), F.col("at") % FANOUT
    runs = many.where(slot == 0).select("tree", "at", "size", F.col("hash").alias("h0"))
    for k in range(1, FANOUT):
        runs = runs.join(many.where(slot == k).select("tree", (F.col("at") - k).alias("at"), F.col("hash").alias(f"h{k}")), ["tree", "at"], "left")
    members = F.array_compact(F.array(*(f"h{k}" for k in range(FANOUT))))
    return runs.select("tree", F.expr(f"at div {FANOUT}").alias("at"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
                       F.sha2(F.array_join(members, ""), 256).alias("hash"), members.alias("members"))


def build_levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The runs of every level from the leaves up, until each tree has a single node."""
    levels, size = [], nodes.agg(F.max("size").alias("n")).first()["n"] or 0
    while size > 1:
        levels.append(_write(next_level(nodes), f"{path}/{len(levels)}"))
        nodes, size = levels[-1], -(-size // FANOUT)
    return levels


def roots(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """`tree`, the `hash` of its last node and the `level` on which that lies, 0 for a lone leaf."""
    found = [level.where("size = 1").select("tree", "hash", F.lit(i).alias("level")) for i, level in enumerate([nodes, *levels])]
    return reduce(DataFrame.unionByName, found)


def _siblings(slot: Column) -> Column:
    """The other members of a run as they are hashed: those to the left and those to the right of a slot."""
    return F.struct(F.array_join(F.slice("members", 1, slot), "").alias("left"),
                    F.array_join(F.slice("members", slot + 2, FANOUT), "").alias("right"))


def add_proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with `subroot` and `proof`, the siblings on the way up, continued by the `proof` of their tree in `tops`."""
    above = None
    for i in range(len(levels), -1, -1):
        ends = tops.where(F.col("level") == i).select("tree", F.lit(0).cast("long").alias("at"), "subroot", "proof")
        if i < len(levels):  # of the nodes of this level, those that have a parent
            runs = levels[i].select("tree", "at", "members").join(above, ["tree", "at"])
            if i == 0:
                runs = leaves.where("size > 1").withColumns({"slot": (F.col("at") % FANOUT).cast("int"), "at": F.expr(f"at div {FANOUT}")}).join(runs, ["tree", "at"])
                found = runs.withColumn("proof", F.concat(F.array(_siblings(F.col("slot"))), F.col("proof"))).drop("slot", "members", "at")
                return found.unionByName(leaves.where("size = 1").join(ends.drop("at"), "tree").drop("at"))
            runs = runs.select("*", F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("slot"))
            ends = ends.unionByName(runs.select("tree", (F.col("at") * FANOUT + F.col("slot")).alias("at"), "subroot", F.concat(F.array(_siblings(F.col("slot"))), F.col("proof")).alias("proof")))
        above = ends
    return leaves.join(above.drop("at"), "tree").drop("at")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def build_manifest(docs: DataFrame, path: str, columns: tuple[str, ...] = COLUMNS, group: str = "lang", key: str = "doc_id",
                   carry: dict[str, Column] | None = None) -> DataFrame:
    """`doc_id`, `leaf`, `subroot`, `root` and `proof` for each row, with further columns if `carry` names some.

    Leaves are in order of `key` within their `group`; nulls come first in both, and rows that
    share a key are ordered by their hash, so the root doesn't depend on how the table is stored.
    Repeated rows are leaves of their own. Columns that aren't named play no part. A table
    without rows has no root. Intermediate tables are written under `path`.
    """
    tree = F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit(""))  # null sorts first and joins like any other
    hashed = docs.select(tree.alias("tree"), docs[key].alias("doc_id"), leaf_hash([docs[c] for c in columns]).alias("hash"), *(column.alias(name) for name, column in (carry or {}).items()))
    hashed = _write(hashed.withColumn("copy", F.monotonically_increasing_id()), f"{path}/hashed")
    leaves = _write(number(hashed, f"{path}/ordered", ["doc_id", "hash", "copy"]).drop("copy"), f"{path}/leaves")
    levels = build_levels(leaves, f"{path}/levels")
    subroots = _write(roots(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash", "level"), f"{path}/subroots")
    tops = _write(number(subroots, f"{path}/groups", ["group"]), f"{path}/tops")
    upper = build_levels(tops, f"{path}/upper")
    root = roots(tops, upper).first()
    ends = roots(tops, upper).select("tree", "level", F.lit("").alias("subroot"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("proof"))
    known = add_proofs(tops.withColumnRenamed("level", "height"), upper, ends).select(F.col("group").alias("tree"), F.col("height").alias("level"), F.col("hash").alias("subroot"), "proof")
    found = add_proofs(leaves, levels, _write(known, f"{path}/known"))
    return found.select("doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(root and root["hash"]).cast("string").alias("root"), "proof", *(carry or {}))


def verify_rows(docs: DataFrame, path: str, received: dict[str, str], columns: tuple[str, ...] = COLUMNS, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Whether each row, as someone else has received it, still belongs to the dataset.

    `received` names the columns with the received values of those in `columns` that may differ.
    Returns `doc_id`, `leaf`, `subroot` and `root` of the dataset, `proof_sha256` over the
    siblings from the leaf to the root, `folded_root`, to which the received row and these
    siblings lead, and `verified`. Nulls and repeated rows are treated as in `build_manifest`.
    """
    found = build_manifest(docs, path, columns, group, key, {"received_leaf": leaf_hash([docs[received.get(c, c)] for c in columns])})
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["left"], run["right"])), "")
    found = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("received_leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
