"""Extendible hashing: shards of bounded size from a directory indexed by hash bits.

All documents begin in one shard. A shard over the byte limit is split in two by the next bit
of the hash, and only such shards are split, so a shard is named by as many leading bits as it
took. The sizes come from one histogram over hash prefixes that are a few bits longer than
needed; only prefixes that are themselves too large are counted again, with more bits.

The hash is that of the document's id. Where the rows of one id, or those without one, are too
large for a shard, they are numbered and hashed by their number as well.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import tables
from wardflow.runtime import run_dir

#: Bytes of text that a shard may hold.
SHARD_BYTES = 64 << 20
#: A histogram has so many bits more than even shards would take, and later ones go on by as many.
SPARE_BITS = 5
#: Bits of the hash; a shard can't be split beyond them.
HASH_BITS = 62


def hash_bits(*key: Column | str) -> Column:
    """The hash of a key as a number of HASH_BITS bits; all null keys share one."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS)


def build_directory(items: DataFrame, limit: int) -> DataFrame:
    """The shards of `items`, which has `hash` and `size` in bytes.

    Returns `depth`, `node` (the shard's leading bits as a number), `n_bytes` and `n_items`.
    A shard exceeds the limit only if it is a single item, or if its items share one hash.
    """
    total = items.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    above, below = 0, min(HASH_BITS, SPARE_BITS + ceil(log2(max(total / limit, 1))))
    shards, rest = None, items
    while True:
        fine = rest.groupBy(F.shiftrightunsigned("hash", HASH_BITS - below).alias("prefix")).agg(
            F.sum("size").alias("n_bytes"), F.count(F.lit(1)).alias("n_items"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        nodes = (fine.select("*", F.explode(F.sequence(F.lit(above), F.lit(below))).alias("depth"))
                 .groupBy("depth", F.expr(f"shiftrightunsigned(prefix, {below} - depth)").alias("node"))
                 .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_items").alias("n_items"), F.min("low").alias("low"), F.max("high").alias("high")))
        final = (F.col("n_bytes") <= limit) | (F.col("low") == F.col("high"))
        split = nodes.where(~final).select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
        leaves = nodes.where(final).withColumn("parent", F.shiftrightunsigned("node", 1)).join(split, ["depth", "parent"], "left_semi")
        if above == 0:
            leaves = leaves.unionByName(nodes.where(final & (F.col("depth") == 0)).withColumn("parent", F.lit(0).cast("long")))
        leaves = leaves.select("depth", "node", "n_bytes", "n_items")
        shards = leaves if shards is None else shards.unionByName(leaves)
        large = nodes.where(~final & (F.col("depth") == below)).select(F.col("node").alias("prefix"))
        if below == HASH_BITS or large.isEmpty():
            return shards
        rest = rest.join(large, F.shiftrightunsigned("hash", HASH_BITS - below) == F.col("prefix"), "left_semi")
        above, below = below, min(HASH_BITS, below + SPARE_BITS)


def assign(items: DataFrame, directory: DataFrame) -> DataFrame:
    """The items, which have a column `hash`, with the `depth` and `node` of their shard.

    The directory is indexed by as many bits as its typical shard has: a shallower shard stands
    at several places, and deeper ones share a place and are told apart by their own bits.
    """
    bits = int(directory.agg(F.coalesce(F.expr("percentile_approx(depth, 0.9)"), F.lit(0)).alias("bits")).first()["bits"])
    place = F.expr(f"""explode(if(depth >= {bits}, array(shiftrightunsigned(node, depth - {bits})),
                   sequence(shiftleft(node, {bits} - depth), shiftleft(node + 1, {bits} - depth) - 1)))""")
    index = directory.where("depth is not null").select("*", place.alias("place"))
    here = (F.shiftrightunsigned("hash", HASH_BITS - bits) == F.col("place")) & F.expr(f"shiftrightunsigned(hash, {HASH_BITS} - depth) = node")
    return items.join(index, here).drop("place")


def spread_hot(rows: DataFrame, path: str, limit: int) -> DataFrame:
    """The rows, which have `hash` and `size`, with a new hash for each row of a hash that is over the limit.

    Only those rows are written to `path`, so that their numbers stay the same from then on.
    """
    spark = rows.sparkSession
    sums = rows.groupBy("hash").agg(F.sum("size").alias("n_bytes"), F.count(F.lit(1)).alias("n_items"))
    sums.where((F.col("n_bytes") > limit) & (F.col("n_items") > 1)).select("hash").write.parquet(f"{path}/hashes")
    hot = spark.read.parquet(f"{path}/hashes")
    if hot.isEmpty():
        return rows
    numbered = rows.join(hot, "hash", "left_semi").withColumn("hash", hash_bits("hash", F.monotonically_increasing_id()))
    numbered.write.parquet(f"{path}/rows")
    return rows.join(hot, "hash", "left_anti").unionByName(spark.read.parquet(f"{path}/rows"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the documents to shards of at most `limit` bytes of text and return the directory.

    Each shard is one folder `<path>/documents/shard=b<bits>` with one file, written by a task of its own. A null text has no
    bytes. Rows that repeat an id stay together if they fit in a shard, as do rows without one.
    Only a single text over the limit exceeds it. Columns named `shard` are replaced.
    """
    spark, size = docs.sparkSession, F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "shard")).alias("row"), hash_bits(docs[doc_id]).alias("hash"), size.alias("size"))
    rows = spread_hot(rows, f"{path}/hot", limit)
    build_directory(rows.select("hash", "size"), limit).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(node), depth, '0')"))
    tasks = directory.select("depth", "node", (F.row_number().over(Window.orderBy("depth", "node")) - 1).alias("task"))  # a short row for each shard
    named = assign(rows.drop("size"), tasks).select("row.*", F.concat(F.lit("b"), bits).alias("shard"), F.struct("task").alias("shard_task"))
    named = named.repartitionById(max(directory.count(), 1), F.col("shard_task.task")).select(*[c for c in docs.columns if c != "shard"], "shard")
    named.write.partitionBy("shard").parquet(f"{path}/documents")
    return directory


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every row of `documents` to shards in the shared folder and reads back which shard holds it."""
    path = run_dir(spark, "shards")
    write_shards(tables.read(spark, folder, "documents"), path)
    return spark.read.parquet(f"{path}/documents").select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
