"""Operators that compare or distribute documents and vectors: near-duplicates, shards, the pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import lattice, sharding, simhash
from wardflow.llm.components import connected_components


def smallest_reachable(nodes, linked):
    """Component of each node by trying all pairs."""
    of = {n: n for n in nodes}

    def root(x):
        while of[x] != x:
            x = of[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                low, high = sorted((root(a), root(b)))
                of[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark, tmp_path):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    links = [*chain, *star, (560, 559), (7, 7), (None, 3), (9, 8), (8, 9)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), str(tmp_path)).collect()
    assert {r["node"]: r["component"] for r in found if r["node"] != r["component"]} == {
        **{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 561)}, 9: 8}


def test_no_links_no_components(spark, tmp_path):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), str(tmp_path)).count() == 0


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_pigeonhole_finds_all_similar_fingerprints(spark, parts):
    rng = np.random.default_rng(parts)
    base = rng.integers(0, 1 << 63, 60, dtype=np.int64)
    prints = set(base.tolist())
    for value in base.tolist() * 4:
        for bit in rng.integers(0, 64, rng.integers(1, 6)).tolist():
            value ^= (1 << bit) - (1 << 64 if bit == 63 else 0)
        prints.add(value)
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    found = {(r["a"], r["b"]) for r in simhash.similar_pairs(table, parts=parts).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_thresholds_avoid_a_part_whose_bits_agree():
    together = np.full((65, 65), 250_000)
    together[64, :64] = together[:64, 64] = 500_000
    together[64, 64] = 1_000_000
    together[64, :32] = 1000  # the first 32 bits are nearly always 0, so they tell little
    groups = [list(range(32)), list(range(32, 64))]
    even, uneven = simhash.thresholds(together, groups), simhash.thresholds(together, groups[::-1])
    assert sum(even) == sum(uneven) == 2 and even == uneven[::-1] and even[0] < even[1]


def test_near_duplicate_documents(spark, tmp_path):
    random.seed(6)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", "one", "ONE ", "two words"]
    for _ in range(12):  # groups of copies with a word changed here and there
        text = random.choices(words, k=300)
        for _ in range(random.randint(1, 5)):
            texts.append(" ".join(text))
            text = [*text]
            text[random.randrange(300)] = "other"
    rows = [(i + 3, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id bigint, text string, fingerprint string, component_id string")
    found = simhash.near_duplicates(docs, f"{tmp_path}/a").collect()
    assert len(found) == len(rows) + 1
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    assert prints[3] == prints[4] == 0 and prints[5] == prints[6]
    want = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    kept = simhash.keep_one(docs, f"{tmp_path}/b")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0), f"{tmp_path}/c").count() == 0


def test_texts_without_an_id_of_their_own_are_kept(spark, tmp_path):
    random.seed(11)
    a, b, c, d, e = (" ".join(random.choices([f"word{i}" for i in range(400)], k=100)) for _ in range(5))
    rows = [(None, a), (None, b), (1, c), (1, d), (2, d), (None, c), (7, e), (3, e), (None, b)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path)).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept)) == sorted([(0, a), (0, b), (1, c), (1, d), (3, e)])


def test_fingerprint_hashes_as_spark_does(spark):
    text = "Alpha beta\tgamma alpha BETA gamma Été"
    w = text.encode().lower().decode().split()
    hashes = spark.createDataFrame([(" ".join(w[i:i + 3]),) for i in range(len(w) - 2)], "s string").select(F.xxhash64("s")).collect()
    ones = [sum(h[0] >> bit & 1 for h in hashes) for bit in range(64)]
    assert simhash.fingerprint(text.encode()) == sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(hashes))


def test_nearest_lattice_point_has_no_nearer_neighbour():
    x = np.random.default_rng(0).normal(0, 3, (500, 8))
    rest = x - lattice.nearest_points(x)
    nearest = np.min([((rest - v) ** 2).sum(1) for v in lattice.NEIGHBOURS], axis=0)
    assert len(lattice.NEIGHBOURS) == 240 and ((rest ** 2).sum(1) <= nearest + 1e-9).all()


def test_linked_vectors_match_comparing_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 16)  # so that the large group is compared in several blocks
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(8, 32))
    vectors = [(centre[g] + rng.normal(0, 0.1, 32)).tolist() for g in [0] * 60 + list(range(8)) * 3]
    vectors += [vectors[0], vectors[0], [0.0] * 32, [float("nan")] * 32, [None] * 32, None, [], [1.0], [2.0]]
    rows = [(i + 1, v, None if i == 5 else i % 2 if i > 60 else 0, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, kept string")
    found = {r["vec_id"]: r for r in lattice.near_duplicates(table, f"{tmp_path}/a").collect()}
    known = {r["vec_id"]: (r["label"], np.array(r["embedding"], float)) for r in table.collect()
             if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"]) and r["label"] is not None}

    def linked(a, b):
        if a not in known or b not in known or known[a][0] != known[b][0] or len(known[a][1]) != len(known[b][1]):
            return False
        x, y = known[a][1], known[b][1]
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    ids = sorted(found)
    want = smallest_reachable(ids, linked)
    assert len(found) == len(rows) and {i: found[i]["component_id"] for i in ids} == want
    assert {i: found[i]["n_links"] for i in ids} == {i: sum(linked(i, j) for j in ids if i != j) for i in ids}
    assert all(found[i]["kept"] == (want[i] == i) for i in ids)
    assert lattice.near_duplicates(table.limit(0), f"{tmp_path}/b").count() == 0


def test_vectors_without_an_id_of_their_own_link(spark, tmp_path):
    near = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [1.0, 0.0, 0.01]]
    other = [[0.0, 1.0, 0.0], [0.0, 1.0, 0.01]]
    rows = [(None, near[0]), (5, near[1]), (5, near[2]), (5, other[0]), (4, other[1]), (None, [0.0, 0.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, label int")
    found = [tuple(r) for r in lattice.near_duplicates(table, str(tmp_path)).collect()]
    want = [(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (5, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_shards_fit_the_limit(spark, tmp_path):
    rows = [(i, "x" * (i % 50), "h", "n") for i in range(2000)] + [(5000, "y" * 3000, "h", "n"), (5001, None, "h", "n"), (5001, None, "h", "n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hash string, node string")
    directory = sharding.write_shards(docs, f"{tmp_path}/a", limit=1000).collect()
    stored = spark.read.parquet(f"{tmp_path}/a/documents")
    assert sorted(tuple(r) for r in stored.drop("shard").collect() if r["text"]) == sorted(r for r in rows if r[1])
    assert stored.count() == len(rows)
    sizes = {r["shard"]: (r["n"], r["items"]) for r in stored.groupBy("shard").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n"), F.count("*").alias("items")).collect()}
    assert all(n <= 1000 or items == 1 for n, items in sizes.values())
    # Only shards that were too large are split: no two halves would fit together.
    halves = {r["depth"]: {} for r in directory}
    for r in directory:
        halves[r["depth"]][r["node"]] = r["n_bytes"]
    assert all(n + level[node ^ 1] > 1000 for level in halves.values() for node, n in level.items() if node ^ 1 in level)
    assert sharding.write_shards(docs.limit(0), f"{tmp_path}/b").count() == 0
    assert sharding.write_shards(docs, f"{tmp_path}/c").count() == 1


def test_rows_of_one_id_are_spread_over_shards(spark, tmp_path):
    rows = [(None, "x" * 50)] * 100 + [(7, "y" * 50)] * 100 + [(7, "z" * 3000)] + [(i, "w" * 50) for i in range(100, 200)]
    sharding.write_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path), limit=1000)
    stored = spark.read.parquet(f"{tmp_path}/documents")
    assert sorted(map(str, stored.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame(rows, "doc_id bigint, text string").collect()))
    sizes = stored.groupBy("shard").agg(F.sum(F.length("text")).alias("n"), F.count("*").alias("items")).collect()
    assert all(r["n"] <= 1000 or r["items"] == 1 for r in sizes)


def test_one_hot_hash_is_not_split(spark):
    items = spark.createDataFrame([(7, 100)] * 50 + [(i << 40, 100) for i in range(1, 30)], "hash bigint, size bigint")
    shards = sharding.build_directory(items, 500)
    assert shards.agg(F.sum("n_items")).first()[0] == 79
    assert [r["n_items"] for r in shards.where("n_bytes > 500").collect()] == [50]
    assert sharding.assign(items, shards).count() == 79
