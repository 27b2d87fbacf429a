"""Operators that relate documents to each other: repeated passages, ranked search and the manifest."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from wardflow.llm import manifest, ranking, repeats


def without_repeats(texts, window):
    """The kept words of each text, by counting all windows."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        kept.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return kept


@pytest.mark.parametrize(("window", "anchor", "letters"), [(6, 2, "ab"), (6, 3, "abcdefgh"), (9, 4, "abcdé"), (5, 5, "abc"), (35, 8, "abcdefghijklmnopq")])
def test_repeats_match_counting_all_windows(spark, tmp_path, window, anchor, letters):
    random.seed(window + anchor)
    passages = [random.choices(letters, k=random.randint(window - 2, 3 * window)) for _ in range(6)]
    texts = [None, "", " \n", "a " * (window - 1), "a " * (4 * window), "tab\tand\x0bline\x1cbreak " * window]
    for _ in range(60):
        parts = [random.choice([*passages, random.choices(letters, k=random.randint(0, 2 * window))]) for _ in range(random.randint(0, 4))]
        texts.append(random.choice([" ", "\n"]).join(w for p in parts for w in p))
    texts += texts[5:12] + [texts[20]] * 30
    rows = [(None if i % 9 == 0 else i // 2, t, "k", 1) for i, t in enumerate(texts)]  # ids that are null or repeated
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, k1 string, n int").repartition(5)
    found = repeats.remove_repeats(docs, f"{tmp_path}/a", window, anchor).collect()
    want = [(row[0], *kept) for row, kept in zip(rows, without_repeats(texts, window), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_repeats_of_no_rows(spark, tmp_path):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path)).count() == 0


def best_by_scoring_all(docs, queries, size):
    """Ranked lists from the formula, with every document scored for every query."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    lists = []
    for item, query in queries:
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = 0
            for term in set(terms(query)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in other for _, other in held) + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * m))
            if score:
                scores.append((-score, i is None, i))
        lists += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:size], 1)]
    return lists


@pytest.mark.parametrize("coordinates", [4, 1024])
def test_ranked_lists_match_scoring_all_documents(spark, monkeypatch, coordinates):
    monkeypatch.setattr(ranking, "SKETCH", coordinates)  # with few coordinates most bounds are too high
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 7)
    random.seed(coordinates)
    words = ["Alpha", "beta", "élan", "ÉLAN", "x1", "don't", "a_b", "γ", "İ", "\x1c", "9"] + [f"w{i}" for i in range(40)]
    texts = [None, "", "...", "beta " * 5000] + [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(150)]
    docs = [(None if i % 40 == 7 else i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (200, texts[5])]
    queries = [(i, " ".join(random.choices(words, k=random.randint(1, 12)))) for i in range(15)] + [(20, None), (21, "none of these?"), (3, "ALPHA beta")]
    table = spark.createDataFrame([(i, t, 1, "r") for i, t in docs], "doc_id bigint, text string, score int, rank string").repartition(4)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    found = ranking.search(table, asked, best=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(best_by_scoring_all(docs, queries, 10), key=str)


def test_search_without_documents_or_queries(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert [tuple(r)[:3] for r in ranking.search(docs, items).collect()] == [(1, 1, 1)]
    assert ranking.search(docs.limit(0), items).count() == ranking.search(docs, items.limit(0)).count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def expected_manifest(rows, changed):
    """Leaf, subroot, root, proof and the root of the changed row for each row, with lists instead of joins."""
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def build(nodes):
        """The last node, and for each node the (left, right) siblings on the way to it."""
        paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
            for run in runs:
                for i in run:
                    for k in members[i]:
                        paths[k].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
            members = [[k for i in run for k in members[i]] for run in runs]
            nodes = [digest(*nodes[run.start:run.stop]) for run in runs]
        return nodes[0], paths

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r))) for lang in langs]
    built = [build([leaf(r) for r in group]) for group in groups]
    root, upper = build([subroot for subroot, _ in built])
    out = []
    for group, (subroot, paths), rest in zip(groups, built, upper, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = leaf(changed(row))
            for left, right in path + rest:
                folded = digest(left, folded, right)
            out.append((row[0], leaf(row), subroot, root, digest(*(a + b for a, b in path + rest)), folded))
    return out


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [64, 65, 2, 600], [3] * 10])
def test_manifest_matches_hashing_lists(spark, tmp_path, sizes):
    langs = [None, "", "en", "é", "z", *(f"l{i}" for i in range(9))]
    rows, number = [], 0
    for lang, size in zip(langs, sizes, strict=False):
        for _ in range(size):
            number += 1
            rows.append((None if number % 50 == 3 else number // 2, random.choice(["web", None]), lang, number % 7, random.choice(["Text É", None, "", "plain", "A\nb"])))
    rows += rows[:1]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, source string, lang string, n_chars int, text string, hash string, size int").repartition(5)
    docs = docs.withColumn("received", F.translate("text", ascii_uppercase, ascii_lowercase))  # a copy that lost its capitals, made up for the test
    found = manifest.verify_rows(docs, str(tmp_path), {"text": "received"}).collect()
    got = [tuple(r)[:6] for r in found]
    want = expected_manifest(rows, lambda r: (*r[:4], r[4] and re.sub("[A-Z]", lambda m: m[0].lower(), r[4])))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def test_manifest_of_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars int, text string")
    assert manifest.build_manifest(docs, str(tmp_path)).count() == 0
