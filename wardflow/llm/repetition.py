"""Quality rules for documents: length, symbols and repeated passages found with a suffix array.

The words of many documents are sorted into one suffix array by prefix doubling. No document
shares a word number with another, so a passage counts as repeated only within its own
document. The longest common prefixes of neighbours in the array give, for each word, the
longest passage that starts there and also elsewhere: the union of those passages is the union
of all maximal repeated substrings.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import tables

#: A document needs this many words.
MIN_WORDS = 50
#: Words in repeated three-word windows, in percent of all words.
MAX_WINDOW_PERCENT = 50
#: Repeats of fewer words than this are ordinary phrases and don't count as passages.
PASSAGE_WORDS = 8
#: Largest share of the words that repeated passages may cover.
MAX_COVERED = 0.3
#: Longest passage, in words, that may occur twice.
MAX_PASSAGE = 200

SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, covered_words long, longest_repeat long")


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For each position of a sequence, the length of the longest run that starts there and also elsewhere."""
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(codes, kind="stable")
    ranks, live, levels, width = _ranked(codes[order], order, np.zeros(n, np.int64), n), order, [], 1
    while True:
        levels.append(ranks)
        heads = ranks[live]
        same = np.zeros(len(live) + 1, bool)
        same[1:-1] = heads[1:] == heads[:-1]
        live = live[same[1:] | same[:-1]]  # runs that are still equal to a neighbour
        if not len(live):
            break
        after = live + width
        key = ranks[live] * (n + 1) + np.where(after < n, ranks[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        ranks, width = _ranked(key, live, ranks[live], n, ranks), 2 * width
    suffixes = np.empty(n, np.int64)
    suffixes[ranks] = np.arange(n)
    common = np.zeros(n + 1, np.int64)
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    left, right = suffixes[pair], suffixes[pair + 1]
    length = np.zeros(len(pair), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + length, right + length
        inside = np.maximum(a, b) < n
        equal = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        length += equal * (1 << level)
    common[pair + 1] = length
    return np.maximum(common[ranks], common[ranks + 1])


def _ranked(keys: np.ndarray, places: np.ndarray, base: np.ndarray, n: int, ranks: np.ndarray | None = None) -> np.ndarray:
    """New ranks: `places` are sorted by `keys`, and all places of a group held the rank `base` before.

    A rank is the place in the suffix array where the group of equal prefixes begins.
    """
    at = np.arange(len(keys))
    first = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], at, 0))
    group = np.maximum.accumulate(np.where(np.r_[True, base[1:] != base[:-1]], at, 0))
    out = np.empty(n, np.int64) if ranks is None else ranks.copy()
    out[places] = base + first - group
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in a run given by its start and length."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The figures of SCHEMA after doc_id, one array each, for a block of texts."""
    raw = tables.utf8(texts)
    words = [text.split() for text in raw]  # bytes split at ASCII white space alone
    n_words = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(n_words)
    codes = np.fromiter(chain.from_iterable(
        map({}.setdefault, w, range(end - len(w), end)) for w, end in zip(words, ends.tolist(), strict=True)), np.int64, int(n_words.sum()))
    repeats = longest_repeats(codes)

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(values)]
        return total[ends] - total[ends - n_words]

    windows, passages = np.flatnonzero(repeats >= 3), np.flatnonzero(repeats >= PASSAGE_WORDS)
    n_repeat = per_text(covered(windows, np.full(len(windows), 3), len(codes)))
    n_covered = per_text(covered(passages, repeats[passages], len(codes)))
    longest = np.array([repeats[end - n:end].max(initial=0) for n, end in zip(n_words, ends, strict=True)], np.int64)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in raw]
    word_bytes = [text.translate(None, SPACE) for text in raw]
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_WINDOW_PERCENT * n_words)
    kept = ~failed & (n_covered <= MAX_COVERED * n_words) & (longest <= MAX_PASSAGE)
    return [n_words, np.array([len(w.decode()) for w in word_bytes], np.int64),
            np.array([len(w) - len(w.translate(None, SYMBOLS)) for w in word_bytes], np.int64),
            np.array([len(x) - len(set(x)) for x in lines], np.int64), n_repeat, failed, kept, n_covered, longest]


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its quality figures and whether it is kept.

    `n_repeat_words` are the words in three-word windows that occur twice or more,
    `covered_words` those in repeated passages of PASSAGE_WORDS words or more, and
    `longest_repeat` is the longest passage that occurs twice. A document fails the base rules
    if it is short or if such windows hold over half its words; otherwise it is kept unless
    passages cover too large a share or one of them is too long. A null or empty text has no
    words and fails. Repeated rows are scored alike; other columns play no part.
    """
    def run(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        return [ids, *map(pa.array, measure(texts))]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")], run, SCHEMA)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that `score_documents` keeps, with all their columns."""
    return tables.filter_texts(docs, lambda texts: pa.array(measure(texts)[6]), text)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict for every row of `documents`."""
    return score_documents(tables.read(spark, folder, "documents"))
