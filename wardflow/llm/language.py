"""Language identification with error-correcting output codes over letter n-grams.

Each language gets a codeword of +1 and -1, and for each bit of the codewords one binary
classifier tells the languages on its two sides apart: it sums the log odds of a text's letter
n-grams. Decoding compares the classifiers' answers with every codeword, weighting each bit by
how often its classifier was right about that language, and picks the nearest. Several wrong
bits can thus be outvoted, and a text that lies about as near to a second codeword is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import tables

#: Counters that n-grams are hashed to, a power of two.
BUCKETS = 1 << 13
#: Labelled texts a language is learned from, about; all texts of rarer languages are used.
TEXTS_PER_LANGUAGE = 2000
#: A text is ambiguous if the nearest two languages are about equally likely: the lead of the first.
MIN_LEAD = 0.1
UNKNOWN = "und"

_KEEP = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed counts of two- and three-byte sequences of the lower-case letters, one row per text."""
    parts = [_KEEP[np.frombuffer(f" {t or ''} ".lower().encode("utf-8", "replace"), np.uint8)] for t in texts]
    out = np.zeros((len(parts), BUCKETS), np.float32)
    shift = np.uint32(33 - BUCKETS.bit_length())
    for row, letters in zip(out, parts, strict=True):
        blank = letters == 32
        letters = letters[~(blank & np.r_[False, blank[:-1]])].astype(np.uint32)
        pairs = letters[:-1] << np.uint32(8) | letters[1:]
        triples = pairs[:-1] << np.uint32(8) | letters[2:]
        row += np.bincount(np.r_[pairs, triples] * np.uint32(2654435761) >> shift, minlength=BUCKETS)
    return out


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of n languages, as far apart as the method gets them.

    Up to five languages get every possible division into two sides; more get the best of many
    seeded random codes. One language has an empty codeword.
    """
    if n < 2:
        return np.zeros((n, 0), np.float32)
    if n <= 5:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest], np.float32).T
    rng = np.random.default_rng(0)
    codes = [np.sign(rng.random((n, 10 * n.bit_length())) - 0.5).astype(np.float32) for _ in range(200)]
    apart = [np.max(c @ c.T - 2 * c.shape[1] * np.eye(n)) + 1e3 * (np.abs(c.sum(0)) == n).any() for c in codes]
    return codes[int(np.argmin(apart))]


@dataclass(frozen=True)
class LanguageModel:
    """languages: names in order; code: their codewords; odds: n-gram log odds per bit; trust: weight of each bit per language."""

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    trust: np.ndarray

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """The answer of each bit's classifier per text, positive for the side of +1."""
        counts = ngram_counts(texts)
        return counts @ self.odds / np.sqrt(np.maximum(counts.sum(1, keepdims=True), 1))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity flag of each text; the score is the nearest language's share of the likelihood."""
        readable = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), ~readable
        loss = np.logaddexp(0, -self.margins(texts)[:, None, :] * self.code[None])
        distance = (loss * self.trust[None]).sum(2)
        likely = np.exp(distance.min(1, keepdims=True) - distance)
        share = np.sort(likely / likely.sum(1, keepdims=True), axis=1)
        lead = share[:, -1] - (share[:, -2] if share.shape[1] > 1 else 0)
        best = distance.argmin(1)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, readable, strict=True)]
        return names, np.where(readable, share[:, -1], 0.0).astype(float), ~readable | (lead < MIN_LEAD)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from the rows with a text and a language.

    About `texts_per_language` different texts of each language are drawn by their hash, so the
    sample doesn't grow with the table, and copies count once. Half of them give the n-gram odds and the other half show how
    far each bit can be trusted. Each language is counted in a task of its own.
    """
    tables.ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang")).where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    names = sorted(totals)
    if not names:
        return LanguageModel([], codewords(0), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    rates = F.create_map(*(F.lit(x) for name in names for x in (name, texts_per_language / totals[name])))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = rows.where(draw < rates[F.col("lang")]).distinct().withColumn("half", F.crc32(F.col("text").cast("binary")) % 2).persist()

    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = sum((ngram_counts(group["text"].iloc[i:i + 200].tolist()).sum(0, dtype=np.float64) for i in range(0, len(group), 200)), np.zeros(BUCKETS))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "half": [group["half"].iloc[0]], "counts": [total.tolist()]})

    counts = np.zeros((2, len(names), BUCKETS))
    for row in sample.groupBy("lang", "half").applyInPandas(count, "lang string, half long, counts array<double>").collect():
        counts[row["half"], names.index(row["lang"])] = row["counts"]
    code = codewords(len(names))
    first = _model(names, code, counts[0], np.ones_like(code))

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        side = code[names.index(group["lang"].iloc[0])]
        right = sum(((first.margins(group["text"].iloc[i:i + 200].tolist()) * side > 0).sum(0) for i in range(0, len(group), 200)), np.zeros(len(side)))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "right": [((right + 1) / (len(group) + 2)).tolist()]})

    trust = np.full_like(code, 0.5)
    for row in sample.where("half = 1").groupBy("lang").applyInPandas(judge, "lang string, right array<double>").collect():
        trust[names.index(row["lang"])] = row["right"]
    sample.unpersist()
    return _model(names, code, counts.sum(0), trust)


def _model(names: list[str], code: np.ndarray, counts: np.ndarray, trust: np.ndarray) -> LanguageModel:
    """Log odds from n-gram counts per language; the languages of a side count alike, however many texts they have."""
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    plus, minus = code > 0, code < 0
    odds = np.log(shares.T @ plus / np.maximum(plus.sum(0), 1)) - np.log(shares.T @ minus / np.maximum(minus.sum(0), 1))
    return LanguageModel(names, code, odds.astype(np.float32), trust / np.maximum(trust.sum(1, keepdims=True), 1e-9) * code.shape[1])


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `lang_pred`, `score` from 0 to 1 and `ambiguous`.

    A null text or one without a letter gets `und`, score 0 and the flag. If the model has
    learned no language, every text gets `und` and score 0, but those with a letter no flag. Repeated rows get equal results, and other columns play
    no part.
    """
    def run(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        return [ids, *map(pa.array, model.predict(texts.to_pylist()))]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")],
                              run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def keep_known(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose language is clear, with all their columns."""
    return tables.filter_texts(docs, lambda texts: pa.array(~model.predict(texts.to_pylist())[2]), text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of `documents`, with a model learned from the rows that aren't held out."""
    docs = tables.read(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
