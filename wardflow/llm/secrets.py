"""Secrets in texts: named credentials by pattern, and unnamed ones because they look random.

Keys and tokens are drawn at random; names, paths and words are not. Each long token is read in
the narrowest encoding that fits it and put to three tests: chi-squared for a uniform use of the
alphabet, the number of runs of character classes, and the correlation of neighbours. A token
that passes as random is reported if ordinary writing of its length would hardly do so. Because
a document can hold thousands of tokens, that second judgement controls the share of false
discoveries in each document, with more weight on longer tokens.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import erfc, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import tables

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_LENGTH = 8
KINDS = ("assign", "access", "hex", "random")

#: "=" only ends a token, as padding, so that the name and the value of an assignment are judged apart.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Names of records, not keys, although most of their digits are random.
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
PRINTED = bytes(range(32, 127)) + b"\t\n\r"
#: Alphabets of the encodings that keys are written in, the narrowest first.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "hex upper": "0123456789ABCDEF",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small letters": "abcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: A random token fails one of the three tests with this probability.
ODD = 0.001
#: Expected share of ordinary tokens among the reported ones of a document.
FALSE_SHARE = 0.001
#: Sum of squared letter frequencies of written text, of which a uniform alphabet of k letters has 1 / k.
TEXT_REPEAT = 0.065
#: Chance that two neighbours in written tokens differ in class (lower case, upper case, digit).
TEXT_CHANGES = 0.12
#: Letters that often follow a letter, given first, in English, French, German or Spanish.
FOLLOWERS = """abcdghilmnprstuvy baejlouy caehiklortu daeiosu eacdefhilmnpqrstuvxy faefiortu gaeinou haeilnort
    iabcdefghlmnorstv jeu ke ladefilostuy mabeimopu nacdegilnostuz obcdfhlmnprstuw paeloprt qu radegikmnorstuyz
    sacehiopstu taehiorstuyz uaefilmnprst vaei wehi xcep ypt zu"""
COMMON_PAIRS = {letters[0] + after for letters in FOLLOWERS.split() for after in letters[1:]}
#: Least share of such pairs among the neighbours in written tokens, abbreviations included.
TEXT_PAIRS = 0.75


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def named_secrets(text: str) -> list[Span]:
    """Spans of credentials that a pattern names, in order; each kind is searched on its own."""
    found = [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    return sorted(found)


def below(z: float) -> float:
    """Probability that a standard normal value is below z."""
    return erfc(-z / sqrt(2)) / 2


def encodes_text(token: str) -> bool:
    """Whether a token is readable text in base64; that of a random key is not, but for one in millions."""
    core = token.rstrip("=")
    if len(core) % 4 == 1:
        return False
    raw = base64.b64decode(core.replace("-", "+").replace("_", "/") + "=" * (-len(core) % 4))
    return raw.isascii() and not raw.translate(None, PRINTED)


def chance_as_text(token: str) -> float:
    """Probability that ordinary writing looks at least as random as the token; 1 if the token isn't random.

    UUIDs and readable text in base64 aren't.
    """
    if UUID.fullmatch(token) or encodes_text(token):
        return 1.0
    core = token.strip("=").replace("-", "").replace("_", "")
    alphabet = next((a for a in ENCODINGS.values() if not set(core) - set(a)), "")
    n, k = len(core), len(alphabet)
    if n < 16 or not alphabet:
        return 1.0
    letters = np.array([alphabet.index(c) for c in core])
    spread = float(((np.bincount(letters, minlength=k) - n / k) ** 2).sum() * k / n)
    if 1 - below((spread - (k - 1)) / sqrt(2 * (k - 1))) < ODD:
        return 1.0
    classes = np.array([0 if c.islower() else 1 if c.isupper() else 2 for c in core])
    changes = int((classes[1:] != classes[:-1]).sum())
    expected = 1 - float(((np.bincount([0 if c.islower() else 1 if c.isupper() else 2 for c in alphabet]) / k) ** 2).sum())
    if expected and 2 * below(-abs(changes - (n - 1) * expected) / sqrt((n - 1) * expected * (1 - expected))) < ODD:
        return 1.0
    centred = letters - letters.mean()
    if 2 * below(-abs(float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))) * sqrt(n)) < ODD:
        return 1.0
    excess = n * max(k * TEXT_REPEAT - 1, 0.1)  # written text uses few letters often
    as_text = below((spread - (k - 1) - excess) / sqrt(2 * (k - 1 + 2 * excess)))
    if expected:
        as_text *= below(-(changes - (n - 1) * TEXT_CHANGES) / sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES)))
    elif core.isalpha():  # letters of one case have no classes to change between, but follow each other by habit
        word = core.lower()
        common = sum(a + b in COMMON_PAIRS for a, b in zip(word, word[1:], strict=False))
        as_text = below((common - (n - 1) * TEXT_PAIRS) / sqrt((n - 1) * TEXT_PAIRS * (1 - TEXT_PAIRS)))
    return as_text


def random_tokens(text: str, known: list[Span]) -> list[Span]:
    """Spans of tokens that look random, other than those that touch a known span."""
    spans = [m.span() for m in TOKEN.finditer(text)]
    ends = list(accumulate((s.end for s in known), max))  # known spans are in order, so these are as well
    starts = [s.start for s in known]
    spans = [(a, b) for a, b in spans if bisect_right(ends, a) >= bisect_left(starts, b)]
    if not spans:
        return []
    length = np.array([b - a for a, b in spans])
    chance = np.array([chance_as_text(text[a:b]) for a, b in spans]) * length.mean() / length
    order = np.argsort(chance, kind="stable")
    passed = np.flatnonzero(chance[order] <= FALSE_SHARE * np.arange(1, len(spans) + 1) / len(spans))
    return [Span(spans[i][0], 3, spans[i][1]) for i in order[:passed.max(initial=-1) + 1]]


def find_secrets(text: str) -> list[Span]:
    """All spans of a text by start, then kind; positions are code points, ends exclusive."""
    known = named_secrets(text)
    return sorted(known + random_tokens(text, known))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `doc_id` and `spans`, an array of (start, kind, end) structs.

    A null text is read as an empty one and has no spans, so every row has a result; repeated
    rows get equal ones. Columns other than the two named play no part.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        found = [[{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in find_secrets(t or "")] for t in texts.to_pylist()]
        return [ids, pa.array(found, kind)]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")],
                              run, "doc_id long, spans array<struct<start:long,kind:string,end:long>>")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mark`; `n_chars`, if there, is counted again.

    Overlapping spans are replaced as one. Null texts stay null.
    """
    tables.ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def clean(value: str | None) -> str | None:
        parts, done = [], 0
        for span in find_secrets(value) if value else []:
            if span.end > done:
                parts += [value[done:span.start], mark] if span.start >= done else []
                done = span.end
        return "".join([*parts, value[done:]]) if parts else value

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, tables.ROWS_AT_ONCE):
                part = batch.slice(start, tables.ROWS_AT_ONCE)
                texts = pa.array(map(clean, part.column(at).to_pylist()), part.column(at).type)
                yield part.set_column(at, part.schema.field(at), texts)

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of `documents`: counts and a digest of the named kinds, and all spans as text."""
    found = scan(tables.read(spark, folder, "documents"))
    named = F.filter("spans", lambda span: span["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(named), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
