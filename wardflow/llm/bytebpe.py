"""Byte-level BPE encoding by longest matches and backtracking, and decoding.

Merging pairs step by step costs more than linear time on long pre-tokens. Here an Aho-Corasick
automaton over the vocabulary, with bytes written as Latin-1 characters, gives the tokens that
begin at each place. The encoder takes the longest one, and the next shorter one if the merges
would never leave it beside the token before it; if none is left, it steps back. A sequence in
which all neighbours are compatible is the very one that the merges produce. Whether two tokens
are compatible is worked out once and remembered.
"""

from __future__ import annotations

import base64
from array import array
from functools import cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import tables

#: Splits a text into pre-tokens, which are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker remembers at a time.
REMEMBERED = 600_000
#: The same for words with what stands around them, which are quickly put together again.
REMEMBERED_WORDS = 250_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class ByteBPE:
    """An encoder for a vocabulary of byte strings with their ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.halves: dict[int, tuple[int, int]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)
        self.pieces: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall
        self.matcher = ahocorasick.Automaton()
        made = {token for token in ranks if len(token) == 1}
        for token, i in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1 and (halves := self._last_merge(token, i)):
                self.halves[i] = halves
                made.add(token)  # others can't come out of merging, so no match may use them
        for token in made:
            self.matcher.add_word(token.decode("latin-1"), ranks[token])
        self.matcher.make_automaton()
        self.lengths = list(map(len, self.tokens))
        self.longest = max(self.lengths)
        #: For each token the longest other token that it begins with, or -1.
        self.shorter = {ranks[t]: next((ranks[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in made), -1) for t in made}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens that the merges of lower rank leave of a token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best >= rank:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges can leave these two tokens side by side.

        Undoes the merges of both tokens from the latest to the first. If at some point the
        tokens that touch at the border form a token that comes before the merge undone last,
        the merges would have joined them across the border.
        """
        a, b, limit = left, right, len(self.tokens)
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], limit) < limit:
                return False
            # Of equal merges the left one comes first, so the right one is undone first.
            if a in self.halves and (a > b or b not in self.halves):
                limit, a = a, self.halves[a][1]
            elif b in self.halves:
                limit, b = b + 1, self.halves[b][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token, the same as merging gives."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters, n = piece.decode("latin-1"), len(piece)
        match, lengths, shorter, compatible, longest = self.matcher.iter_long, self.lengths, self.shorter, self.compatible, self.longest
        found, at, last, dead = [], 0, -1, set()
        token = next(match(letters[:longest]))[1]  # the matcher copies what it gets, so it gets no more than a token
        while True:
            end = at + lengths[token]
            if end not in dead:
                fits = last < 0 or compatible.get((last, token))
                if fits is None:
                    fits = compatible[last, token] = self.fits(last, token)
                if fits:
                    found.append(token)
                    if end == n:
                        return found
                    at, last, token = end, token, next(match(letters[end:end + longest]))[1]
                    continue
            token = shorter[token]
            while token < 0:  # nothing fits here: the token before must be a shorter one
                dead.add(at)
                found.pop()
                at -= lengths[last]
                token, last = shorter[last], found[-1] if found else -1

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. The words between single spaces are looked up among those met before."""
        for known, most in ((self.words, REMEMBERED_WORDS), (self.pieces, REMEMBERED), (self.compatible, REMEMBERED)):
            if len(known) > most:
                known.clear()
        first, *rest = text.encode("utf-8", "replace").split(b" ")
        try:
            ids = b"".join([self.text_ids(first.decode()), *map(self.words.__getitem__, rest)])
        except _NotAlone:
            ids = self.text_ids(text)
        return np.frombuffer(ids, np.uint32)

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids, self.split(text)))

    def piece_ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = array("I", self.encode_piece(piece.encode("utf-8", "replace"))).tobytes()
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class _Words(dict):
    """Ids by word, for words that follow a single space; a missing one is encoded."""

    def __init__(self, encoder: ByteBPE):
        self.encoder = encoder

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        text = core.decode()
        if text.isalpha():  # a word and perhaps marks after it: one or two pre-tokens
            ids = self.encoder.piece_ids(" " + text)
            if len(core) < len(word):
                ids += self.encoder.piece_ids(word[len(core):].decode())
        else:
            text = word.decode()
            if not text or text[0].isspace() or text[-1].isspace():
                raise _NotAlone  # a run of white space is split as a whole
            ids = self.encoder.text_ids(" " + text)
        self[word] = ids
        return ids


class _NotAlone(Exception):
    """A word can't be split without its neighbours."""


@cache
def load(name: str) -> ByteBPE:
    """The encoder of a rank file that was sent to the workers, built once for each of them."""
    with open(SparkFiles.get(name), "rb") as lines:
        return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `doc_id` and `ids`, the token ids of its whole text.

    `ranks` is the path of a rank file. A null text is read as an empty one and has no ids;
    repeated rows get equal ids, and other columns play no part.
    """
    name = tables.send_file(docs.sparkSession, ranks)

    def run(keys: pa.Array, texts: pa.Array) -> list[pa.Array]:
        encoder = load(name)
        ids = [encoder.encode(t or "").view(np.int32) for t in texts.to_pylist()]
        return [keys, pa.array(ids, pa.list_(pa.int32()))]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")], run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The inverse of `encode_documents`: `doc_id` and `content`, the bytes of the text; null for null ids."""
    name = tables.send_file(encoded.sparkSession, ranks)

    def run(keys: pa.Array, ids: pa.ListArray) -> list[pa.Array]:
        encoder = load(name)
        return [keys, pa.array([None if x is None else encoder.decode(x) for x in ids.to_pylist()], pa.binary())]

    return tables.map_columns(encoded, ["doc_id", "ids"], run, "doc_id long, content binary")


def digest_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes and decodes each document in one pass and keeps digests of both, to compare tokenizers at scale.

    `ids_sha256` is taken over the decimal ids with single spaces between them, and
    `decoded_sha256` over the decoded bytes. Nulls are read as in `encode_documents`.
    """
    name = tables.send_file(docs.sparkSession, ranks)

    def run(keys: pa.Array, texts: pa.Array) -> list[pa.Array]:
        encoder, rows = load(name), []
        decimal = list(map(str, range(len(encoder.tokens))))
        for t in texts.to_pylist():
            ids = encoder.encode(t or "").tolist()
            rows.append((len(ids), sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), sha256(encoder.decode(ids)).hexdigest()))
        n, of_ids, of_bytes = zip(*rows, strict=True) if rows else ([], [], [])
        return [keys, pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")],
                              run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every row of `documents`; `ranks` defaults to a file in TOKENIZER_DIR."""
    return digest_documents(tables.read(spark, folder, "documents"), ranks or tables.tokenizer_file("byte_bpe_50k.tiktoken"))
