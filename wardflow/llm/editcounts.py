"""Token counts that follow edits without encoding a document again.

A document is cut into leaves at places where no pre-token can cross, and a segment tree holds
the characters and tokens below each node. An edit finds its leaf by the character sums, encodes
that leaf again, and corrects the sums on the way up. A neighbouring leaf is taken in if the edit
has changed the context that made the cut between them safe. The leaves' sizes are stored with
the text, so that edits of a later day start from there as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import bytebpe, tables

#: Characters in a leaf, at least.
LEAF = 512
#: A single space between two other characters belongs to the word after it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: A leaf that edits have made so many times as long is cut again.
LONG = 4
COUNTED = "doc_id long, text string, leaf_chars array<int>, leaf_tokens array<int>"
FIGURES = "n_tokens long, n_edits long, n_tokens_after long, n_chars_recounted long"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def cut(text: str) -> list[str]:
    """Parts of at least LEAF characters, but for the last, that are encoded apart as they are together."""
    cuts = [0]
    while (place := CUT.search(text, cuts[-1] + LEAF)) is not None:
        cuts.append(place.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class CountTree:
    """The number of tokens of a text that changes; `count` gives the tokens of a string."""

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[tuple[int, int]] | None = None):
        """`leaves` holds the characters and tokens of each leaf, as `stored` gives them; with it nothing is encoded."""
        self.count, self.recounted = count, 0
        if leaves is None:
            parts = cut(text)
            self._plant(parts, list(map(count, parts)))
        else:
            ends = [*accumulate(n for n, _ in leaves)]
            self._plant([text[a:b] for a, b in zip([0, *ends], ends, strict=False)], [n for _, n in leaves])

    def _plant(self, leaves: list[str], tokens: list[int]) -> None:
        """Lay out the leaves and add up the sums above them."""
        self.leaves = leaves
        self.size = 1 << (len(leaves) - 1).bit_length()
        rest = [0] * (self.size - len(leaves))
        self.chars, self.tokens = [0] * self.size + [*map(len, leaves), *rest], [0] * self.size + tokens + rest
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def stored(self) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf, from which the tree of this text grows again."""
        return [(len(leaf), self.tokens[self.size + i]) for i, leaf in enumerate(self.leaves) if leaf] or [(0, 0)]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf with a character position and the place in it; the last leaf with text for the end."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.size, position

    def _set(self, leaf: int, text: str) -> None:
        self.recounted += len(text)
        if len(text) > LONG * LEAF and len(parts := cut(text)) > 1:
            tokens = self.tokens[self.size:self.size + len(self.leaves)]
            tokens[leaf:leaf + 1] = map(self.count, parts)
            self._plant([*self.leaves[:leaf], *parts, *self.leaves[leaf + 1:]], tokens)
            return
        self.leaves[leaf] = text
        node = self.size + leaf
        self.chars[node], self.tokens[node] = len(text), self.count(text) if text else 0
        while node := node // 2:
            self._add_up(node)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from `start` to before `end`."""
        (first, at), (last, to) = self._find(start), self._find(end)
        text = self.leaves[first][:at] + new + self.leaves[last][to:]
        left = next((i for i in range(first - 1, -1, -1) if self.leaves[i]), None)
        right = next((i for i in range(last + 1, len(self.leaves)) if self.leaves[i]), None)
        while right is not None and not CUT.match((text[-1:] or "\n") + self.leaves[right][:2], 1):
            text, last = text + self.leaves[right], right
            right = next((i for i in range(last + 1, len(self.leaves)) if self.leaves[i]), None)
        while left is not None and not CUT.match(self.leaves[left][-1] + text[:2], 1):
            text, first = self.leaves[left] + text, left
            left = next((i for i in range(first - 1, -1, -1) if self.leaves[i]), None)
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")
        self._set(first, text)


def count_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the leaves of its tree: `doc_id`, `text`, and `leaf_chars` and `leaf_tokens` in order.

    Written as a table, this is what later edits start from. `ranks` is the path of a byte-level
    BPE rank file. A null text is stored as an empty one; repeated rows get equal trees, and other
    columns play no part.
    """
    name = tables.send_file(docs.sparkSession, ranks)

    def run(keys: pa.Array, texts: pa.Array) -> list[pa.Array]:
        encoder, texts = bytebpe.load(name), [text or "" for text in texts.to_pylist()]
        leaves = [CountTree(text, lambda part: len(encoder.encode(part))).stored() for text in texts]
        return [keys, pa.array(texts, pa.string()), *_columns(leaves)]

    return tables.map_columns(docs, [docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")], run, COUNTED)


def _columns(trees: list[list[tuple[int, int]]]) -> list[pa.Array]:
    return [pa.array([[leaf[k] for leaf in leaves] for leaves in trees], pa.list_(pa.int32())) for k in (0, 1)]


def edit_documents(counted: DataFrame, ranks: str, find: Callable[[str], list[tuple[int, int, str]]]) -> DataFrame:
    """Apply the edits that `find` lists for each text, and correct the counts without encoding the rest.

    `counted` is a result of `count_documents` or of this function, with the same `ranks`. `find`
    returns (start, end, new text) for parts that don't overlap, in order. The result has the new
    texts and trees, the tokens before and after, and how many characters were encoded again.
    """
    name = tables.send_file(counted.sparkSession, ranks)

    def run(keys: pa.Array, texts: pa.Array, chars: pa.Array, tokens: pa.Array) -> list[pa.Array]:
        encoder, after, trees, figures = bytebpe.load(name), [], [], []
        for text, *leaves in zip(texts.to_pylist(), chars.to_pylist(), tokens.to_pylist(), strict=True):
            tree = CountTree(text, lambda part: len(encoder.encode(part)), list(zip(*leaves, strict=True)))
            before, edits = tree.n_tokens, find(text)
            for start, end, new in reversed(edits):
                tree.edit(start, end, new)
            after.append(tree.text if edits else text)
            trees.append(tree.stored())
            figures.append((before, len(edits), tree.n_tokens, tree.recounted))
        return [keys, pa.array(after, pa.string()), *_columns(trees), *(pa.array([row[k] for row in figures], pa.int64()) for k in range(4))]

    return tables.map_columns(counted, ["doc_id", "text", "leaf_chars", "leaf_tokens"], run, f"{COUNTED}, {FIGURES}")


def masked_addresses(text: str) -> list[tuple[int, int, str]]:
    """Edits that put a mark in place of each e-mail address."""
    return [(*m.span(), "[email]") for m in EMAIL.finditer(text)] if "@" in text else []


def counts_after_masking(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every row of `documents` before and after e-mail addresses are masked."""
    ranks = ranks or tables.tokenizer_file("byte_bpe_50k.tiktoken")
    counted = count_documents(tables.read(spark, folder, "documents"), ranks)
    return edit_documents(counted, ranks, masked_addresses).drop("text", "leaf_chars", "leaf_tokens")
