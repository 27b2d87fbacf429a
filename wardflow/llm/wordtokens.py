"""Token ids of whole documents from a word-level tokenizer file, fast enough for a corpus.

The tokenizer never joins text across white space, so a document's ids are those of its words
one after another, and a word met before needs no second pass through the tokenizer.
"""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
from pyspark import SparkFiles
from tokenizers import Tokenizer

from wardflow.llm import tables

#: Words whose ids a worker remembers at a time.
REMEMBERED = 600_000
#: The same for words with the marks after them, which are quickly put together again.
REMEMBERED_MARKED = 200_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds(dict):
    """Ids by word with the marks after it, as bytes of little-endian 32-bit integers; a missing one is encoded."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.plain: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        # Marks are a token group of their own, unless lower case ends in a combining mark, as that of "İ" does.
        if len(core) < len(word) and core and core.decode().lower()[-1].isalnum():
            ids = self._encode(core) + self._encode(word[len(core):])
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        ids = self.plain.get(word)
        if ids is None:
            text = word.decode()
            if text.isascii() and text.isalpha():
                tokens = [token.id for token in self.model.tokenize(text)]
            else:
                tokens = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = self.plain[word] = array("I", tokens).tobytes()
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text given in UTF-8; the tokenizer ignores case, so A-Z are lowered first."""
        if len(self) > REMEMBERED_MARKED:
            self.clear()
        if len(self.plain) > REMEMBERED:
            self.plain.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.lower().split())), np.uint32)


@cache
def load(name: str) -> WordIds:
    """The encoder of a tokenizer file that was sent to the workers, built once for each of them."""
    return WordIds(SparkFiles.get(name))


def encode_all(texts, name: str, end_id: int) -> list[np.ndarray]:
    """Ids of each text of an Arrow array, with the end id after them; a null text is an empty one."""
    encoder, end = load(name), np.array([end_id], np.uint32)
    return [np.concatenate((encoder.encode(text), end)) for text in tables.utf8(texts)]


def vocabulary_size(path: str) -> int:
    """Number of ids of a tokenizer file, special ones included."""
    return Tokenizer.from_file(path).get_vocab_size()
