"""Pseudonyms and keyed, partition-independent random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.text import col_

_TWO_POW_53 = float(2**53)
#: Hexadecimal characters of a pseudonym; see `pseudonym_collisions` for how many patients that is safe.
PSEUDONYM_LENGTH = 12


def pseudonym(c: str | Column, length: int = PSEUDONYM_LENGTH, salt: str = "") -> Column:
    """First `length` lowercase hex characters of SHA-256 over salt + UTF-8 value."""
    c = col_(c)
    if salt:
        c = F.concat(F.lit(salt), c)
    return F.substring(F.sha2(c, 256), 1, length)


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) that depends only on (seed, tag, keys).

    The value is a 64-bit xxHash of the inputs, so it is the same on every rerun and at
    every partitioning, unlike rand(seed), which depends on row placement.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[col_(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def pick(u: Column, pool: list) -> Column:
    """Element of a literal pool chosen uniformly by the draw u."""
    idx = F.least(F.floor(u * len(pool)).cast("int"), F.lit(len(pool) - 1))
    return F.element_at(F.array(*[F.lit(v) for v in pool]), idx + 1)
