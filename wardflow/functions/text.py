"""Text expressions: exact blank handling, whitespace stripping, alias maps, list splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every whitespace character of any kind: ASCII controls tab..carriage return, the
# separators U+001C..U+001F, space, next-line, no-break space and the Unicode spaces and
# line/paragraph separators (the characters Python's str.isspace accepts).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes null; whitespace-only text is kept."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing whitespace of any kind; null stays null.

    A character-set trim, so it costs a scan of the edges rather than a regex match.
    """
    return F.btrim(col_(c), F.lit(WHITESPACE))


def whitespace_to_null(c: str | Column) -> Column:
    """Empty or whitespace-only text becomes null; other text is kept untrimmed."""
    c = col_(c)
    return F.when(strip_ws(c) != F.lit(""), c)


def map_aliases(c: str | Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Replace each listed variant (exact, case-sensitive) by its canonical value."""
    c = col_(c)
    out = None
    for canonical, variants in aliases.items():
        out = (F.when if out is None else out.when)(c.isin(list(variants)), F.lit(canonical))
    return c if out is None else out.otherwise(c)


def split_list(c: str | Column, strip: bool = True) -> Column:
    """Split a pipe-joined list; items stripped and blanks dropped; null gives []."""
    items = F.split(F.coalesce(col_(c), F.lit("")), r"\|")
    if strip:
        items = F.transform(items, lambda x: strip_ws(x))
    return F.filter(items, lambda x: x != F.lit(""))
