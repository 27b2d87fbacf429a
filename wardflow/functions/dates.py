"""Strict date parsing and date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.text import col_


def parse_iso_date(c: str | Column) -> Column:
    """Parse strict yyyy-MM-dd (four, two and two ASCII digits, a real calendar day), else null."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")
