"""Strict parsing of delivered text into typed values.

Feeds deliver money, quantities, percentages and dates as text. A value parses
only when it is written plainly; anything else (comma decimals, thousands
separators, placeholders such as ``n/d``) becomes NULL so that validation rules can
reject the row. Parsing never raises, so ANSI mode cannot abort a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits, and optionally a point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# A calendar date written yyyy-mm-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column, precision: int, scale: int = 2) -> Column:
    """Text trimmed of spaces as ``DECIMAL(precision, scale)``; NULL unless plain."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_iso_date(c: str | Column) -> Column:
    """Text trimmed of spaces as a DATE when it is a real yyyy-mm-dd date, else NULL."""
    text = F.trim(_col(c))
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DATE) & (F.year(parsed) >= 1), parsed)


def is_missing(c: str | Column) -> Column:
    """NULL or blank text: a missing value, as opposed to a malformed one."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")


def is_bad_date(c: str | Column) -> Column:
    """Present (not NULL, not blank) but not a real ISO date."""
    return ~is_missing(c) & parse_iso_date(c).isNull()
