"""Fingerprints of fact lines, used to recognise a re-sent line as changed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The measures a line's fingerprint covers, in order. Keys and dates are excluded so
# that only a change of measures counts as a correction.
HASHED_MEASURES = ["quantity", "unit_price", "gross_amount", "discount_amount", "net_amount"]
HASH_SEPARATOR = "|"
NULL_TOKEN = "NULL"


def money_text(c: str | Column) -> Column:
    """Plain decimal text with exactly two decimals ('3.00', '-1.50'); NULL as a token."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("decimal(38,2)").cast("string"), F.lit(NULL_TOKEN))


def row_hash(*measures: str | Column) -> Column:
    """Lower-case hex MD5 of the measures' two-decimal texts joined by '|'."""
    cols = measures or tuple(HASHED_MEASURES)
    return F.md5(F.concat_ws(HASH_SEPARATOR, *[money_text(c) for c in cols]))


def gross_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Quantity times unit price rounded half up to cents; the delivered gross is ignored."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return F.round(q * p, 2).cast("decimal(12,2)")
