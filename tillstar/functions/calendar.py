"""Calendar arithmetic: delivery run dates, date keys, seasons and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch 1 (the initial extract) landed on this day; batch k lands CADENCE_DAYS later each time.
FIRST_RUN_DATE = dt.date(2024, 1, 2)
CADENCE_DAYS = 7

# Placeholder validity bounds: the start of an unknown or initial version, and the
# end of an open one when compared in a range predicate.
BEGINNING_OF_TIME = dt.date(1900, 1, 1)
END_OF_TIME = dt.date(9999, 12, 31)

# Southern-hemisphere seasons by month.
SEASON_SUMMER = "Verano"      # December, January, February
SEASON_AUTUMN = "Otoño"       # March, April, May
SEASON_WINTER = "Invierno"    # June, July, August
SEASON_SPRING = "Primavera"   # September, October, November


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_date_of(batch_id: int, first_run_date: dt.date = FIRST_RUN_DATE,
                cadence_days: int = CADENCE_DAYS) -> dt.date:
    """The day a batch is loaded, as a Python date."""
    return first_run_date + dt.timedelta(days=cadence_days * (int(batch_id) - 1))


def run_date(batch_col: str | Column = "batch_id", first_run_date: dt.date = FIRST_RUN_DATE,
             cadence_days: int = CADENCE_DAYS) -> Column:
    """The day a batch is loaded: the first run date plus one cadence per later batch."""
    days = ((_col(batch_col) - 1) * cadence_days).cast("int")
    return F.date_add(F.lit(first_run_date), days)


def run_time(batch_col: str | Column = "batch_id", **kw) -> Column:
    """Midnight of the run date, as a naive timestamp (the load's run time)."""
    return run_date(batch_col, **kw).cast("timestamp_ntz")


def date_sk(c: str | Column) -> Column:
    """yyyymmdd integer key of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_sk(c: str | Column) -> Column:
    """Inverse of :func:`date_sk`."""
    k = _col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def season(c: str | Column) -> Column:
    m = F.month(_col(c))
    return (F.when(m.isin(12, 1, 2), F.lit(SEASON_SUMMER))
            .when(m.isin(3, 4, 5), F.lit(SEASON_AUTUMN))
            .when(m.isin(6, 7, 8), F.lit(SEASON_WINTER))
            .otherwise(F.lit(SEASON_SPRING)))


def date_attributes(c: str | Column) -> list[Column]:
    """The calendar dimension's columns for a date column."""
    d = _col(c)
    return [date_sk(d).alias("date_sk"), d.alias("full_date"),
            F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
            F.year(d).alias("year"), season(d).alias("season")]


def age_calendar(birth: str | Column, at: str | Column) -> Column:
    """Completed years: a birthday not yet reached in the year of ``at`` does not count."""
    b, r = _col(birth), _col(at)
    before_birthday = (F.month(r) < F.month(b)) | (
        (F.month(r) == F.month(b)) & (F.dayofmonth(r) < F.dayofmonth(b)))
    return (F.year(r) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_by_days(birth: str | Column, at: str | Column) -> Column:
    """Whole days from birth to ``at`` over 365.25, truncated toward zero."""
    return (F.datediff(_col(at), _col(birth)) / F.lit(365.25)).cast("int")
