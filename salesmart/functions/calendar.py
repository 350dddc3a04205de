"""Calendar helpers: invoice day, calendar parts and wall-clock conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_day(ts: str | Column = "invoice_date") -> Column:
    """The calendar date of a wall-clock invoice time."""
    return F.to_date(_c(ts))


def month_start(ts: str | Column) -> Column:
    """The first day of the month of a date or time, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def calendar_parts(date: str | Column = "date") -> dict[str, Column]:
    """Year, month, day, weekday (Sunday = 1), ISO 8601 week and quarter of a date."""
    d = _c(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d),
        "week_of_year": F.weekofyear(d),
        "quarter": F.quarter(d),
    }


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def ntz_as_utc(ts: str | Column) -> Column:
    """Read a wall-clock time (timestamp_ntz) as a UTC instant, independent of the session zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ), _c(ts))
    return F.timestamp_micros(micros)
