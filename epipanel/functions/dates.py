"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (an int)."""
    return F.datediff(_col(later), _col(earlier))


def week_start(d: str | Column) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def year_of(d: str | Column) -> Column:
    return F.year(_col(d))


def month_of(d: str | Column) -> Column:
    return F.month(_col(d))
