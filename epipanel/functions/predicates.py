"""Filters shared by the analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.functions.cleaning import is_blank


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(d: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


def in_period(c: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Date inside ``[start, end]``, both ends inclusive."""
    return _col(c).between(_day(start), _day(end))


def mentions(c: str | Column, text: str, ignore_case: bool = True) -> Column:
    """Substring match; ``text`` is taken literally (``%`` and ``_`` are not wildcards)."""
    c = _col(c)
    if ignore_case:
        return F.lower(c).contains(text.lower())
    return c.contains(text)


def matches(c: str | Column, pattern: str) -> Column:
    """Unanchored, case-sensitive regular expression match."""
    return _col(c).rlike(pattern)


def not_nan(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def at_national_level(sub1: str = "sub_region_1", sub2: str = "sub_region_2") -> Column:
    """A national row: both sub-region levels blank (NULL or "")."""
    return is_blank(sub1) & is_blank(sub2)


def at_state_level(sub1: str = "sub_region_1", sub2: str = "sub_region_2") -> Column:
    """A state row: the first sub-region level present, the second blank."""
    return ~is_blank(sub1) & is_blank(sub2)


def area_level(sub1: str = "sub_region_1", sub2: str = "sub_region_2") -> Column:
    """0 for a national row, 1 for a state row, 2 for anything finer."""
    return (
        F.when(at_national_level(sub1, sub2), F.lit(0))
        .when(is_blank(sub2), F.lit(1))
        .otherwise(F.lit(2))
    )
