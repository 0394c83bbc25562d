"""Turning the raw encodings of a missing value into NULL, and text into typed values.

The raw tables mark a missing value four ways: SQL NULL, NaN in a double, an empty string, and the
text ``NA``. Operators downstream see only typed values and NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date as text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass unchanged (so ``NaN > 10`` can never be true)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty."""
    c = _col(c)
    return c.isNull() | (c == "")


def blank_to_null(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def trim_blanks(c: str | Column) -> Column:
    """The text without white space of any kind, Unicode's included, at either end."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def folded_name(c: str | Column) -> Column:
    """A name as it compares when letter case and white space around it don't count."""
    return F.lower(trim_blanks(c))


def whole_number(c: str | Column) -> Column:
    """Text holding a whole number (optional sign) as an int; NULL, "", NA, other text or overflow give NULL."""
    c = _col(c)
    # The cast alone would accept white space around the number. Text from "+" up to ":" begins with a
    # sign, a digit or one of ",./", which the cast refuses. This is cheaper than a regular expression.
    unpadded = (c >= "+") & (c < ":") & F.substring(c, -1, 1).between("0", "9")
    return F.when(unpadded, c.try_cast("int"))


def int_or_default(c: str | Column, default: int = 0) -> Column:
    """Like ``whole_number`` but anything that is not a whole number counts as ``default``."""
    return F.coalesce(whole_number(c), F.lit(default))


def iso_date(c: str | Column) -> Column:
    """ISO ``YYYY-MM-DD`` text as a date; other text, or an impossible day, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
