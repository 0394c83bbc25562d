"""Column expressions built from Spark built-ins, so they stay inside whole-stage code generation."""

from epipanel.functions.cleaning import (
    blank_to_null,
    int_or_default,
    is_blank,
    iso_date,
    nan_to_null,
    whole_number,
)
from epipanel.functions.dates import days_between, month_of, utc_day, week_start, year_of
from epipanel.functions.predicates import (
    at_national_level,
    at_state_level,
    area_level,
    in_period,
    matches,
    mentions,
    not_nan,
)

__all__ = [
    "area_level",
    "at_national_level",
    "at_state_level",
    "blank_to_null",
    "days_between",
    "in_period",
    "int_or_default",
    "is_blank",
    "iso_date",
    "matches",
    "mentions",
    "month_of",
    "nan_to_null",
    "not_nan",
    "utc_day",
    "week_start",
    "whole_number",
    "year_of",
]
