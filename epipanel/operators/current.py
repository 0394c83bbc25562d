"""The current record per key: the case panel.

Case reports are republished: a (location, date) pair may hold several records, and the one with the
latest ``reported_at`` is current. Exact repeats share ``reported_at``, so any of them may be kept.

Plan shape: one shuffle on the key. Spark places a partial ``WindowGroupLimit`` before the exchange,
so at most one record per key and map task crosses the network, and filters on the key columns
(a day, a location) are pushed below the window into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.cleaning import blank_to_null, nan_to_null
from epipanel.schemas import CASE_MEASURES

PANEL_KEY = ["location", "date"]


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "reported_at") -> DataFrame:
    """Keeps, for each key, one row with the greatest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_recency", F.row_number().over(w)).where("_recency = 1").drop("_recency")


def clean_case_records(raw: DataFrame) -> DataFrame:
    """NaN measures become NULL; a blank continent ("" or NULL) becomes NULL. Text is kept byte for byte."""
    cols = []
    for name in raw.columns:
        if name in CASE_MEASURES:
            cols.append(nan_to_null(name).alias(name))
        elif name == "continent":
            cols.append(blank_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def with_month(df: DataFrame, date: str = "date", name: str = "month") -> DataFrame:
    """Adds the first day of the row's month, the partition column of stored panels."""
    return df.withColumn(name, F.trunc(F.col(date), "month"))


def case_panel(raw: DataFrame) -> DataFrame:
    """The current, cleaned record per (location, date)."""
    return latest_per_key(clean_case_records(raw), PANEL_KEY, "reported_at")
