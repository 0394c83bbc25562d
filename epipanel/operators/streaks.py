"""Streaks, runs and calendar-window sums over a daily panel.

All operators here window over one key (a location) ordered by date. After the panel has been reduced
to one row per (key, date), a key holds at most one row per calendar day, so each window partition
is bounded by the length of the calendar, whatever the size of the data. Operators that follow each
other share the key's hash partitioning: the panel is shuffled once and every later window and
per-run aggregate reuses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def w_keys(key: str | list[str]) -> list[str]:
    """Key column names as a list."""
    return [key] if isinstance(key, str) else list(key)


def _by_date(key: str | list[str], date: str) -> Window:
    # Every window here orders by the day number, so consecutive windows share one sort.
    return Window.partitionBy(*w_keys(key)).orderBy(F.unix_date(F.col(date)))


def is_zero(value: str, null_as_zero: bool = False) -> Column:
    """True when the value is 0; a NULL value is false, or zero with ``null_as_zero``."""
    c = F.col(value)
    if null_as_zero:
        return F.coalesce(c, F.lit(0.0)) == 0
    return F.coalesce(c == 0, F.lit(False))


def with_run_numbers(
    df: DataFrame,
    key: str | list[str],
    date: str,
    cond: Column,
    gaps: str = "ignore",
) -> DataFrame:
    """Adds ``_in_run`` (the condition, never NULL), ``_run_no`` (which run of the key a row belongs
    to) and ``streak`` (consecutive rows meeting the condition ending at this row; 0 otherwise).

    Rows are consecutive in date order; with ``gaps="break"`` two rows are consecutive only when
    their dates are one calendar day apart, so a missing day also ends a run.
    """
    if gaps not in ("ignore", "break"):
        raise ValueError("gaps must be 'ignore' or 'break'")
    w = _by_date(key, date)
    flagged = df.withColumn("_in_run", F.coalesce(cond, F.lit(False)))
    continues = F.coalesce(F.lag("_in_run").over(w), F.lit(False))
    if gaps == "break":
        continues = continues & (F.datediff(F.col(date), F.lag(date).over(w)) == 1)
    starts = F.col("_in_run") & ~continues
    rows_so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        flagged.withColumn("_pos", F.row_number().over(w))
        .withColumn("_starts", starts)
        .withColumn("_run_no", F.sum(F.col("_starts").cast("int")).over(rows_so_far))
        .withColumn("_start_pos", F.max(F.when(F.col("_starts"), F.col("_pos"))).over(rows_so_far))
    )
    streak = F.when(F.col("_in_run"), F.col("_pos") - F.col("_start_pos") + 1).otherwise(0)
    return numbered.withColumn("streak", streak.cast("bigint")).drop("_starts", "_pos", "_start_pos")


def runs(
    df: DataFrame,
    key: str | list[str],
    date: str,
    cond: Column,
    gaps: str = "ignore",
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """One row per maximal run of rows meeting ``cond``: ``run_start``, ``run_end``, ``run_days``.

    ``carry`` maps output names to columns whose value on the run's last row is kept (for example a
    forward sum computed before the run detection).
    """
    keys = [key] if isinstance(key, str) else key
    numbered = with_run_numbers(df, keys, date, cond, gaps).where("_in_run")
    extra = [F.max_by(F.col(src), F.col(date)).alias(name) for name, src in (carry or {}).items()]
    return numbered.groupBy(*keys, "_run_no").agg(
        F.min(date).alias("run_start"),
        F.max(date).alias("run_end"),
        F.count(F.lit(1)).alias("run_days"),
        *extra,
    ).drop("_run_no")


def with_forward_sum(
    df: DataFrame, key: str | list[str], date: str, value: str, days: int, name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows dated 1 to ``days`` calendar days after
    this row (a range frame, so missing days shrink the window); NULL when no such row has a value."""
    frame = _by_date(key, date).rangeBetween(1, days)
    return df.withColumn(name, F.sum(value).over(frame))


def with_trailing_stats(
    df: DataFrame, key: str | list[str], date: str, value: str, days: int, mean: str, count: str
) -> DataFrame:
    """Adds the mean and count of ``value`` over the key's rows dated ``days - 1`` days before up to
    this row; missing days shrink the window and never shift it."""
    frame = _by_date(key, date).rangeBetween(-(days - 1), 0)
    return df.withColumn(mean, F.avg(value).over(frame)).withColumn(count, F.count(value).over(frame))


def with_previous(df: DataFrame, key: str | list[str], date: str, cols: dict[str, str]) -> DataFrame:
    """Adds, for each ``name: column``, the column's value on the key's previous row in date order."""
    w = _by_date(key, date)
    for name, src in cols.items():
        df = df.withColumn(name, F.lag(src).over(w))
    return df


def with_running_sum(df: DataFrame, key: str | list[str], date: str, value: Column, name: str) -> DataFrame:
    """Adds the running sum of ``value`` over the key's rows up to and including this row."""
    frame = _by_date(key, date).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(frame))


def first_crossing(
    df: DataFrame, key: str, date: str, value: str, threshold: float, name: str = "first_date"
) -> DataFrame:
    """Per key, the earliest date whose value exceeds ``threshold``; keys that never do are absent."""
    return df.where(F.col(value) > threshold).groupBy(key).agg(F.min(date).alias(name))
