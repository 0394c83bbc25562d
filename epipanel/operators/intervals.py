"""Date intervals: closing open ends, expanding to days, merging overlaps, daily coverage and peaks.

Coverage is computed as a sweep over boundary events instead of expanding every interval to its
days: each interval contributes +1 on its first day and -1 on the day after its last, events are
summed per (group, day) with a map-side partial aggregate, and a running sum per group over the
event days gives the count in force. Only the resulting segments are expanded to days, so the work
grows with the number of intervals plus groups x days, not with the total length of all intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.cleaning import iso_date


def _day(d: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


def typed_intervals(
    raw: DataFrame,
    start: str = "date_start",
    end: str = "date_end",
    open_text: str = "NA",
    open_end: str | dt.date | None = None,
) -> DataFrame:
    """Parses ISO start and end text to dates. An end reading ``open_text`` is open: NULL, or
    ``open_end`` when given (which closes open intervals on that day)."""
    end_col = F.when(F.col(end) == open_text, _day(open_end) if open_end is not None else F.lit(None).cast("date"))
    end_col = end_col.otherwise(iso_date(end))
    return raw.withColumn(start, iso_date(start)).withColumn(end, end_col)


def close_intervals(df: DataFrame, end: str, default: str | dt.date) -> DataFrame:
    """Gives intervals with a NULL end the end ``default``."""
    return df.withColumn(end, F.coalesce(F.col(end), _day(default)))


def expand_intervals(df: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """One row per interval and day it covers, both ends inclusive. An interval whose end precedes
    its start, or with a NULL end, covers nothing."""
    return df.where(F.col(start) <= F.col(end)).withColumn(
        day, F.explode(F.sequence(F.col(start), F.col(end)))
    )


def merge_overlaps(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Merges overlapping or adjacent intervals of the same key into disjoint islands.

    Returns ``keys + [start, end]``; each day covered by some input interval of a key is covered by
    exactly one island of that key. Inverted and open intervals are dropped first.

    A sweep, not a sort of the intervals: +1 on each first day and -1 on each day after a last day
    are summed per (key, day) with map-side partial aggregation, so a key holding a large share of
    the intervals ships at most one row per day and task. A running count per key then opens an
    island where it rises from 0 and closes it where it falls back to 0; the window per key holds
    one row per distinct boundary day.
    """
    valid = df.where(F.col(start) <= F.col(end))
    events = valid.select(*keys, F.col(start).alias("_day"), F.lit(1).alias("_delta")).unionByName(
        valid.select(*keys, F.date_add(F.col(end), 1).alias("_day"), F.lit(-1).alias("_delta"))
    )
    per_day = events.groupBy(*keys, "_day").agg(F.sum("_delta").alias("_delta")).where(F.col("_delta") != 0)
    w = Window.partitionBy(*keys).orderBy("_day")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        per_day.withColumn("_active", F.sum("_delta").over(so_far))
        .withColumn("_before", F.coalesce(F.lag("_active").over(w), F.lit(0)))
        .withColumn("_opens", ((F.col("_before") == 0) & (F.col("_active") > 0)).cast("int"))
        .withColumn("_island", F.sum("_opens").over(so_far))
    )
    return swept.groupBy(*keys, "_island").agg(
        F.min(F.when(F.col("_opens") == 1, F.col("_day"))).alias(start),
        F.date_sub(F.max(F.when(F.col("_active") == 0, F.col("_day"))), 1).alias(end),
    ).drop("_island")


def periods_by_set(
    df: DataFrame, keys: list[str], member: str, start: str, end: str, members: str = "members"
) -> DataFrame:
    """The successive periods in which the same set of members was in force.

    Returns ``keys + [period_start, period_end, members]``: one row for each longest stretch of days on which
    a key's set is the same and not empty. ``members`` is sorted. Repeated, overlapping and adjoining
    intervals of one member count as one; inverted and open ones cover nothing.

    The set can only change where an island of some member begins or ends. A key therefore has at most one
    period per boundary day, and each period is joined with the islands that cover its first day.
    """
    islands = merge_overlaps(df, [*keys, member], start, end)
    boundaries = islands.select(
        *keys, F.explode(F.array(F.col(start), F.date_add(F.col(end), 1))).alias("period_start")
    ).distinct()
    w = Window.partitionBy(*keys).orderBy("period_start")
    periods = boundaries.withColumn("period_end", F.date_sub(F.lead("period_start").over(w), 1))
    matched = [periods[k].eqNullSafe(islands[k]) for k in keys]
    return (
        periods.join(islands, [*matched, F.col("period_start").between(islands[start], islands[end])])
        .groupBy(*[periods[k] for k in keys], "period_start", "period_end")
        .agg(F.array_sort(F.collect_list(member)).alias(members))
    )


def coverage(
    intervals: DataFrame,
    groups: list[str],
    entity: str,
    start: str,
    end: str,
    day: str = "date",
) -> DataFrame:
    """Per group and day covered by at least one interval: ``n_entities``, the distinct entities with
    a covering interval, and ``n_intervals``, the covering intervals.

    Pass intervals with exact repeats removed when a repeat must not count twice in ``n_intervals``.
    """
    valid = intervals.where(F.col(start) <= F.col(end))
    islands = merge_overlaps(valid, groups + [entity], start, end)

    def events(df: DataFrame, entity_delta: int, interval_delta: int) -> DataFrame:
        opening = df.select(
            *groups, F.col(start).alias(day), F.lit(entity_delta).alias("_de"), F.lit(interval_delta).alias("_di")
        )
        closing = df.select(
            *groups,
            F.date_add(F.col(end), 1).alias(day),
            F.lit(-entity_delta).alias("_de"),
            F.lit(-interval_delta).alias("_di"),
        )
        return opening.unionByName(closing)

    deltas = (
        events(islands, 1, 0)
        .unionByName(events(valid, 0, 1))
        .groupBy(*groups, day)
        .agg(F.sum("_de").alias("_de"), F.sum("_di").alias("_di"))
    )
    w = Window.partitionBy(*groups).orderBy(day)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    segments = (
        deltas.withColumn("n_entities", F.sum("_de").over(running))
        .withColumn("n_intervals", F.sum("_di").over(running))
        .withColumn("_next", F.lead(day).over(w))
        .where(F.col("n_intervals") > 0)
    )
    return segments.select(
        *groups,
        F.explode(F.sequence(F.col(day), F.date_sub(F.col("_next"), 1))).alias(day),
        F.col("n_entities").cast("bigint").alias("n_entities"),
        F.col("n_intervals").cast("bigint").alias("n_intervals"),
    )


def consecutive_periods(
    days: DataFrame, groups: list[str], day: str = "date", extra: list[Column] | None = None
) -> DataFrame:
    """Maximal stretches of consecutive calendar days per group: ``period_start``, ``period_end``,
    ``n_days`` and any ``extra`` aggregates. Input days must be distinct per group.

    Days of one stretch share ``day - row_number``; the aggregate reuses the window's partitioning.
    """
    w = Window.partitionBy(*groups).orderBy(day)
    keyed = days.withColumn("_anchor", F.date_sub(F.col(day), F.row_number().over(w)))
    return keyed.groupBy(*groups, "_anchor").agg(
        F.min(day).alias("period_start"),
        F.max(day).alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        *(extra or []),
    ).drop("_anchor")


def date_spine(df: DataFrame, date_col: str = "date", day: str = "day") -> DataFrame:
    """One row per calendar day from the earliest to the latest date of ``df``, with none missing."""
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias(day)
    )


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date, day: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (a generated range, no input)."""
    return spark.range(1).select(F.explode(F.sequence(_day(start), _day(end))).alias(day))
