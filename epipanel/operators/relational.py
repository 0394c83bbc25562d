"""Joins and reshaping used across the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.sources.writers import cut_lineage


def restrict_to(df: DataFrame, keys: DataFrame, on: list[str] | dict[str, str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join; ``keys`` may repeat).

    ``on`` is a list of shared column names, or a mapping from ``df`` columns to ``keys`` columns.
    """
    if isinstance(on, dict):
        cond = [df[a] == keys[b] for a, b in on.items()]
        return df.join(keys, cond, "left_semi")
    return df.join(keys, on, "left_semi")


def exclude(df: DataFrame, keys: DataFrame, on: list[str] | dict[str, str]) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``keys`` (an anti join)."""
    if isinstance(on, dict):
        cond = [df[a] == keys[b] for a, b in on.items()]
        return df.join(keys, cond, "left_anti")
    return df.join(keys, on, "left_anti")


def join_within(
    points: DataFrame,
    intervals: DataFrame,
    key: tuple[str, str],
    date: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``points`` joined with the ``intervals`` of the same key that contain their date.

    The equality on the key is kept so Spark plans a hash join with a range residual, never a
    nested loop.
    """
    pk, ik = key
    cond = (points[pk] == intervals[ik]) & points[date].between(intervals[start], intervals[end])
    return points.join(intervals, cond, how)


def nest_key(df: DataFrame, keys: list[str], name: str = "_id") -> DataFrame:
    """Replaces the key columns with one struct column holding them, as a document store keys a group."""
    rest = [c for c in df.columns if c not in keys]
    return df.select(F.struct(*keys).alias(name), *rest)


def unwind(df: DataFrame, col: str) -> DataFrame:
    """One row per element of an array column; NULL and empty arrays give no row. A non-array
    column passes through unchanged, one row per input row."""
    if isinstance(df.schema[col].dataType, T.ArrayType):
        return df.withColumn(col, F.explode(col))
    return df.where(F.col(col).isNotNull())


def with_row_index(df: DataFrame, name: str = "number") -> DataFrame:
    """Numbers the rows 1..n, dense and distinct, in no particular order, without moving all rows
    to one task.

    Rows are counted per partition (one small row per partition), the counts turn into offsets, and
    each row gets its partition's offset plus its position in the partition. ``df`` is checkpointed
    first so both passes see the same partitioning.
    """
    stable = cut_lineage(df).withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition in the upper 31 bits and the position in the lower 33.
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        # One row per partition: a single-task window over the partition counts is bounded.
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias(
            "_offset"
        ),
    )
    return (
        stable.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + 1).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )

