"""Top-k and arg-max selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which should be a total order, ending in a
    tie-break), numbered 1..k in ``rank``. Fewer rows in a group give fewer ranks.

    Per group, Spark keeps only the first k rows of each map task before the shuffle
    (``WindowGroupLimit``); without groups it plans a distributed ``TakeOrderedAndProject``.
    """
    if groups:
        w = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rows_at_max(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the maximum of its group (all ties kept)."""
    if groups:
        w = Window.partitionBy(*groups)
        return df.withColumn("_max", F.max(value).over(w)).where(F.col(value) == F.col("_max")).drop("_max")
    # A global maximum is one row: broadcasting it is bounded whatever the input size.
    top = df.agg(F.max(value).alias("_max"))
    return df.join(F.broadcast(top), F.col(value) == F.col("_max")).drop("_max")
