"""The nearest point of a group, without comparing all pairs.

Space is divided into cells of several widths. Any point that shares a cell with the searching one, in the
narrowest such cell, bounds how far the nearest can be; only the few cells that this distance reaches are then
searched in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Coordinates beyond this count as this when cells are chosen, not in distances.
REACH = 4.0**10
#: Widths of cells, down to about 0.00002. One cell of the last holds everything.
WIDTHS = [4.0**k for k in range(-8, 12)]


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """The sum of the squared differences of two arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)


def _cell(x: Column, width: Column) -> Column:
    inside = F.greatest(F.least(x, F.lit(REACH)), F.lit(-REACH))
    return F.floor((inside + REACH) / width)


def _own_cells(df: DataFrame) -> DataFrame:
    """One row for each width, with the cell that holds ``place``."""
    return df.withColumn("width", F.explode(F.lit(WIDTHS))).withColumn("cell", F.transform("place", lambda x: _cell(x, F.col("width"))))


def _cells_within(reach: Column, width: Column) -> Column:
    """All cells of a width that hold points within ``reach`` of ``place`` in every coordinate."""
    sides = F.transform("place", lambda x: F.sequence(_cell(x - reach, width), _cell(x + reach, width)))
    return F.aggregate(
        sides,
        F.array(F.array().cast("array<bigint>")),
        lambda cells, side: F.flatten(F.transform(cells, lambda cell: F.transform(side, lambda c: F.concat(cell, F.array(c))))),
    )


def nearest_in_group(searching: DataFrame, points: DataFrame, group: str) -> DataFrame:
    """Finds for each row of ``searching`` the point of its ``group`` with the smallest squared distance.

    Both tables have the group, a ``name`` and a ``place``, an array of a few finite numbers. Returns the group,
    ``name``, ``nearest`` and ``distance`` (squared); of equally near points the one with the smallest name.
    Rows whose group has no point are left out.
    """
    # Points in one place are one candidate, so any number of them costs no more than one.
    cells = _own_cells(points.groupBy(group, "place").agg(F.min("name").alias("nearest"))).withColumnRenamed("place", "there")
    someone = cells.groupBy(group, "width", "cell").agg(F.min("there").alias("there"))
    bounded = (
        _own_cells(searching.select(group, "name", "place"))
        .join(someone, [group, "width", "cell"])
        .groupBy(group, "name", "place")
        .agg(F.sqrt(F.min(squared_distance("place", "there"))).alias("bound"))
    )
    # A little more than the bound, for rounding.
    reach = F.col("bound") * (1 + 1e-9) + 1e-12
    width = F.coalesce(F.get(F.filter(F.lit(WIDTHS), lambda w: w >= 2 * F.col("reach")), F.lit(0)), F.lit(WIDTHS[-1]))
    probes = (
        bounded.withColumn("reach", reach)
        .withColumn("width", width)
        .withColumn("cell", F.explode(_cells_within(F.col("reach"), F.col("width"))))
    )
    best = F.min(F.struct(squared_distance("place", "there").alias("distance"), "nearest")).alias("best")
    found = probes.join(cells, [group, "width", "cell"]).groupBy(group, "name").agg(best)
    return found.select(group, "name", "best.nearest", "best.distance")
