"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.sources.writers import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each ``node`` that has a link in ``links`` (columns ``a``, ``b``), the smallest node it
    reaches, ``root``. Roots themselves are left out.

    Alternates two steps until every node points straight at its root: nodes link their larger
    neighbours, then their smaller ones, to the smallest neighbour. The number of links never grows,
    paths at least halve, and a node with very many neighbours only contributes a minimum.
    """
    edges = _down(links.select(F.col("a").alias("node"), F.col("b").alias("root")))
    edges = cut_lineage(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where(F.col("root") > F.col("node")).join(lowest, "node")
        stars = _down(larger.select(F.col("root").alias("node"), F.col("low").alias("root")))
        lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
        smaller = stars.join(lowest, "node")
        pointed = smaller.select(F.col("root").alias("node"), F.col("low").alias("root")).unionByName(
            lowest.select("node", F.col("low").alias("root"))
        )
        edges = cut_lineage(_down(pointed))
        # Done once no node points at two others, or at one that points on.
        split = edges.groupBy("node").count().where("count > 1").select("node")
        passing = edges.select(F.col("root").alias("node")).join(edges.select("node"), "node", "left_semi")
        if split.unionByName(passing).isEmpty():
            return edges


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (
        links.where(F.col("node") != F.col("root"))
        .select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        .distinct()
    )
