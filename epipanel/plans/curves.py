"""Groups of countries whose epidemics took a like course, whatever their size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import week_start
from epipanel.plans.common import load_panel
from epipanel.sources.writers import cut_lineage


def case_curves(panel: DataFrame) -> DataFrame:
    """The ``curve`` of each location: the share of its new cases that fell in each week of the panel.

    Weeks without figures, or with more corrections than cases, count as 0. Locations without cases have none.
    """
    weekly = panel.groupBy("location", week_start("date").alias("week")).agg(F.greatest(F.sum("new_cases"), F.lit(0.0)).alias("cases"))
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    n_weeks = (last - first).days // 7 + 1 if first else 0
    place = (F.datediff("week", F.lit(first)) / 7).cast("int")
    summed = weekly.groupBy("location").agg(
        F.sum("cases").alias("total"),
        F.map_from_entries(F.collect_list(F.struct(place.alias("place"), F.coalesce("cases", F.lit(0.0)).alias("cases")))).alias("weeks"),
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(max(n_weeks - 1, 0))),
        lambda i: F.coalesce(F.try_element_at("weeks", i), F.lit(0.0)) / F.col("total"),
    )
    return summed.where("total > 0").select("location", share.alias("curve"))


def grouped_curves(curves: DataFrame, groups: int = 4, attempts: int = 10) -> DataFrame:
    """Divides locations into ``groups`` of like curves by k-means: ``location``, ``group_id`` from 1 and the
    ``distance`` to the mean curve of its group.

    With fewer different curves there is one group for each. Should a start leave a group empty, another start
    is tried, up to ``attempts`` times.
    """
    points = cut_lineage(curves.withColumn("features", array_to_vector("curve")))
    k = min(groups, points.select("curve").distinct().limit(groups).count())
    if k < 2:
        assigned = points.withColumn("prediction", F.lit(0))
    for seed in range(attempts if k >= 2 else 0):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9).fit(points)
        assigned = cut_lineage(model.transform(points).select("location", "curve", "prediction"))
        if assigned.select("prediction").distinct().count() == k:
            break
    means = (
        assigned.select("prediction", F.posexplode("curve").alias("week", "share"))
        .groupBy("prediction", "week")
        .agg(F.avg("share").alias("share"))
        .groupBy("prediction")
        .agg(F.array_sort(F.collect_list(F.struct("week", "share"))).alias("centre"))
    )
    apart = F.zip_with("curve", "centre", lambda x, c: (x - c["share"]) * (x - c["share"]))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))
    return assigned.join(means, "prediction").select(
        "location", (F.col("prediction") + 1).cast("int").alias("group_id"), distance.alias("distance")
    )


def group_countries_by_curve(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Countries in groups of like epidemic curves, to tell single waves, late starts and second waves apart."""
    return grouped_curves(case_curves(load_panel(spark, data_dir).where(F.col("continent").isNotNull())), groups)


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = ("group_countries_by_curve",)
