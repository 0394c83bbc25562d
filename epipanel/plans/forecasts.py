"""Forecasts of weekly cases, learnt from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import week_start
from epipanel.functions.predicates import in_period
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import load_panel

#: The weeks forecast by default.
FIRST_WEEK, LAST_WEEK = dt.date(2020, 10, 5), dt.date(2020, 12, 21)

FORECAST_WEEKLY_CASES_SQL = f"""
WITH {CASE_PANEL_SQL},
weeks AS (
    SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_cases) AS cases, 7 * avg(new_cases) AS pace
    FROM case_panel WHERE continent IS NOT NULL GROUP BY 1, 2
),
known AS (
    SELECT w.*, a.pace AS level, coalesce(a.pace - b.pace, 0) AS trend
    FROM weeks w JOIN weeks a ON a.location = w.location AND a.week_start = w.week_start - 7
    LEFT JOIN weeks b ON b.location = w.location AND b.week_start = w.week_start - 14
    WHERE w.cases IS NOT NULL AND a.cases IS NOT NULL
),
fitted AS (
    SELECT k.week_start, sum(p.level * p.level) AS ll, sum(p.level * p.trend) AS lt, sum(p.trend * p.trend) AS tt,
           sum(p.level * p.cases) AS lc, sum(p.trend * p.cases) AS tc
    FROM (SELECT DISTINCT week_start FROM known) k LEFT JOIN known p ON p.week_start < k.week_start GROUP BY 1
)
SELECT location, week_start, cases AS actual_cases,
       greatest(0, CASE WHEN ll * tt - lt * lt > 1e-9 * ll * tt
                        THEN (level * (lc * tt - tc * lt) + trend * (tc * ll - lc * lt)) / (ll * tt - lt * lt)
                        ELSE level END) AS predicted_cases
FROM known JOIN fitted USING (week_start) WHERE week_start BETWEEN '2020-10-05' AND '2020-12-21'
"""


def weekly_forecasts(panel: DataFrame, first: dt.date = FIRST_WEEK, last: dt.date = LAST_WEEK) -> DataFrame:
    """One-week-ahead forecasts of each location's new cases, beside what was then reported.

    A forecast combines last week's pace (its mean per reported day, so that days without a report don't
    count as days without cases) with its change since the week before. The two shares are learnt by least
    squares over all locations and all earlier weeks, so no forecast knows anything of its own week or later.
    Only weeks reported both then and the week before get one. Forecasts are never negative.
    """
    weeks = panel.groupBy("location", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("cases"), (7 * F.avg("new_cases")).alias("pace")
    )
    w = Window.partitionBy("location").orderBy("week_start")

    def earlier(name: str, n: int) -> Column:
        """``name`` of the week ``n`` weeks before, NULL if the location has no such week."""
        found = [F.when(F.lag("week_start", i).over(w) == F.date_sub("week_start", 7 * n), F.lag(name, i).over(w)) for i in range(1, n + 1)]
        return F.coalesce(*found)

    known = (
        weeks.withColumn("level", earlier("pace", 1))
        .withColumn("trend", F.coalesce(F.col("level") - earlier("pace", 2), F.lit(0.0)))
        .where(F.col("cases").isNotNull() & F.col("level").isNotNull())
    )
    products = {"ll": ("level", "level"), "lt": ("level", "trend"), "tt": ("trend", "trend"), "lc": ("level", "cases"), "tc": ("trend", "cases")}
    # One row per week of the calendar: few enough for one task and for every task to know.
    before = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    learnt = (
        known.groupBy("week_start")
        .agg(*[F.sum(F.col(a) * F.col(b)).alias(name) for name, (a, b) in products.items()])
        .select("week_start", *[F.sum(name).over(before).alias(name) for name in products])
    )
    determinant = F.col("ll") * F.col("tt") - F.col("lt") * F.col("lt")
    combined = (
        F.col("level") * (F.col("lc") * F.col("tt") - F.col("tc") * F.col("lt"))
        + F.col("trend") * (F.col("tc") * F.col("ll") - F.col("lc") * F.col("lt"))
    ) / determinant
    # Without earlier weeks, or with trends that never differ from the level, last week's pace stands.
    learnable = F.coalesce(determinant > 1e-9 * F.col("ll") * F.col("tt"), F.lit(False))
    return (
        known.where(in_period("week_start", first, last))
        .join(F.broadcast(learnt), "week_start")
        .select(
            "location",
            "week_start",
            F.col("cases").alias("actual_cases"),
            F.greatest(F.lit(0.0), F.when(learnable, combined).otherwise(F.col("level"))).alias("predicted_cases"),
        )
    )


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-week-ahead forecasts of every country's new cases over the last quarter of 2020, beside the figures."""
    return weekly_forecasts(load_panel(spark, data_dir).where(F.col("continent").isNotNull()))


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = ("forecast_weekly_cases",)
