"""Figures made comparable: cases by population, totals without downward corrections, and the day on which
movement shifted in each area."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.config import share_library
from epipanel.functions.cleaning import iso_date
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import load_mobility, load_panel
from epipanel.plans.mobility import MOBILITY_ROWS_SQL, long_by_category
from epipanel.schemas import MOBILITY_CATEGORIES
from epipanel.sources.readers import read_raw, read_response_measures

# --- cases by population --------------------------------------------------------------------------

BURDEN_PER_MILLION_SQL = f"""
WITH {CASE_PANEL_SQL},
known AS (
    SELECT p.*, population, CAST(date_trunc('month', date) AS DATE) AS month
    FROM case_panel p JOIN populations USING (location) WHERE continent IS NOT NULL AND population > 0
),
grouped AS (
    SELECT 'country' AS level, location AS place, * FROM known
    UNION ALL SELECT 'continent', continent, * FROM known
    UNION ALL SELECT 'world', 'World', * FROM known
),
people AS (
    SELECT level, place, month, sum(population) AS population
    FROM (SELECT DISTINCT level, place, month, location, population FROM grouped) GROUP BY 1, 2, 3
)
SELECT level, place, month, CAST(any_value(p.population) AS BIGINT) AS population,
       sum(new_cases) * 1000000 / any_value(p.population) AS cases_per_million,
       sum(new_deaths) * 1000000 / any_value(p.population) AS deaths_per_million
FROM grouped JOIN people p USING (level, place, month) GROUP BY 1, 2, 3
"""


def burden(panel: DataFrame, populations: DataFrame) -> DataFrame:
    """Monthly new cases and deaths per million inhabitants of each country, each continent and the world.

    Only countries with a known population count, on either side of the ratio. A group's population is that
    of the countries with a record that month, each once.
    """
    peopled = panel.join(populations.where("population > 0"), "location")
    by_country = peopled.groupBy("location", "continent", F.trunc("date", "month").alias("month")).agg(
        F.first("population").alias("population"), F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    groups = {"country": F.col("location"), "continent": F.col("continent"), "world": F.lit("World")}
    group = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), place.alias("place")) for level, place in groups.items()]))
    # A country that changed its continent within a month is still one country of the world.
    once = (
        by_country.withColumn("group", group)
        .groupBy("group", "month", "location")
        .agg(F.first("population").alias("population"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    )
    totals = once.groupBy("group", "month").agg(*[F.sum(c).alias(c) for c in ("population", "cases", "deaths")])
    return totals.select(
        "group.level",
        "group.place",
        "month",
        "population",
        *[(F.col(c) * 1_000_000 / F.col("population")).alias(f"{c}_per_million") for c in ("cases", "deaths")],
    )


def burden_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new cases and deaths per million inhabitants for each country, each continent and the world."""
    panel = load_panel(spark, data_dir).where(F.col("continent").isNotNull())
    return burden(panel, read_raw(spark, data_dir, "populations"))


# --- totals without downward corrections ----------------------------------------------------------


def rising_fit(values: np.ndarray) -> np.ndarray:
    """The series that never falls, is never negative and has the least squared distance from ``values``.

    Values join the block before them as long as that has the higher mean; each block then takes its mean.
    """
    sums: list[float] = []
    sizes: list[int] = []
    for value in values:
        total, size = float(value), 1
        while sums and sums[-1] * size > total * sizes[-1]:
            total += sums.pop()
            size += sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.maximum(np.repeat(np.divide(sums, sizes), sizes), 0.0)


def repaired_series(panel: DataFrame) -> DataFrame:
    """The total cases of each location as the nearest series that never falls, and the new cases that follow.

    A record without a total takes that of the record before. A location has one record per day, so its series
    grows with the calendar only.
    """

    def repair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        totals = rows.column("total_cases").to_numpy()
        known = np.flatnonzero(~np.isnan(totals))
        fitted = rising_fit(totals[known])
        # Places in the fitted series, 0 before its first value.
        place = np.searchsorted(known, np.arange(len(totals)), side="right")
        before = np.concatenate([[0.0], fitted])
        new = np.diff(before[place], prepend=0.0)
        missing = place == 0
        return rows.append_column("repaired_total", pa.array(before[place], mask=missing)).append_column(
            "repaired_new", pa.array(new, mask=missing)
        )

    share_library(panel.sparkSession)
    series = panel.select("location", "date", "total_cases")
    return series.groupBy("location").applyInArrow(
        repair, "location string, date date, total_cases double, repaired_total double, repaired_new double"
    )


def repair_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location's total and daily new cases as a plausible series, without negative days."""
    return repaired_series(load_panel(spark, data_dir))


# --- breaks in mobility ---------------------------------------------------------------------------

MOBILITY_BREAK_DATES_SQL = f"""
WITH {MOBILITY_ROWS_SQL},
parts AS (
    SELECT country_region, place_id, category, date, count(*) OVER earlier AS n1, sum(v) OVER earlier AS s1,
           count(*) OVER area AS n, sum(v) OVER area AS s
    FROM long WHERE v IS NOT NULL
    WINDOW area AS (PARTITION BY country_region, place_id, category),
           earlier AS (PARTITION BY country_region, place_id, category ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
cuts AS (
    SELECT *, row_number() OVER (PARTITION BY country_region, place_id, category
                                 ORDER BY CAST((n * s1 - n1 * s) * (n * s1 - n1 * s) AS DOUBLE) / (n1 * (n - n1)) DESC, date) AS place
    FROM parts WHERE n1 > 0
),
orders AS (
    SELECT country AS country_region, min(TRY_CAST(date_start AS DATE)) AS order_start FROM response_measures
    WHERE response_measure = 'StayHomeOrder' AND regexp_full_match(date_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY 1
)
SELECT country_region, place_id, category, date AS break_date, s1 / n1 AS mean_before, (s - s1) / (n - n1) AS mean_after,
       order_start, CAST(date - order_start AS INTEGER) AS days_after_order
FROM cuts LEFT JOIN orders USING (country_region) WHERE place = 1
"""


def mobility_breaks(mobility: DataFrame) -> DataFrame:
    """The day on which each category of movement shifted most in each area, with the means before and after.

    The cut leaves the least squared distance from the two means, which is where the means differ most for the
    lengths of both parts. Of equally good cuts the earliest counts. All categories share one pass over the
    area's days.
    """
    area = ["country_region", "place_id"]
    whole = Window.partitionBy(*area)
    earlier = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)

    def cut(c: str):
        n1, s1 = F.count(c).over(earlier), F.coalesce(F.sum(c).over(earlier), F.lit(0))
        n, s = F.count(c).over(whole), F.sum(c).over(whole)
        apart = (n * s1 - n1 * s).cast("double")
        return F.when(
            F.col(c).isNotNull() & (n1 > 0),
            F.struct(
                F.try_divide(apart * apart, n1 * (n - n1)).alias("gain"),
                (-F.unix_date("date")).alias("earliness"),
                F.try_divide(s1, n1).alias("before"),
                F.try_divide(s - s1, n - n1).alias("after"),
            ),
        ).alias(c)

    cuts = mobility.select(*area, *[cut(c) for c in MOBILITY_CATEGORIES])
    best = long_by_category(cuts.groupBy(*area).agg(*[F.max(c).alias(c) for c in MOBILITY_CATEGORIES]), area, {"cut": "{c}"})
    return best.where(F.col("cut").isNotNull()).select(
        *area,
        "category",
        F.date_from_unix_date(-F.col("cut.earliness")).alias("break_date"),
        F.col("cut.before").alias("mean_before"),
        F.col("cut.after").alias("mean_after"),
    )


def mobility_break_dates(spark: SparkSession, data_dir: str, measure: str = "StayHomeOrder") -> DataFrame:
    """The day on which movement shifted most in every area, and how many days after the country's first
    stay-home order that was (negative: before it)."""
    orders = (
        read_response_measures(spark, data_dir)
        .where(F.col("response_measure") == measure)
        .groupBy(F.col("country").alias("country_region"))
        .agg(F.min(iso_date("date_start")).alias("order_start"))
    )
    breaks = mobility_breaks(load_mobility(spark, data_dir)).join(orders, "country_region", "left")
    return breaks.withColumn("days_after_order", F.datediff("break_date", "order_start"))


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = ("burden_per_million", "repair_case_series", "mobility_break_dates")
