"""Case growth after mask mandates, set against countries that had none yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.cleaning import iso_date
from epipanel.operators.nearest import nearest_in_group
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import load_panel
from epipanel.sources.readers import read_response_measures
from epipanel.sources.writers import cut_lineage

#: Week 1 begins on the first day of the mandate. Countries are alike by their growth before it.
WEEKS_BEFORE, WEEKS_AFTER = (-2, -1, 0), (1, 2, 3)

MASK_MANDATES_AGAINST_CONTROLS_SQL = f"""
WITH {CASE_PANEL_SQL},
countries AS (SELECT DISTINCT location FROM case_panel WHERE continent IS NOT NULL),
mandates AS (
    SELECT country AS location, min(TRY_CAST(date_start AS DATE)) AS start FROM response_measures
    WHERE response_measure = 'MasksMandatory' AND regexp_full_match(date_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    GROUP BY 1 HAVING start IS NOT NULL
),
starts AS (SELECT DISTINCT start FROM mandates JOIN countries USING (location)),
levels AS (
    SELECT location, start, CAST(floor((date - start) / 7) AS INTEGER) + 1 AS week, avg(new_cases) AS level
    FROM case_panel JOIN starts ON date - start BETWEEN -28 AND 20 WHERE continent IS NOT NULL GROUP BY 1, 2, 3
),
weekly AS (
    SELECT n.location, n.start, n.week, n.level / p.level - 1 AS growth
    FROM levels n JOIN levels p ON p.location = n.location AND p.start = n.start AND p.week = n.week - 1
    WHERE n.level IS NOT NULL AND p.level > 0
),
growths AS (
    SELECT location, start, max(growth) FILTER (week = -2) AS a, max(growth) FILTER (week = -1) AS b, max(growth) FILTER (week = 0) AS c,
           (max(growth) FILTER (week = 1) + max(growth) FILTER (week = 2) + max(growth) FILTER (week = 3)) / 3 AS growth
    FROM weekly GROUP BY 1, 2 HAVING count(*) = 6
)
SELECT t.location AS country, t.start AS mandate_start, c.location AS control, t.growth, c.growth AS control_growth,
       t.growth - c.growth AS difference
FROM growths t JOIN mandates m ON m.location = t.location AND m.start = t.start
JOIN growths c ON c.start = t.start LEFT JOIN mandates other ON other.location = c.location
WHERE other.start IS NULL OR other.start > t.start + 20
QUALIFY row_number() OVER (
    PARTITION BY t.location
    ORDER BY (t.a - c.a) * (t.a - c.a) + (t.b - c.b) * (t.b - c.b) + (t.c - c.c) * (t.c - c.c), c.location) = 1
"""


def weekly_growth(panel: DataFrame, starts: DataFrame) -> DataFrame:
    """How the cases of each location grew in the weeks around each day in ``starts`` (distinct).

    A week's level is the mean of its known new cases, its growth is that level over the one before, less 1.
    Returns ``location``, ``start``, the growths ``before`` and the mean ``growth`` after; locations with a
    week without figures, or growth from nothing, are left out.
    """
    weeks = [WEEKS_BEFORE[0] - 1, *WEEKS_BEFORE, *WEEKS_AFTER]
    offset = F.explode(F.sequence(F.lit(7 * weeks[0] - 7), F.lit(7 * weeks[-1] - 1))).alias("offset")
    days = starts.select("start", offset).select(
        "start", F.date_add("start", F.col("offset")).alias("date"), (F.floor(F.col("offset") / 7) + 1).alias("week")
    )
    # With each location in one task, a task sums up a few locations for all starts, not all locations. There is at
    # most one start a day, so the days are few.
    levels = (
        panel.select("location", "date", "new_cases")
        .repartition("location")
        .join(F.broadcast(days), "date")
        .groupBy("location", "start")
        .agg(*[F.avg(F.when(F.col("week") == week, F.col("new_cases"))).alias(f"level{week}") for week in weeks])
    )

    def growth(week: int) -> Column:
        level, earlier = F.col(f"`level{week}`"), F.col(f"`level{week - 1}`")
        return F.when(earlier > 0, level / earlier - 1)

    known = F.lit(True)
    for week in (*WEEKS_BEFORE, *WEEKS_AFTER):
        known = known & growth(week).isNotNull()
    after = sum((growth(week) for week in WEEKS_AFTER[1:]), growth(WEEKS_AFTER[0])) / len(WEEKS_AFTER)
    return levels.where(known).select("location", "start", F.array(*map(growth, WEEKS_BEFORE)).alias("before"), after.alias("growth"))


def against_controls(panel: DataFrame, mandates: DataFrame) -> DataFrame:
    """Sets each country's growth after its mandate against that of the country most alike before it.

    ``mandates`` has one ``start`` for each ``location`` with a mandate. A control had no mandate by the end of
    the last week compared. Countries for which there is none are left out.
    """
    growths = cut_lineage(
        weekly_growth(panel, mandates.select("start").distinct()).join(
            mandates.withColumnRenamed("start", "own_start"), "location", "left"
        )
    )
    last_day = F.date_add("start", 7 * WEEKS_AFTER[-1] - 1)
    named = [F.col("location").alias("name"), F.col("before").alias("place")]
    treated = growths.where(F.col("own_start") == F.col("start"))
    free = growths.where(F.col("own_start").isNull() | (F.col("own_start") > last_day))
    matched = nearest_in_group(treated.select("start", *named), free.select("start", *named), "start")
    own = treated.select("start", F.col("location").alias("name"), "growth")
    other = free.select("start", F.col("location").alias("nearest"), F.col("growth").alias("control_growth"))
    return matched.join(own, ["start", "name"]).join(other, ["start", "nearest"]).select(
        F.col("name").alias("country"),
        F.col("start").alias("mandate_start"),
        F.col("nearest").alias("control"),
        "growth",
        "control_growth",
        (F.col("growth") - F.col("control_growth")).alias("difference"),
    )


def mask_mandates_against_controls(spark: SparkSession, data_dir: str, measure: str = "MasksMandatory") -> DataFrame:
    """Growth of cases in the three weeks after each country's first mask mandate, against the country that had
    grown most alike in the three weeks before and had no mandate yet."""
    mandates = (
        read_response_measures(spark, data_dir)
        .where(F.col("response_measure") == measure)
        .groupBy(F.col("country").alias("location"))
        .agg(F.min(iso_date("date_start")).alias("start"))
        .where(F.col("start").isNotNull())
    )
    return against_controls(load_panel(spark, data_dir).where(F.col("continent").isNotNull()), mandates)


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = ("mask_mandates_against_controls",)
