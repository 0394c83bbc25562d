"""Analyses of the case panel: filters by continent and day, monthly and daily totals, rankings,
first crossings and calendar-complete views.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables, and returns a lazy
DataFrame. Each ``*_SQL`` constant states the same result in plain SQL over the raw tables, as an
independent statement of what the job computes; the tests run it with DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import month_of, week_start, year_of
from epipanel.functions.predicates import in_period, not_nan
from epipanel.operators.intervals import date_spine
from epipanel.operators.ranking import rows_at_max, top_k
from epipanel.operators.relational import nest_key
from epipanel.operators.streaks import first_crossing, with_previous, with_trailing_stats
from epipanel.plans.common import load_panel
from epipanel.sources.readers import read_case_reports

# The current record per (location, date), NaN measures and blank continents as NULL. NaN is
# recognised by its text: DuckDB may fold isnan() to false from Parquet column statistics.
CASE_PANEL_SQL = """
case_panel AS (
    SELECT iso_code,
           CASE WHEN continent = '' THEN NULL ELSE continent END AS continent,
           location, date,
           CASE WHEN CAST(total_cases AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_cases END AS total_cases,
           CASE WHEN CAST(new_cases AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE new_cases END AS new_cases,
           CASE WHEN CAST(total_deaths AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_deaths END AS total_deaths,
           CASE WHEN CAST(new_deaths AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE new_deaths END AS new_deaths,
           CASE WHEN CAST(total_tests AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_tests END AS total_tests,
           reported_at
    FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
)"""


def _day(d: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


# --- locations by continent, day and threshold -------------------------------------------------

LOCATIONS_IN_CONTINENT_SQL = """
SELECT DISTINCT location FROM case_reports WHERE continent = 'Asia'
"""


def locations_in_continent(spark: SparkSession, data_dir: str, continent: str = "Asia") -> DataFrame:
    """Distinct locations with at least one record in ``continent`` (exact text; roll-ups never match)."""
    cases = read_case_reports(spark, data_dir)
    return cases.where(F.col("continent") == continent).select("location").distinct()


LOCATIONS_ABOVE_ON_DATE_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT DISTINCT location FROM case_panel
WHERE continent IN ('Asia', 'Europe') AND date = DATE '2020-04-01' AND total_cases > 10
"""


def locations_above_in_period(
    spark: SparkSession,
    data_dir: str,
    continents: tuple[str, ...] = ("Asia", "Europe"),
    start: str | dt.date = "2020-04-01",
    end: str | dt.date | None = None,
    threshold: float = 10,
    above: bool = True,
) -> DataFrame:
    """Distinct locations of ``continents`` whose current total cases is above (or, with
    ``above=False``, below) ``threshold`` on at least one day of ``[start, end]``.

    The day filter reaches the Parquet scan: it is on the panel key, so Catalyst moves it below the
    current-record window.
    """
    panel = load_panel(spark, data_dir)
    bound = F.col("total_cases") > threshold if above else F.col("total_cases") < threshold
    return (
        panel.where(in_period("date", _day(start), _day(end or start)))
        .where(F.col("continent").isin(list(continents)) & bound)
        .select("location")
        .distinct()
    )


def locations_above_on_date(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    """Asian or European locations with more than 10 total cases on 2020-04-01. ``criteria`` replace
    these, as in ``locations_above_in_period``."""
    return locations_above_in_period(spark, data_dir, **criteria)


LOCATIONS_ABOVE_THROUGH_NEXT_DAY_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT DISTINCT location FROM case_panel
WHERE continent IN ('Asia', 'Europe') AND date BETWEEN DATE '2020-04-01' AND DATE '2020-04-02'
  AND total_cases > 10
"""


def locations_above_through_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same filter over 2020-04-01 and 2020-04-02."""
    return locations_above_in_period(spark, data_dir, end="2020-04-02")


LOCATIONS_IN_OR_ABOVE_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT DISTINCT location FROM case_panel
WHERE continent = 'Asia'
   OR (continent = 'Europe' AND date = DATE '2020-04-01' AND total_cases > 10)
"""


def locations_in_or_above(
    spark: SparkSession,
    data_dir: str,
    any_day_continent: str = "Asia",
    continent: str = "Europe",
    day: str | dt.date = "2020-04-01",
    threshold: float = 10,
) -> DataFrame:
    """Every location of ``any_day_continent``, plus those of ``continent`` above ``threshold`` total
    cases on ``day``: the filter as written without parentheses around the continent test."""
    panel = load_panel(spark, data_dir)
    keep = (F.col("continent") == any_day_continent) | (
        (F.col("continent") == continent)
        & (F.col("date") == F.lit(_day(day)))
        & (F.col("total_cases") > threshold)
    )
    return panel.where(keep).select("location").distinct()


LOCATIONS_BELOW_IN_PERIOD_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT DISTINCT location FROM case_panel
WHERE continent = 'Africa' AND date BETWEEN DATE '2020-04-01' AND DATE '2020-04-20'
  AND total_cases < 10000
"""


def locations_below_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """African locations with fewer than 10,000 total cases on some day from 2020-04-01 to 2020-04-20."""
    return locations_above_in_period(
        spark, data_dir, ("Africa",), "2020-04-01", "2020-04-20", 10000, above=False
    )


LOCATIONS_WITHOUT_TESTS_SQL = """
SELECT location FROM case_reports
GROUP BY location
HAVING count(*) FILTER (WHERE total_tests IS NOT NULL AND CAST(total_tests AS VARCHAR) NOT IN ('nan', '-nan')) = 0
"""


def locations_without_tests(spark: SparkSession, data_dir: str, zero_is_missing: bool = False) -> DataFrame:
    """Locations (roll-ups included) none of whose records holds a total-tests number; with
    ``zero_is_missing`` a reported 0 also counts as missing. Every record counts, revised or not."""
    cases = read_case_reports(spark, data_dir)
    reported = not_nan("total_tests")
    if zero_is_missing:
        reported = reported & (F.col("total_tests") != 0)
    return (
        cases.groupBy("location")
        .agg(F.count_if(reported).alias("_reported"))
        .where(F.col("_reported") == 0)
        .select("location")
    )


LOCATIONS_WITHOUT_NONZERO_TESTS_SQL = """
SELECT location FROM case_reports
GROUP BY location
HAVING count(*) FILTER (WHERE total_tests IS NOT NULL AND CAST(total_tests AS VARCHAR) NOT IN ('nan', '-nan') AND total_tests <> 0) = 0
"""


def locations_without_nonzero_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose total tests are never a non-zero number."""
    return locations_without_tests(spark, data_dir, zero_is_missing=True)


# --- monthly and daily totals -----------------------------------------------------------------

MONTHLY_CASES_GLOBAL_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(new_cases) AS new_cases
FROM case_panel WHERE continent IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_cases(spark: SparkSession, data_dir: str, by_continent: bool = False) -> DataFrame:
    """New cases per calendar month (per continent with ``by_continent``), roll-up rows excluded.
    A group whose values are all missing has a NULL total."""
    panel = load_panel(spark, data_dir).where(F.col("continent").isNotNull())
    keys = (["continent"] if by_continent else []) + ["year", "month"]
    return (
        panel.withColumn("year", year_of("date"))
        .withColumn("month", month_of("date"))
        .groupBy(*keys)
        .agg(F.sum("new_cases").alias("new_cases"))
        .orderBy(*keys)
    )


def monthly_cases_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total new cases per month over all countries."""
    return monthly_cases(spark, data_dir)


MONTHLY_CASES_BY_CONTINENT_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT continent, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(new_cases) AS new_cases
FROM case_panel WHERE continent IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def monthly_cases_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total new cases per continent and month."""
    return monthly_cases(spark, data_dir, by_continent=True)


MONTHLY_CASES_NESTED_KEY_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT {{'continent': continent, 'year': CAST(year(date) AS INTEGER), 'month': CAST(month(date) AS INTEGER)}} AS _id,
       sum(new_cases) AS total_cases
FROM case_panel WHERE continent IS NOT NULL
GROUP BY continent, year(date), month(date)
"""


def monthly_cases_nested_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new cases per continent with the group key as one record ``_id``, the shape a
    document store returns for a grouped pipeline."""
    totals = monthly_cases(spark, data_dir, by_continent=True).withColumnRenamed("new_cases", "total_cases")
    return nest_key(totals, ["continent", "year", "month"])


CASES_IN_PERIOD_BY_CONTINENT_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT continent, date, sum(new_cases) AS new_cases FROM case_panel
WHERE continent IN ('Europe', 'North America') AND date BETWEEN DATE '2020-07-27' AND DATE '2020-08-01'
GROUP BY 1, 2
"""


def cases_in_period_by_continent(
    spark: SparkSession,
    data_dir: str,
    continents: tuple[str, ...] = ("Europe", "North America"),
    start: str | dt.date = "2020-07-27",
    end: str | dt.date = "2020-08-01",
) -> DataFrame:
    """Daily new cases per continent over a fixed period."""
    panel = load_panel(spark, data_dir).where(in_period("date", _day(start), _day(end)))
    return (
        panel.where(F.col("continent").isin(list(continents)))
        .groupBy("continent", "date")
        .agg(F.sum("new_cases").alias("new_cases"))
    )


CONTINENT_DAILY_TOTALS_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT continent, date, sum(new_cases) AS new_cases, count(*) AS n_locations
FROM case_panel WHERE continent IS NOT NULL GROUP BY 1, 2
"""


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases per continent; ``n_locations`` counts the locations reporting that day."""
    panel = load_panel(spark, data_dir).where(F.col("continent").isNotNull())
    return panel.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("n_locations")
    )


PEAK_CASE_DAYS_SQL = f"""
WITH {CASE_PANEL_SQL},
daily AS (
    SELECT continent, date, sum(new_cases) AS new_cases FROM case_panel
    WHERE continent IS NOT NULL GROUP BY 1, 2 HAVING sum(new_cases) IS NOT NULL
)
SELECT continent, date, new_cases FROM daily
QUALIFY new_cases = max(new_cases) OVER (PARTITION BY continent)
"""


def peak_case_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, every day whose total new cases equals the continent's highest daily total."""
    daily = (
        load_panel(spark, data_dir)
        .where(F.col("continent").isNotNull())
        .groupBy("continent", "date")
        .agg(F.sum("new_cases").alias("new_cases"))
        .where(F.col("new_cases").isNotNull())
    )
    return rows_at_max(daily, ["continent"], "new_cases")


TOP_LOCATIONS_BY_CASES_SQL = f"""
WITH {CASE_PANEL_SQL},
totals AS (
    SELECT location, sum(new_cases) AS total FROM case_panel
    WHERE continent IS NOT NULL GROUP BY 1 HAVING sum(new_cases) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, location) AS INTEGER) AS rank, location, total
FROM totals ORDER BY total DESC, location LIMIT 10
"""


def top_locations_by_cases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most new cases over the whole period; ties by name."""
    totals = (
        load_panel(spark, data_dir)
        .where(F.col("continent").isNotNull())
        .groupBy("location")
        .agg(F.sum("new_cases").alias("total"))
        .where(F.col("total").isNotNull())
    )
    ranked = top_k(totals, [], [F.col("total").desc(), F.col("location").asc()], k)
    return ranked.select("rank", "location", "total")


FIRST_CROSSING_DATES_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT location, min(date) AS first_date FROM case_panel WHERE total_cases > 20000 GROUP BY 1
"""


def first_crossing_dates(spark: SparkSession, data_dir: str, threshold: float = 20000) -> DataFrame:
    """Per location (roll-ups included), the first day its total cases exceeded ``threshold``."""
    return first_crossing(load_panel(spark, data_dir), "location", "date", "total_cases", threshold)


# --- calendar-complete and per-row views ------------------------------------------------------

COMPLETE_CASE_PANEL_SQL = f"""
WITH {CASE_PANEL_SQL},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
locations AS (SELECT DISTINCT location FROM case_reports)
SELECT l.location, d.day, p.location IS NOT NULL AS present, p.new_cases, p.total_cases
FROM locations l CROSS JOIN days d
LEFT JOIN case_panel p ON p.location = l.location AND p.date = d.day
"""


def complete_case_panel(
    spark: SparkSession,
    data_dir: str,
    start: str | dt.date = "2020-01-01",
    end: str | dt.date = "2020-12-31",
) -> DataFrame:
    """Every location and every day of ``[start, end]``, with the reported values or NULL.

    Each location generates its own calendar (a generator, not a cartesian join), and the panel is
    joined on (location, day).
    """
    locations = read_case_reports(spark, data_dir).select("location").distinct()
    grid = locations.select(
        "location", F.explode(F.sequence(F.lit(_day(start)), F.lit(_day(end)))).alias("day")
    )
    panel = load_panel(spark, data_dir).select(
        "location", F.col("date").alias("day"), "new_cases", "total_cases", F.lit(True).alias("present")
    )
    joined = grid.join(panel, ["location", "day"], "left")
    return joined.select(
        "location",
        "day",
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
        "new_cases",
        "total_cases",
    )


CASE_DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS day
FROM (SELECT min(date) AS lo, max(date) AS hi FROM case_reports) b,
     range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
ORDER BY day
"""


def case_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar day from the first to the last reported day, none missing."""
    return date_spine(read_case_reports(spark, data_dir), "date", "day").orderBy("day")


DAILY_CASE_CHANGE_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT location, date,
       lag(date) OVER (PARTITION BY location ORDER BY date) AS prev_date,
       new_cases,
       new_cases - lag(new_cases) OVER (PARTITION BY location ORDER BY date) AS change
FROM case_panel
"""


def daily_case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel row, the previous report day of the location and the change in new cases since it."""
    panel = load_panel(spark, data_dir).select("location", "date", "new_cases")
    with_prev = with_previous(panel, "location", "date", {"prev_date": "date", "_prev_cases": "new_cases"})
    return with_prev.select(
        "location", "date", "prev_date", "new_cases", (F.col("new_cases") - F.col("_prev_cases")).alias("change")
    )


TRAILING_7DAY_AVERAGE_CASES_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT location, date,
       avg(new_cases) OVER w AS avg_7d,
       count(new_cases) OVER w AS n_values
FROM case_panel
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def trailing_7day_average_cases(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per panel row, the mean and count of new cases over the location's last ``days`` calendar days."""
    panel = load_panel(spark, data_dir).select("location", "date", "new_cases")
    stats = with_trailing_stats(panel, "location", "date", "new_cases", days, "avg_7d", "n_values")
    return stats.select("location", "date", "avg_7d", "n_values")


# --- growth and severity ----------------------------------------------------------------------

WEEKLY_CASE_GROWTH_SQL = f"""
WITH {CASE_PANEL_SQL},
weekly AS (
    SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_cases) AS new_cases
    FROM case_panel WHERE continent IS NOT NULL GROUP BY 1, 2
)
SELECT w.location, w.week_start, w.new_cases, p.new_cases AS prev_new_cases,
       CASE WHEN p.new_cases > 0 THEN w.new_cases / p.new_cases - 1 END AS growth
FROM weekly w LEFT JOIN weekly p ON p.location = w.location AND p.week_start = w.week_start - 7
"""


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week growth of new cases per country: Monday-start weekly sums, the sum of the
    calendar week before (NULL when that week has no report) and ``growth`` = this week / last
    week - 1, NULL unless last week's sum is positive. Roll-up rows are left out."""
    panel = load_panel(spark, data_dir).where(F.col("continent").isNotNull())
    weekly = panel.groupBy("location", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases")
    )
    # The previous calendar week, not the previous row: a range frame of exactly seven days back.
    previous = Window.partitionBy("location").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    with_prev = weekly.withColumn("prev_new_cases", F.max("new_cases").over(previous))
    return with_prev.select(
        "location",
        "week_start",
        "new_cases",
        "prev_new_cases",
        F.when(F.col("prev_new_cases") > 0, F.col("new_cases") / F.col("prev_new_cases") - 1).alias("growth"),
    )


CASE_FATALITY_BY_CONTINENT_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT continent, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
       CASE WHEN sum(new_cases) > 0 THEN sum(new_deaths) / sum(new_cases) END AS fatality_ratio
FROM case_panel WHERE continent IS NOT NULL GROUP BY 1, 2, 3
"""


def case_fatality_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases, new deaths and their ratio per continent and month (NULL unless cases are
    positive), roll-up rows excluded."""
    panel = load_panel(spark, data_dir).where(F.col("continent").isNotNull())
    totals = panel.groupBy("continent", year_of("date").alias("year"), month_of("date").alias("month")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    return totals.withColumn(
        "fatality_ratio", F.when(F.col("new_cases") > 0, F.col("new_deaths") / F.col("new_cases"))
    )


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = (
    "locations_in_continent",
    "locations_above_on_date",
    "locations_above_through_next_day",
    "locations_in_or_above",
    "locations_below_in_period",
    "locations_without_tests",
    "locations_without_nonzero_tests",
    "monthly_cases_global",
    "monthly_cases_by_continent",
    "monthly_cases_nested_key",
    "cases_in_period_by_continent",
    "continent_daily_totals",
    "peak_case_days",
    "top_locations_by_cases",
    "first_crossing_dates",
    "complete_case_panel",
    "case_date_spine",
    "daily_case_change",
    "trailing_7day_average_cases",
    "weekly_case_growth",
    "case_fatality_by_continent",
)
