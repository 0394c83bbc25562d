"""Response-measure analyses: which countries had which measure, daily coverage, peak days and
periods, and the cases recorded while a measure was in force.

Measures are date intervals. An ``NA`` end means the measure is still in force; analyses that need
a closed interval end it on 2020-08-01 by default. An interval whose end precedes its start covers
no day. Countries join the case panel by exact name text, so a differently spelt name drops out
(``epipanel.plans.audits.unmatched_country_names`` lists those).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.config import table_location
from epipanel.functions.predicates import matches, mentions
from epipanel.operators.intervals import (
    consecutive_periods,
    coverage,
    expand_intervals,
    merge_overlaps,
    typed_intervals,
)
from epipanel.operators.ranking import rows_at_max
from epipanel.operators.streaks import first_crossing
from epipanel.operators.relational import join_within, restrict_to, unwind, with_row_index
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import DEFAULT_OPEN_END, continent_locations, load_panel, measure_intervals
from epipanel.sources.readers import read_case_reports, read_response_measures
from epipanel.sources.writers import append_table, materialize

# European names, and the European MasksMandatory intervals with NA ends closed on 2020-08-01.
_EUROPEAN_MANDATES_SQL = """
european AS (SELECT DISTINCT location FROM case_reports WHERE continent = 'Europe'),
mandates AS (
    SELECT DISTINCT country, response_measure, date_start, date_end FROM response_measures
    WHERE response_measure = 'MasksMandatory' AND country IN (SELECT location FROM european)
),
typed AS (
    SELECT country,
           TRY_CAST(date_start AS DATE) AS s,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01' ELSE TRY_CAST(date_end AS DATE) END AS e
    FROM mandates
),
covered AS (
    SELECT country, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
    FROM typed WHERE s <= e
)"""


# --- countries with a measure -----------------------------------------------------------------

COUNTRIES_WITH_MASK_MEASURE_SQL = """
SELECT DISTINCT country FROM response_measures
WHERE lower(response_measure) LIKE '%mask%'
  AND country IN (SELECT location FROM case_reports WHERE continent = 'Europe')
"""


def countries_with_measure(
    spark: SparkSession,
    data_dir: str,
    text: str = "mask",
    continent: str | None = "Europe",
    pattern: str | None = None,
) -> DataFrame:
    """Distinct countries with a measure whose name contains ``text`` in any letter case (or, when
    ``pattern`` is given, matches that case-sensitive regular expression). With ``continent``, only
    countries whose exact name is a location of that continent in the case reports."""
    measures = read_response_measures(spark, data_dir)
    test = matches("response_measure", pattern) if pattern else mentions("response_measure", text)
    hits = measures.where(test).select("country")
    if continent is not None:
        hits = restrict_to(hits, continent_locations(spark, data_dir, continent), {"country": "location"})
    return hits.distinct()


def countries_with_mask_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """European countries that had any measure containing "mask", in any letter case."""
    return countries_with_measure(spark, data_dir)


COUNTRIES_WITH_MASK_MEASURE_ANYWHERE_SQL = """
SELECT DISTINCT country FROM response_measures WHERE lower(response_measure) LIKE '%mask%'
"""


def countries_with_mask_measure_anywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country name, in any continent, with a measure containing "mask" in any case."""
    return countries_with_measure(spark, data_dir, continent=None)


COUNTRIES_WITH_MASK_MEASURE_CASE_SENSITIVE_SQL = """
SELECT DISTINCT country FROM response_measures
WHERE (response_measure LIKE '%Mask%' OR response_measure LIKE '%mask%')
  AND country IN (SELECT location FROM case_reports WHERE continent = 'Europe')
"""


def countries_with_mask_measure_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """European countries with a measure containing "Mask" or "mask", case-sensitive."""
    return countries_with_measure(spark, data_dir, pattern="Mask|mask")


COUNTRIES_WITH_MASK_MEASURE_LOOSE_GROUPING_SQL = """
SELECT DISTINCT country FROM response_measures
WHERE (country IN (SELECT location FROM case_reports WHERE continent = 'Europe')
       AND response_measure LIKE '%Mask%')
   OR response_measure LIKE '%mask%'
"""


def countries_with_mask_measure_loose_grouping(
    spark: SparkSession, data_dir: str, continent: str = "Europe"
) -> DataFrame:
    """Countries of ``continent`` with a measure containing "Mask", plus any country with a measure
    containing lower-case "mask": the filter as written without parentheses around the OR."""
    measures = read_response_measures(spark, data_dir)
    in_continent = restrict_to(
        measures.where(F.col("response_measure").contains("Mask")).select("country"),
        continent_locations(spark, data_dir, continent),
        {"country": "location"},
    )
    anywhere = measures.where(F.col("response_measure").contains("mask")).select("country")
    return in_continent.unionByName(anywhere).distinct()


# --- peak mandate days ------------------------------------------------------------------------


def measure_coverage(
    spark: SparkSession,
    data_dir: str,
    measure: str | None = None,
    continent: str | None = None,
    open_end: str | dt.date = DEFAULT_OPEN_END,
) -> DataFrame:
    """Per measure and covered day: ``n_entities`` (distinct countries in force) and
    ``n_intervals`` (covering intervals, exact repeats once).

    ``measure`` keeps one measure (exact name); ``continent`` keeps countries whose exact name is a
    case-report location of that continent.
    """
    raw = read_response_measures(spark, data_dir)
    if measure is not None:
        raw = raw.where(F.col("response_measure") == measure)
    if continent is not None:
        raw = restrict_to(raw, continent_locations(spark, data_dir, continent), {"country": "location"})
    intervals = typed_intervals(raw.distinct(), open_end=open_end)
    return coverage(intervals, ["response_measure"], "country", "date_start", "date_end")


PEAK_MANDATE_DAYS_SQL = f"""
WITH {_EUROPEAN_MANDATES_SQL},
daily AS (SELECT date, count(DISTINCT country) AS n_countries FROM covered GROUP BY date)
SELECT date, n_countries FROM daily WHERE n_countries = (SELECT max(n_countries) FROM daily)
"""


def peak_mandate_days(
    spark: SparkSession,
    data_dir: str,
    measure: str = "MasksMandatory",
    continent: str = "Europe",
    open_end: str | dt.date = DEFAULT_OPEN_END,
    count: str = "countries",
) -> DataFrame:
    """The days on which the most countries of ``continent`` had ``measure`` in force, all ties
    returned. ``count="intervals"`` counts covering intervals instead of distinct countries."""
    if count not in ("countries", "intervals"):
        raise ValueError("count must be 'countries' or 'intervals'")
    daily = measure_coverage(spark, data_dir, measure, continent, open_end)
    source, name = ("n_entities", "n_countries") if count == "countries" else ("n_intervals", "n_intervals")
    return rows_at_max(daily, ["response_measure"], source).select("date", F.col(source).alias(name))


PEAK_MANDATE_DAYS_BY_INTERVALS_SQL = f"""
WITH {_EUROPEAN_MANDATES_SQL},
daily AS (SELECT date, count(*) AS n_intervals FROM covered GROUP BY date)
SELECT date, n_intervals FROM daily WHERE n_intervals = (SELECT max(n_intervals) FROM daily)
"""


def peak_mandate_days_by_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak mandate days counting covering intervals, so one country's overlaps count separately."""
    return peak_mandate_days(spark, data_dir, count="intervals")


PEAK_MANDATE_PERIOD_SQL = f"""
WITH {_EUROPEAN_MANDATES_SQL},
daily AS (SELECT date, count(DISTINCT country) AS n_countries FROM covered GROUP BY date),
peak AS (SELECT date, n_countries FROM daily WHERE n_countries = (SELECT max(n_countries) FROM daily)),
keyed AS (SELECT *, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS island FROM peak)
SELECT min(date) AS period_start, max(date) AS period_end, CAST(count(*) AS INTEGER) AS n_days,
       max(n_countries) AS n_countries
FROM keyed GROUP BY island
"""


def peak_mandate_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch of consecutive peak mandate days: start, end, length and the peak count."""
    days = peak_mandate_days(spark, data_dir).withColumn("_g", F.lit(0))
    periods = consecutive_periods(days, ["_g"], "date", [F.max("n_countries").alias("n_countries")])
    return periods.select("period_start", "period_end", "n_days", "n_countries")


CASES_DURING_PEAK_SQL = f"""
WITH {CASE_PANEL_SQL}, {_EUROPEAN_MANDATES_SQL},
daily AS (SELECT date, count(DISTINCT country) AS n_countries FROM covered GROUP BY date),
peak AS (SELECT date FROM daily WHERE n_countries = (SELECT max(n_countries) FROM daily))
SELECT continent, date, sum(new_cases) AS new_cases FROM case_panel
WHERE continent IN ('Europe', 'North America') AND date IN (SELECT date FROM peak)
GROUP BY 1, 2
"""


def cases_during_peak(
    spark: SparkSession,
    data_dir: str,
    continents: tuple[str, ...] = ("Europe", "North America"),
    span: bool = False,
) -> DataFrame:
    """Daily new cases of ``continents`` on each peak mask-mandate day; with ``span``, on every day
    from the first peak day to the last."""
    peak = peak_mandate_days(spark, data_dir).select("date")
    # One row of bounds: broadcasting it is bounded whatever the input size.
    bounds = F.broadcast(peak.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")))

    def of_peak(rows: DataFrame) -> DataFrame:
        if span:
            return rows.join(bounds, F.col("date").between(F.col("_lo"), F.col("_hi"))).select(*rows.columns)
        return restrict_to(rows, peak, ["date"])

    panel = load_panel(spark, data_dir, of_peak).where(F.col("continent").isin(list(continents)))
    return panel.groupBy("continent", "date").agg(F.sum("new_cases").alias("new_cases"))


CASES_ACROSS_PEAK_SPAN_SQL = f"""
WITH {CASE_PANEL_SQL}, {_EUROPEAN_MANDATES_SQL},
daily AS (SELECT date, count(DISTINCT country) AS n_countries FROM covered GROUP BY date),
peak AS (SELECT date FROM daily WHERE n_countries = (SELECT max(n_countries) FROM daily))
SELECT continent, date, sum(new_cases) AS new_cases FROM case_panel
WHERE continent IN ('Europe', 'North America')
  AND date BETWEEN (SELECT min(date) FROM peak) AND (SELECT max(date) FROM peak)
GROUP BY 1, 2
"""


def cases_across_peak_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases for Europe and North America over the whole peak span."""
    return cases_during_peak(spark, data_dir, span=True)


# --- coverage per measure ---------------------------------------------------------------------

_ALL_MEASURES_SQL = """
measures AS (SELECT DISTINCT country, response_measure, date_start, date_end FROM response_measures),
typed AS (
    SELECT country, response_measure,
           TRY_CAST(date_start AS DATE) AS s,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01' ELSE TRY_CAST(date_end AS DATE) END AS e
    FROM measures
),
covered AS (
    SELECT country, response_measure, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
    FROM typed WHERE s <= e
)"""

INTERVAL_COVERAGE_BY_MEASURE_SQL = f"""
WITH {_ALL_MEASURES_SQL}
SELECT response_measure, date, count(DISTINCT country) AS n_countries, count(*) AS n_intervals
FROM covered GROUP BY 1, 2
"""


def interval_coverage_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure and day, the countries (exact name text) and intervals in force."""
    daily = measure_coverage(spark, data_dir)
    return daily.select("response_measure", "date", F.col("n_entities").alias("n_countries"), "n_intervals")


PEAK_PERIODS_BY_MEASURE_SQL = f"""
WITH {_ALL_MEASURES_SQL},
daily AS (SELECT response_measure, date, count(DISTINCT country) AS n FROM covered GROUP BY 1, 2),
peak AS (SELECT * FROM daily QUALIFY n = max(n) OVER (PARTITION BY response_measure)),
keyed AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY response_measure ORDER BY date) AS INTEGER) AS island
    FROM peak
)
SELECT response_measure, min(date) AS period_start, max(date) AS period_end,
       CAST(count(*) AS INTEGER) AS n_days, max(n) AS n_countries
FROM keyed GROUP BY response_measure, island
"""


def peak_periods_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each measure, the stretches of consecutive days on which the most countries had it."""
    peak = rows_at_max(measure_coverage(spark, data_dir), ["response_measure"], "n_entities")
    periods = consecutive_periods(
        peak, ["response_measure"], "date", [F.max("n_entities").alias("n_countries")]
    )
    return periods.select("response_measure", "period_start", "period_end", "n_days", "n_countries")


MEASURE_CATALOGUE_SQL = """
SELECT response_measure, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
       count(*) FILTER (WHERE date_end = 'NA') AS n_open
FROM response_measures GROUP BY 1
"""


def measure_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct measure with its interval rows, distinct countries and open intervals."""
    measures = read_response_measures(spark, data_dir)
    return measures.groupBy("response_measure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country").alias("n_countries"),
        F.count_if(F.col("date_end") == "NA").alias("n_open"),
    )


MANDATE_DAY_LISTS_SQL = f"""
WITH {_EUROPEAN_MANDATES_SQL}
SELECT country, list(DISTINCT date ORDER BY date) AS days, CAST(count(DISTINCT date) AS INTEGER) AS n_days
FROM covered GROUP BY country
"""


def mandate_day_lists(
    spark: SparkSession,
    data_dir: str,
    measure: str = "MasksMandatory",
    continent: str = "Europe",
    open_end: str | dt.date = DEFAULT_OPEN_END,
) -> DataFrame:
    """For each country of ``continent``, the ascending list of distinct days with ``measure`` in
    force. Intervals are merged first, so no day repeats; a list holds at most one entry per
    calendar day."""
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure)
    raw = restrict_to(raw, continent_locations(spark, data_dir, continent), {"country": "location"})
    islands = merge_overlaps(typed_intervals(raw, open_end=open_end), ["country"], "date_start", "date_end")
    days = expand_intervals(islands, "date_start", "date_end", "day")
    return days.groupBy("country").agg(F.array_sort(F.collect_list("day")).alias("days")).select(
        "country", "days", F.size("days").alias("n_days")
    )


CASES_UNDER_MEASURE_SQL = f"""
WITH {CASE_PANEL_SQL}, {_ALL_MEASURES_SQL},
days AS (SELECT DISTINCT country, response_measure, date FROM covered)
SELECT d.country, d.response_measure, count(*) AS n_days, sum(p.new_cases) AS new_cases
FROM days d JOIN case_panel p ON p.location = d.country AND p.date = d.date
GROUP BY 1, 2
"""


def cases_under_measure(
    spark: SparkSession, data_dir: str, open_end: str | dt.date = DEFAULT_OPEN_END
) -> DataFrame:
    """New cases each country recorded while each measure was in force (a day counted once even
    under overlapping intervals): ``n_days`` and ``new_cases``.

    Intervals are merged per (country, measure) into disjoint islands and expanded to days, so the
    join with the panel is an equi join on (country, day). Spark takes the days to be as few as the
    islands, and would send them all through the driver to every machine; a merge join shuffles them.
    """
    intervals = measure_intervals(spark, data_dir, open_end)
    islands = merge_overlaps(intervals, ["country", "response_measure"], "date_start", "date_end")
    days = expand_intervals(islands, "date_start", "date_end", "date").select("country", "response_measure", "date").hint("merge")
    panel = load_panel(spark, data_dir).select(F.col("location").alias("country"), "date", "new_cases")
    return (
        days.join(panel, ["country", "date"])
        .groupBy("country", "response_measure")
        .agg(F.count(F.lit(1)).alias("n_days"), F.sum("new_cases").alias("new_cases"))
    )


CASES_PER_MEASURE_INTERVAL_SQL = f"""
WITH {CASE_PANEL_SQL},
intervals AS (
    SELECT DISTINCT country, response_measure, TRY_CAST(date_start AS DATE) AS date_start,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01' ELSE TRY_CAST(date_end AS DATE) END AS date_end
    FROM response_measures
)
SELECT i.country, i.response_measure, i.date_start, i.date_end, count(*) AS n_days, sum(p.new_cases) AS new_cases
FROM intervals i JOIN case_panel p
  ON p.location = i.country AND p.date BETWEEN i.date_start AND i.date_end
GROUP BY 1, 2, 3, 4
"""


def cases_per_measure_interval(
    spark: SparkSession, data_dir: str, open_end: str | dt.date = DEFAULT_OPEN_END
) -> DataFrame:
    """For each distinct measure interval (open ends closed on ``open_end``), the reported days and
    new cases of its country inside it; intervals with no reported day are absent.

    An interval join: equal country and the day between the interval's ends. Spark plans it as a
    hash join on the country with a range condition, so each panel row meets only the intervals of
    its own country.
    """
    intervals = typed_intervals(read_response_measures(spark, data_dir).distinct(), open_end=open_end)
    panel = load_panel(spark, data_dir).select("location", "date", "new_cases")
    joined = join_within(panel, intervals, ("location", "country"), "date", "date_start", "date_end")
    return joined.groupBy("country", "response_measure", "date_start", "date_end").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("new_cases").alias("new_cases")
    )


MANDATE_DAYS_SQL = f"""
WITH {_EUROPEAN_MANDATES_SQL}
SELECT DISTINCT country, date AS day FROM covered
"""


def mandate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mandate day lists unwound back to one row per European country and mandate day."""
    return unwind(mandate_day_lists(spark, data_dir), "days").select("country", F.col("days").alias("day"))


# --- work tables ------------------------------------------------------------------------------


def mask_mandates(
    spark: SparkSession,
    data_dir: str,
    measure: str = "MasksMandatory",
    continent: str = "Europe",
    open_end: str | dt.date = DEFAULT_OPEN_END,
) -> DataFrame:
    """Distinct (country, date_start, date_end) of ``measure`` in ``continent``, open ends closed on
    ``open_end``. Inverted intervals are kept; expansion skips them."""
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure)
    raw = restrict_to(raw, continent_locations(spark, data_dir, continent), {"country": "location"})
    return typed_intervals(raw, open_end=open_end).select("country", "date_start", "date_end").distinct()


def stage_mask_mandates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the numbered work table of European MasksMandatory intervals (rerunning replaces it)
    and returns it. Numbers run 1..n in no particular order."""
    path = table_location(spark, "mask_mandates", source=data_dir)
    materialize(with_row_index(mask_mandates(spark, data_dir), "number"), path)
    return spark.read.parquet(path)


BUILD_MANDATE_CALENDAR_SQL = """
WITH european AS (SELECT DISTINCT location FROM case_reports WHERE continent = 'Europe'),
staged AS (
    SELECT DISTINCT country, TRY_CAST(date_start AS DATE) AS s,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01' ELSE TRY_CAST(date_end AS DATE) END AS e
    FROM response_measures
    WHERE response_measure = 'MasksMandatory' AND country IN (SELECT location FROM european)
)
SELECT country, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
FROM staged WHERE s <= e
"""

MANDATE_CALENDAR_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("day", T.DateType())]
)


def build_mandate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expands every staged interval into one row per day it covers and appends the rows to a fresh
    day table; each interval is expanded once, and overlapping intervals of a country give one row
    per interval and day. Returns the day table."""
    staged = stage_mask_mandates(spark, data_dir)
    days = expand_intervals(staged, "date_start", "date_end", "day").select("country", "day")
    path = table_location(spark, "mandate_calendar", source=data_dir)
    materialize(spark.createDataFrame([], MANDATE_CALENDAR_SCHEMA), path)
    append_table(days, path)
    return spark.read.schema(MANDATE_CALENDAR_SCHEMA).parquet(path)


# --- timing of mandates -----------------------------------------------------------------------

MANDATE_TO_CROSSING_LEAD_TIME_SQL = f"""
WITH {CASE_PANEL_SQL},
mandates AS (
    SELECT country, min(s) AS first_mandate FROM (
        SELECT country, TRY_CAST(date_start AS DATE) AS s,
               CASE WHEN date_end = 'NA' THEN NULL ELSE TRY_CAST(date_end AS DATE) END AS e, date_end = 'NA' AS open
        FROM response_measures WHERE response_measure = 'MasksMandatory'
    ) WHERE s IS NOT NULL AND (open OR e >= s) GROUP BY country
),
crossings AS (SELECT location, min(date) AS first_crossing FROM case_panel WHERE total_cases > 20000 GROUP BY 1)
SELECT m.country, m.first_mandate, c.first_crossing, CAST(c.first_crossing - m.first_mandate AS INTEGER) AS lead_days
FROM mandates m JOIN crossings c ON c.location = m.country
"""


def mandate_to_crossing_lead_time(
    spark: SparkSession, data_dir: str, measure: str = "MasksMandatory", threshold: float = 20000
) -> DataFrame:
    """Per country with both: the first day ``measure`` was in force, the first day total cases
    exceeded ``threshold``, and ``lead_days`` from the first to the second (negative when the
    mandate came after the crossing). Open intervals count from their start; inverted ones never."""
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure)
    intervals = typed_intervals(raw.withColumn("date_end_text", F.col("date_end")), open_end=None)
    in_force = intervals.where(
        F.col("date_start").isNotNull()
        & ((F.col("date_end").isNull() & (F.col("date_end_text") == "NA")) | (F.col("date_end") >= F.col("date_start")))
    )
    firsts = in_force.groupBy("country").agg(F.min("date_start").alias("first_mandate"))
    crossings = first_crossing(load_panel(spark, data_dir), "location", "date", "total_cases", threshold, "first_crossing")
    joined = firsts.join(crossings, firsts["country"] == crossings["location"])
    return joined.select(
        "country", "first_mandate", "first_crossing", F.datediff("first_crossing", "first_mandate").alias("lead_days")
    )


MANDATE_COVERAGE_SHARE_SQL = f"""
WITH countries AS (
    SELECT continent, count(DISTINCT location) AS n_countries FROM case_reports
    WHERE continent IS NOT NULL AND continent <> '' GROUP BY 1
),
members AS (SELECT DISTINCT continent, location FROM case_reports WHERE continent IS NOT NULL AND continent <> ''),
{_ALL_MEASURES_SQL},
daily AS (
    SELECT m.continent, c.date, count(DISTINCT c.country) AS n_mandated
    FROM covered c JOIN members m ON m.location = c.country
    WHERE c.response_measure = 'MasksMandatory' GROUP BY 1, 2
)
SELECT d.continent, d.date, d.n_mandated, k.n_countries, d.n_mandated / k.n_countries AS share
FROM daily d JOIN countries k ON k.continent = d.continent
"""


def mandate_coverage_share(
    spark: SparkSession,
    data_dir: str,
    measure: str = "MasksMandatory",
    open_end: str | dt.date = DEFAULT_OPEN_END,
) -> DataFrame:
    """Per continent and day with at least one mandate in force: the continent's countries with
    ``measure`` in force, the continent's countries (locations with a record in it), and the share.

    Countries join their continents by exact name; a country recorded under two continents counts
    in both. Coverage is the interval sweep with the continent as the group.
    """
    cases_raw = read_case_reports(spark, data_dir).where(F.col("continent").isNotNull() & (F.col("continent") != ""))
    members = cases_raw.select("continent", "location").distinct()
    sizes = members.groupBy("continent").agg(F.count(F.lit(1)).alias("n_countries"))
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure).distinct()
    intervals = typed_intervals(raw, open_end=open_end).join(members, F.col("country") == F.col("location"))
    daily = coverage(intervals, ["continent"], "country", "date_start", "date_end")
    return daily.join(sizes, "continent").select(
        "continent",
        "date",
        F.col("n_entities").alias("n_mandated"),
        "n_countries",
        (F.col("n_entities") / F.col("n_countries")).alias("share"),
    )


MEASURE_OVERLAP_DAYS_SQL = f"""
WITH {_ALL_MEASURES_SQL},
first_days AS (SELECT DISTINCT country, date FROM covered WHERE response_measure = 'MasksMandatory'),
second_days AS (SELECT DISTINCT country, date FROM covered WHERE response_measure = 'StayHomeOrder')
SELECT f.country, count(*) AS n_days, min(f.date) AS first_day, max(f.date) AS last_day
FROM first_days f JOIN second_days s ON s.country = f.country AND s.date = f.date
GROUP BY 1
"""


def measure_overlap_days(
    spark: SparkSession,
    data_dir: str,
    first: str = "MasksMandatory",
    second: str = "StayHomeOrder",
    open_end: str | dt.date = DEFAULT_OPEN_END,
) -> DataFrame:
    """Per country (exact name text), the days on which both ``first`` and ``second`` were in
    force: how many, and the first and last of them. Open ends close on ``open_end``.

    Each measure's intervals are merged per country and expanded to distinct days (at most one row
    per country and calendar day), and the two day sets are joined on (country, day).
    """
    intervals = measure_intervals(spark, data_dir, open_end).where(F.col("response_measure").isin(first, second))
    islands = merge_overlaps(intervals, ["country", "response_measure"], "date_start", "date_end")
    days = expand_intervals(islands, "date_start", "date_end", "date").hint("merge")
    firsts = days.where(F.col("response_measure") == first).select("country", "date")
    seconds = days.where(F.col("response_measure") == second).select("country", "date")
    both = firsts.join(seconds, ["country", "date"])
    return both.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


# --- growth around the end of mandates --------------------------------------------------------

_WEEKS = range(-3, 4)

EXCESS_GROWTH_AFTER_MANDATE_END_SQL = f"""
WITH {CASE_PANEL_SQL},
intervals AS (
    SELECT DISTINCT country, date_end = 'NA' AS open,
           CASE WHEN regexp_full_match(date_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date_start AS DATE) END AS s,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01'
                WHEN regexp_full_match(date_end, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date_end AS DATE) END AS e
    FROM response_measures
    WHERE response_measure = 'MasksMandatory' AND country IN (SELECT location FROM case_reports)
),
ends AS (
    SELECT DISTINCT country, e FROM intervals i WHERE NOT open AND e >= s
      AND NOT EXISTS (FROM intervals n WHERE n.country = i.country AND n.e >= n.s AND i.e + 1 BETWEEN n.s AND n.e)
),
levels AS (
    SELECT country, e,
           {", ".join(f"avg(CASE WHEN date BETWEEN e + {7 * k - 6} AND e + {7 * k} THEN new_cases END) AS w{k + 3}" for k in _WEEKS)}
    FROM ends LEFT JOIN case_panel ON location = country AND date BETWEEN e - 27 AND e + 21 GROUP BY 1, 2
),
growth AS (
    SELECT country, e, {", ".join(f"CASE WHEN w{k - 1} > 0 THEN w{k} / w{k - 1} - 1 END AS g{k}" for k in range(1, 7))} FROM levels
)
SELECT country, e AS mandate_end, (g1 + g2 + g3) / 3 AS growth_before, (g4 + g5 + g6) / 3 AS growth_after,
       (g4 + g5 + g6) / 3 - (g1 + g2 + g3) / 3 AS excess_growth
FROM growth
"""


def excess_growth_after_mandate_end(
    spark: SparkSession, data_dir: str, measure: str = "MasksMandatory", open_end: str | dt.date = DEFAULT_OPEN_END
) -> DataFrame:
    """Whether case growth picked up when a mandate ended: mean weekly growth over the three weeks after
    each end against the three weeks up to it.

    A mandate ends on the last day of a closed interval, unless another interval of the country covers
    the next day. A week's level is its mean daily new cases; growth is NULL where a level is missing or
    the one before is not positive, and a mean of three is NULL if one of them is."""
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure)
    raw = restrict_to(raw, read_case_reports(spark, data_dir).select("location"), {"country": "location"})
    typed = typed_intervals(raw.withColumn("still_open", F.col("date_end") == "NA"), open_end=open_end)
    intervals = typed.where(F.col("date_end") >= F.col("date_start"))
    following = intervals.select(F.col("country").alias("_country"), F.col("date_start").alias("_from"), F.col("date_end").alias("_to"))
    ends = (
        intervals.where(~F.col("still_open"))
        .select("country", F.col("date_end").alias("mandate_end"))
        .distinct()
        .join(
            following,
            (F.col("country") == F.col("_country")) & F.date_add("mandate_end", 1).between(F.col("_from"), F.col("_to")),
            "left_anti",
        )
    )
    panel = load_panel(spark, data_dir).select("location", "date", "new_cases")
    near = F.col("date").between(F.date_sub("mandate_end", 27), F.date_add("mandate_end", 21))
    week = F.floor((F.datediff("date", "mandate_end") - 1) / 7) + 1
    levels = (
        ends.join(panel, (F.col("location") == F.col("country")) & near, "left")
        .groupBy("country", "mandate_end")
        .agg(*[F.avg(F.when(week == k, F.col("new_cases"))).alias(f"_{k}") for k in _WEEKS])
    )

    def mean_growth(weeks: range) -> Column:
        growth = [F.when(F.col(f"_{k - 1}") > 0, F.col(f"_{k}") / F.col(f"_{k - 1}") - 1) for k in weeks]
        return (growth[0] + growth[1] + growth[2]) / 3

    return levels.select(
        "country",
        "mandate_end",
        mean_growth(range(-2, 1)).alias("growth_before"),
        mean_growth(range(1, 4)).alias("growth_after"),
    ).withColumn("excess_growth", F.col("growth_after") - F.col("growth_before"))


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = (
    "excess_growth_after_mandate_end",
    "countries_with_mask_measure",
    "countries_with_mask_measure_anywhere",
    "countries_with_mask_measure_case_sensitive",
    "countries_with_mask_measure_loose_grouping",
    "peak_mandate_days",
    "peak_mandate_days_by_intervals",
    "peak_mandate_period",
    "cases_during_peak",
    "cases_across_peak_span",
    "interval_coverage_by_measure",
    "peak_periods_by_measure",
    "measure_catalogue",
    "mandate_day_lists",
    "mandate_days",
    "cases_under_measure",
    "cases_per_measure_interval",
    "mandate_to_crossing_lead_time",
    "mandate_coverage_share",
    "measure_overlap_days",
    "stage_mask_mandates",
    "build_mandate_calendar",
)
