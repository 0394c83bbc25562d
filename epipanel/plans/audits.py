"""Data-quality audits of the raw tables: missing days, true zeros, downward revisions, late and
repeated records, totals that disagree with their daily sums, names that fall out of joins, and
the spread of publication lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.cleaning import trim_blanks
from epipanel.functions.dates import utc_day
from epipanel.operators.relational import exclude
from epipanel.operators.streaks import with_running_sum
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import load_panel
from epipanel.sources.readers import read_case_reports, read_mobility_reports, read_response_measures

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 1000

AUDIT_DATE_SPAN_SQL = """
SELECT location, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days, count(DISTINCT date) AS present_days
FROM case_reports GROUP BY 1
"""


def audit_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: first and last report day, days spanned and distinct days present."""
    cases = read_case_reports(spark, data_dir)
    spans = cases.groupBy("location").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("present_days"),
    )
    return spans.select(
        "location",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("span_days"),
        "present_days",
    )


AUDIT_DATE_GAPS_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT location, CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days, count(*) AS present_days
FROM case_panel WHERE total_cases >= 50 GROUP BY 1
HAVING max(date) - min(date) + 1 <> count(*)
"""


def audit_date_gaps(spark: SparkSession, data_dir: str, min_total: float = 50) -> DataFrame:
    """Locations whose report days with at least ``min_total`` total cases have gaps; a day whose
    total fell below the floor counts as absent."""
    kept = load_panel(spark, data_dir).where(F.col("total_cases") >= min_total)
    spans = kept.groupBy("location").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span_days"),
        F.count(F.lit(1)).alias("present_days"),
    )
    return spans.where(F.col("span_days") != F.col("present_days"))


AUDIT_ZERO_TESTS_SQL = """
SELECT location, date, count(*) AS n_records FROM case_reports WHERE total_tests = 0 GROUP BY 1, 2
"""


def audit_zero_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days holding a record whose total tests is exactly 0, with how many such records."""
    cases = read_case_reports(spark, data_dir)
    return cases.where(F.col("total_tests") == 0).groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("n_records")
    )


NEGATIVE_CASES_AUDIT_SQL = f"""
WITH {CASE_PANEL_SQL}
SELECT location, date, new_cases, reported_at FROM case_panel WHERE new_cases < 0
"""


def negative_cases_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downward revisions: current records with negative new cases."""
    panel = load_panel(spark, data_dir)
    return panel.where(F.col("new_cases") < 0).select("location", "date", "new_cases", "reported_at")


LATE_REPORT_AUDIT_SQL = """
SELECT DISTINCT location, date, reported_at, CAST(CAST(reported_at AS DATE) - date AS INTEGER) AS lag_days
FROM case_reports WHERE CAST(reported_at AS DATE) - date > 7
"""


def late_report_audit(spark: SparkSession, data_dir: str, max_lag: int = 7) -> DataFrame:
    """Records (exact repeats once) published more than ``max_lag`` days after the day they
    describe, counting to the UTC day of publication."""
    cases = read_case_reports(spark, data_dir)
    lagged = cases.select(
        "location", "date", "reported_at", F.datediff(utc_day("reported_at"), F.col("date")).alias("lag_days")
    )
    return lagged.where(F.col("lag_days") > max_lag).distinct()


DUPLICATE_REPORT_AUDIT_SQL = """
SELECT location, date, sum(n) AS n_records, count(*) AS n_distinct,
       count(DISTINCT reported_at) AS n_versions, min(reported_at) AS first_reported,
       max(reported_at) AS last_reported
FROM (
    SELECT location, date, reported_at, count(*) AS n FROM case_reports
    GROUP BY iso_code, continent, location, date, total_cases, new_cases, total_deaths, new_deaths,
             total_tests, reported_at
) GROUP BY 1, 2 HAVING sum(n) > 1
"""


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (location, date) with more than one record: all records, distinct records (NaN equal to
    NaN), distinct publication times and the first and last of them.

    Records are first grouped on every column with map-side partial aggregation, so exact copies
    collapse before any shuffle: even a pair whose copies make up a large share of all records
    ships at most one row per distinct record and task. The second aggregate then works on
    distinct records only.
    """
    cases = read_case_reports(spark, data_dir)
    distinct_records = cases.groupBy(*cases.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_day = distinct_records.groupBy("location", "date").agg(
        F.sum("_n").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("reported_at").alias("n_versions"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
    return per_day.where(F.col("n_records") > 1)


CUMULATIVE_CONSISTENCY_AUDIT_SQL = f"""
WITH {CASE_PANEL_SQL},
summed AS (
    SELECT location, date, total_cases,
           sum(coalesce(new_cases, 0)) OVER (PARTITION BY location ORDER BY date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
    FROM case_panel
)
SELECT location, date, total_cases, running_sum, total_cases - running_sum AS diff
FROM summed WHERE total_cases IS NOT NULL AND total_cases <> running_sum
"""


def cumulative_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records whose total cases differ from the running sum of new cases (missing values
    counted as 0), with the difference."""
    panel = load_panel(spark, data_dir).select("location", "date", "total_cases", "new_cases")
    summed = with_running_sum(
        panel, "location", "date", F.coalesce(F.col("new_cases"), F.lit(0.0)), "running_sum"
    )
    return summed.where(
        F.col("total_cases").isNotNull() & (F.col("total_cases") != F.col("running_sum"))
    ).select(
        "location", "date", "total_cases", "running_sum", (F.col("total_cases") - F.col("running_sum")).alias("diff")
    )


UNMATCHED_COUNTRY_NAMES_SQL = """
WITH locations AS (SELECT DISTINCT location FROM case_reports),
names AS (
    SELECT DISTINCT 'response_measures' AS source, country AS name FROM response_measures
    UNION
    SELECT DISTINCT 'mobility_reports', country_region FROM mobility_reports
)
SELECT n.source, n.name,
       (SELECT min(l.location) FROM locations l WHERE lower(trim(l.location)) = lower(trim(n.name))) AS close_match
FROM names n WHERE n.name NOT IN (SELECT location FROM locations)
"""


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response and mobility country names that equal no case-report location byte for byte, each
    with the location it equals after trimming white space and ignoring letter case, if any."""
    locations = read_case_reports(spark, data_dir).select("location").distinct()
    names = (
        read_response_measures(spark, data_dir)
        .select(F.lit("response_measures").alias("source"), F.col("country").alias("name"))
        .unionByName(
            read_mobility_reports(spark, data_dir).select(
                F.lit("mobility_reports").alias("source"), F.col("country_region").alias("name")
            )
        )
        .distinct()
    )
    unmatched = exclude(names, locations, {"name": "location"})
    folded = locations.groupBy(F.lower(trim_blanks("location")).alias("_fold")).agg(
        F.min("location").alias("close_match")
    )
    return (
        unmatched.withColumn("_fold", F.lower(trim_blanks("name")))
        .join(folded, "_fold", "left")
        .select("source", "name", "close_match")
    )


def approx_reporting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of publication lag (days from the reported day to
    the UTC day of publication) per continent, over every record; blank continents group as NULL.
    Rank error is at most 1/1000 of the count."""
    raw = read_case_reports(spark, data_dir)
    lags = raw.select(
        F.when(F.col("continent") != "", F.col("continent")).alias("continent"),
        F.datediff(utc_day("reported_at"), F.col("date")).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    stats = lags.groupBy("continent").agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q"))
    return stats.select(
        "continent",
        "n_records",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


REPORTING_GAP_RUNS_SQL = """
WITH days AS (SELECT DISTINCT location, date FROM case_reports),
ordered AS (
    SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS prev_date FROM days
)
SELECT location, prev_date + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev_date - 1 AS INTEGER) AS gap_days
FROM ordered WHERE date - prev_date > 1
"""


def reporting_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of consecutive days without any record between two reported days of a
    location: first and last missing day and the number of days, to flag locations that stop
    reporting. A location's days are distinct after the first aggregate, so the window per
    location holds at most one row per calendar day."""
    days = read_case_reports(spark, data_dir).select("location", "date").distinct()
    ordered = days.withColumn("prev_date", F.lag("date").over(Window.partitionBy("location").orderBy("date")))
    gaps = ordered.where(F.datediff("date", "prev_date") > 1)
    return gaps.select(
        "location",
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev_date") - 1).alias("gap_days"),
    )


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = (
    "audit_date_span",
    "audit_date_gaps",
    "audit_zero_tests",
    "negative_cases_audit",
    "late_report_audit",
    "duplicate_report_audit",
    "cumulative_consistency_audit",
    "unmatched_country_names",
    "approx_reporting_lag_quantiles",
    "reporting_gap_runs",
)
