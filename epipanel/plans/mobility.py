"""Mobility analyses: rankings of change from baseline, weekly means, missing-value audits,
approximate medians and distinct areas, and mobility set against cases and mask mandates.

The six measures arrive as text. A value counts when its text is a whole number; otherwise it is
missing, and each analysis says whether a missing value is left out or counts as 0. Aggregations
are computed wide (one aggregate per category in a single pass, partially aggregated before the
shuffle, so a country that holds a large share of the rows costs no more than its rows) and turned
long afterwards; the data is never multiplied by six before it is reduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.cleaning import int_or_default, whole_number
from epipanel.functions.dates import week_start
from epipanel.functions.predicates import at_national_level, at_state_level
from epipanel.operators.intervals import expand_intervals, merge_overlaps, typed_intervals
from epipanel.operators.ranking import top_k
from epipanel.operators.relational import join_within, restrict_to
from epipanel.operators.streaks import first_crossing
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import DEFAULT_OPEN_END, load_mobility, load_panel
from epipanel.schemas import MOBILITY_CATEGORIES, MOBILITY_SUFFIX
from epipanel.sources.readers import read_mobility_reports, read_response_measures

CATEGORIES = MOBILITY_CATEGORIES


def _raw_value(category: str, null_as_zero: bool) -> Column:
    column = category + MOBILITY_SUFFIX
    return int_or_default(column, 0) if null_as_zero else whole_number(column)


def long_by_category(df: DataFrame, ids: list[str], fields: dict[str, str]) -> DataFrame:
    """Turns wide per-category columns into one row per category.

    ``fields`` maps each output field to a column-name template holding ``{c}`` for the category, e.g.
    ``{"mean_change": "{c}_mean"}``.
    """
    entries = [
        F.struct(F.lit(c).alias("category"), *[F.col(t.format(c=c)).alias(f) for f, t in fields.items()])
        for c in CATEGORIES
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


# Mobility rows with the area level and the six measures parsed to integers (NULL unless whole-number
# text), then one row per category.
MOBILITY_ROWS_SQL = """
typed AS (
    SELECT country_region,
           CASE WHEN sub_region_1 = '' THEN NULL ELSE sub_region_1 END AS sub_region_1,
           CASE WHEN sub_region_2 = '' THEN NULL ELSE sub_region_2 END AS sub_region_2,
           place_id, date,
           CASE WHEN coalesce(sub_region_1, '') = '' AND coalesce(sub_region_2, '') = '' THEN 0
                WHEN coalesce(sub_region_2, '') = '' THEN 1 ELSE 2 END AS level,
{parsed}
    FROM mobility_reports
),
long AS (
    SELECT * FROM typed UNPIVOT INCLUDE NULLS (v FOR category IN ({names}))
)""".format(
    parsed=",\n".join(
        f"           CASE WHEN regexp_full_match({c}{MOBILITY_SUFFIX}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({c}{MOBILITY_SUFFIX} AS INTEGER) END AS {c}"
        for c in MOBILITY_CATEGORIES
    ),
    names=", ".join(MOBILITY_CATEGORIES),
)


# --- rankings ---------------------------------------------------------------------------------

TOP_MOBILITY_CHANGE_SQL = f"""
WITH {MOBILITY_ROWS_SQL},
means AS (
    SELECT category, country_region, avg(abs(coalesce(v, 0))) AS mean_abs_change
    FROM long WHERE level = 0 GROUP BY 1, 2
)
SELECT category, CAST(rank AS INTEGER) AS rank, country_region, mean_abs_change FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY mean_abs_change DESC, country_region) AS rank
    FROM means
) WHERE rank <= 3
"""


def top_mobility_change(
    spark: SparkSession, data_dir: str, k: int = 3, null_as_zero: bool = True
) -> DataFrame:
    """Per category, the ``k`` countries with the highest mean absolute change on national rows;
    ties by country name. Missing values count as 0, or are left out with ``null_as_zero=False``
    (a country with no usable value in a category is then not ranked there)."""
    national = read_mobility_reports(spark, data_dir).where(at_national_level())
    means = national.groupBy("country_region").agg(
        *[F.avg(F.abs(_raw_value(c, null_as_zero))).alias(c) for c in CATEGORIES]
    )
    long = long_by_category(means, ["country_region"], {"mean_abs_change": "{c}"}).where(
        F.col("mean_abs_change").isNotNull()
    )
    ranked = top_k(long, ["category"], [F.col("mean_abs_change").desc(), F.col("country_region").asc()], k)
    return ranked.select("category", F.col("rank").cast("int"), "country_region", "mean_abs_change")


TOP_MOBILITY_CHANGE_SKIPPING_MISSING_SQL = f"""
WITH {MOBILITY_ROWS_SQL},
means AS (
    SELECT category, country_region, avg(abs(v)) AS mean_abs_change
    FROM long WHERE level = 0 AND v IS NOT NULL GROUP BY 1, 2
)
SELECT category, CAST(rank AS INTEGER) AS rank, country_region, mean_abs_change FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY mean_abs_change DESC, country_region) AS rank
    FROM means
) WHERE rank <= 3
"""


def top_mobility_change_skipping_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-3 mobility change leaving missing values out of the mean."""
    return top_mobility_change(spark, data_dir, null_as_zero=False)


TOP_SUBREGIONS_BY_MOBILITY_SQL = f"""
WITH {MOBILITY_ROWS_SQL},
means AS (
    SELECT country_region, category, sub_region_1, avg(abs(coalesce(v, 0))) AS mean_abs_change
    FROM long WHERE level = 1 GROUP BY 1, 2, 3
)
SELECT country_region, category, CAST(rank AS INTEGER) AS rank, sub_region_1, mean_abs_change FROM (
    SELECT *, row_number() OVER (PARTITION BY country_region, category
                                 ORDER BY mean_abs_change DESC, sub_region_1) AS rank
    FROM means
) WHERE rank <= 3
"""


def top_subregions_by_mobility(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Within each country and category, the ``k`` states with the largest mean absolute change
    (missing values as 0); ties by state name."""
    states = read_mobility_reports(spark, data_dir).where(at_state_level())
    means = states.groupBy("country_region", "sub_region_1").agg(
        *[F.avg(F.abs(_raw_value(c, True))).alias(c) for c in CATEGORIES]
    )
    long = long_by_category(means, ["country_region", "sub_region_1"], {"mean_abs_change": "{c}"})
    ranked = top_k(
        long,
        ["country_region", "category"],
        [F.col("mean_abs_change").desc(), F.col("sub_region_1").asc()],
        k,
    )
    return ranked.select("country_region", "category", F.col("rank").cast("int"), "sub_region_1", "mean_abs_change")


# --- one country after a threshold ------------------------------------------------------------

MOBILITY_AFTER_THRESHOLD_SQL = f"""
WITH {CASE_PANEL_SQL}, {MOBILITY_ROWS_SQL}
SELECT date, country_region, retail_and_recreation, grocery_and_pharmacy, workplaces
FROM typed
WHERE level = 0 AND country_region = 'Norvélia'
  AND date IN (SELECT date FROM case_panel WHERE location = 'Norvélia' AND total_cases > 20000)
ORDER BY date
"""


def mobility_after_threshold(
    spark: SparkSession,
    data_dir: str,
    country: str = "Norvélia",
    threshold: float = 20000,
    categories: tuple[str, ...] = ("retail_and_recreation", "grocery_and_pharmacy", "workplaces"),
) -> DataFrame:
    """National mobility of ``country`` on the days its current total cases exceeded ``threshold``
    (a later dip below drops those days), ordered by date."""
    days = load_panel(spark, data_dir).where(
        (F.col("location") == country) & (F.col("total_cases") > threshold)
    ).select("date")
    national = load_mobility(spark, data_dir).where((F.col("level") == 0) & (F.col("country_region") == country))
    return restrict_to(national, days, ["date"]).select("date", "country_region", *categories).orderBy("date")


# --- weekly means and missing values ----------------------------------------------------------

WEEKLY_NATIONAL_MOBILITY_SQL = f"""
WITH {MOBILITY_ROWS_SQL}
SELECT country_region, CAST(date_trunc('week', date) AS DATE) AS week_start, category,
       avg(v) AS mean_change, count(v) AS n_values
FROM long WHERE level = 0 GROUP BY 1, 2, 3
"""


def weekly_national_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) mean change per country and category on national rows, missing values
    left out; ``n_values`` counts the values averaged."""
    # Each measure is parsed once, in the projection below the aggregate, and read by two aggregates.
    national = (
        read_mobility_reports(spark, data_dir)
        .where(at_national_level())
        .select("country_region", "date", *[_raw_value(c, False).alias(c) for c in CATEGORIES])
    )
    aggs = []
    for c in CATEGORIES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.count(c).alias(f"{c}_n")]
    weekly = national.groupBy("country_region", week_start("date").alias("week_start")).agg(*aggs)
    return long_by_category(
        weekly, ["country_region", "week_start"], {"mean_change": "{c}_mean", "n_values": "{c}_n"}
    )


MOBILITY_MISSING_AUDIT_SQL = f"""
WITH {MOBILITY_ROWS_SQL}
SELECT country_region, level, category, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       count(*) FILTER (WHERE v IS NULL) / count(*) AS missing_share
FROM long GROUP BY 1, 2, 3
"""


def mobility_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unusable values per country, area level and category."""
    typed = load_mobility(spark, data_dir)
    counts = typed.groupBy("country_region", "level").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}_missing") for c in CATEGORIES]
    )
    long = long_by_category(counts, ["country_region", "level", "n_rows"], {"n_missing": "{c}_missing"})
    return long.select(
        "country_region",
        "level",
        "category",
        "n_rows",
        "n_missing",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
    )


# --- approximate statistics -------------------------------------------------------------------

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 1000
# Relative standard error of the distinct-count sketch: 2^16 registers (48 KB per group). Besides
# keeping large counts tight, the register count makes hash collisions between a country's few
# areas rare, which is what decides the error of small counts.
DISTINCT_RSD = 0.005


def approx_median_mobility_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each category per country over all areas and days, with the number of usable values.

    Changes are whole percentages, so a country has few different ones. Counting these first leaves
    little to sort, and the median is exact: the lower of the two middle values of an even number."""
    typed = load_mobility(spark, data_dir)
    values = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("change")) for c in CATEGORIES])
    counts = (
        typed.select("country_region", F.inline(values))
        .where(F.col("change").isNotNull())
        .groupBy("country_region", "category", "change")
        .agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy("country_region", "category")
    ranked = counts.withColumn("up_to", F.sum("n").over(group.orderBy("change"))).withColumn(
        "n_values", F.sum("n").over(group)
    )
    middle = ranked.where(2 * F.col("up_to") >= F.col("n_values"))
    return middle.groupBy("country_region", "category").agg(
        F.min("change").alias("median_change"), F.first("n_values").alias("n_values")
    )


def approx_distinct_areas_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting areas per country (HyperLogLog++, 0.5% standard error) and the
    exact row count."""
    raw = read_mobility_reports(spark, data_dir)
    return raw.groupBy("country_region").agg(
        F.approx_count_distinct("place_id", DISTINCT_RSD).alias("n_areas"), F.count(F.lit(1)).alias("n_rows")
    )


# --- mobility against cases and mandates ------------------------------------------------------

CASES_MOBILITY_CORRELATION_SQL = f"""
WITH {CASE_PANEL_SQL}, {MOBILITY_ROWS_SQL},
pairs AS (
    SELECT p.location AS country, p.new_cases AS x, CAST(t.workplaces AS DOUBLE) AS y
    FROM case_panel p JOIN typed t ON t.country_region = p.location AND t.date = p.date
    WHERE t.level = 0 AND p.new_cases IS NOT NULL AND t.workplaces IS NOT NULL
),
sums AS (
    SELECT country, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy,
           sum(x * y) AS sxy
    FROM pairs GROUP BY country HAVING count(*) >= 3
)
SELECT country, n AS n_pairs,
       CASE WHEN (n * sxx - sx * sx) * (n * syy - sy * sy) > 0
            THEN (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS correlation
FROM sums
"""


def cases_mobility_correlation(spark: SparkSession, data_dir: str, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of daily new cases with national workplace mobility, per country with at
    least ``min_pairs`` days holding both; NULL when either side is constant.

    Computed from per-country sums (n, sums of x, y, x*x, y*y, x*y), which aggregate partially
    before the shuffle. Both measures are whole numbers, so the sums are exact and the result
    depends only on the final division and square root, not on the order rows were summed in.
    """
    panel = load_panel(spark, data_dir).where(F.col("new_cases").isNotNull()).select(
        F.col("location").alias("country"), "date", F.col("new_cases").alias("x")
    )
    national = load_mobility(spark, data_dir).where((F.col("level") == 0) & F.col("workplaces").isNotNull())
    pairs = panel.join(
        national.select(F.col("country_region").alias("country"), "date", F.col("workplaces").cast("double").alias("y")),
        ["country", "date"],
    )
    sums = pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    spread = (n * F.col("sxx") - sx * sx) * (n * F.col("syy") - sy * sy)
    r = F.when(spread > 0, (n * F.col("sxy") - sx * sy) / F.sqrt(spread))
    return sums.where(n >= min_pairs).select("country", n.alias("n_pairs"), r.alias("correlation"))


MOBILITY_SINCE_FIRST_CROSSING_SQL = f"""
WITH {CASE_PANEL_SQL}, {MOBILITY_ROWS_SQL},
dday AS (SELECT location, min(date) AS first_date FROM case_panel WHERE total_cases > 20000 GROUP BY 1)
SELECT t.country_region, t.date >= d.first_date AS after,
       avg(t.retail_and_recreation) AS retail_and_recreation_mean,
       avg(t.grocery_and_pharmacy) AS grocery_and_pharmacy_mean,
       avg(t.workplaces) AS workplaces_mean,
       count(DISTINCT t.date) AS n_days
FROM typed t JOIN dday d ON d.location = t.country_region
WHERE t.level = 0
GROUP BY 1, 2
"""


def mobility_since_first_crossing(spark: SparkSession, data_dir: str, threshold: float = 20000) -> DataFrame:
    """Mean national retail, grocery and workplace change per country before and from the day its
    total cases first exceeded ``threshold`` (over every national row), with the number of distinct
    days; countries that never crossed are absent."""
    dday = first_crossing(load_panel(spark, data_dir), "location", "date", "total_cases", threshold)
    national = load_mobility(spark, data_dir).where(F.col("level") == 0)
    joined = national.join(dday, national["country_region"] == dday["location"])
    return joined.groupBy("country_region", (F.col("date") >= F.col("first_date")).alias("after")).agg(
        F.avg("retail_and_recreation").alias("retail_and_recreation_mean"),
        F.avg("grocery_and_pharmacy").alias("grocery_and_pharmacy_mean"),
        F.avg("workplaces").alias("workplaces_mean"),
        F.count_distinct("date").alias("n_days"),
    )


MOBILITY_UNDER_MASK_MANDATE_SQL = f"""
WITH {MOBILITY_ROWS_SQL},
mandates AS (
    SELECT country, TRY_CAST(date_start AS DATE) AS s,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01' ELSE TRY_CAST(date_end AS DATE) END AS e
    FROM response_measures WHERE response_measure = 'MasksMandatory'
),
mandate_days AS (
    SELECT DISTINCT country, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
    FROM mandates WHERE s <= e
)
SELECT t.country_region, m.country IS NOT NULL AS mandated,
       avg(t.workplaces) AS workplaces_mean, avg(t.transit_stations) AS transit_stations_mean,
       count(*) AS n_rows
FROM typed t LEFT JOIN mandate_days m ON m.country = t.country_region AND m.date = t.date
WHERE t.level = 0
GROUP BY 1, 2
"""


def mobility_under_mask_mandate(
    spark: SparkSession,
    data_dir: str,
    measure: str = "MasksMandatory",
    open_end: str | dt.date = DEFAULT_OPEN_END,
) -> DataFrame:
    """Mean national workplace and transit change per country on days with and without ``measure``
    in force.

    Mandate intervals are merged per country and expanded to distinct (country, day) rows, at most
    one per country and calendar day, then joined to the national rows on (country, day).
    """
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure)
    islands = merge_overlaps(typed_intervals(raw, open_end=open_end), ["country"], "date_start", "date_end")
    mandate_days = expand_intervals(islands, "date_start", "date_end", "date").select(
        F.col("country").alias("country_region"), "date", F.lit(True).alias("_in_force")
    ).hint("merge")
    national = load_mobility(spark, data_dir).where(F.col("level") == 0)
    flagged = national.join(mandate_days, ["country_region", "date"], "left")
    return flagged.groupBy("country_region", F.coalesce("_in_force", F.lit(False)).alias("mandated")).agg(
        F.avg("workplaces").alias("workplaces_mean"),
        F.avg("transit_stations").alias("transit_stations_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# --- mobility around the end of a mandate -----------------------------------------------------

MOBILITY_AROUND_MANDATE_END_SQL = f"""
WITH {MOBILITY_ROWS_SQL},
ends AS (
    SELECT DISTINCT country, TRY_CAST(date_end AS DATE) AS mandate_end FROM response_measures
    WHERE response_measure = 'MasksMandatory' AND date_end <> 'NA'
      AND TRY_CAST(date_end AS DATE) >= TRY_CAST(date_start AS DATE)
)
SELECT e.country AS country_region, e.mandate_end,
       avg(t.workplaces) FILTER (WHERE t.date <= e.mandate_end) AS workplaces_before,
       avg(t.workplaces) FILTER (WHERE t.date > e.mandate_end) AS workplaces_after,
       count(t.workplaces) FILTER (WHERE t.date <= e.mandate_end) AS n_before,
       count(t.workplaces) FILTER (WHERE t.date > e.mandate_end) AS n_after
FROM ends e JOIN typed t
  ON t.country_region = e.country AND t.level = 0
 AND t.date BETWEEN e.mandate_end - 13 AND e.mandate_end + 14
GROUP BY 1, 2
"""


def mobility_around_mandate_end(
    spark: SparkSession, data_dir: str, measure: str = "MasksMandatory", days: int = 14
) -> DataFrame:
    """For each distinct closed end of a ``measure`` interval, the mean national workplace change
    over the ``days`` days up to the end and the ``days`` days after it, with the values counted.

    An interval join: national rows meet only their own country's ends, within the window.
    """
    raw = read_response_measures(spark, data_dir).where(F.col("response_measure") == measure)
    ends = (
        typed_intervals(raw, open_end=None)
        .where(F.col("date_end") >= F.col("date_start"))
        .select("country", F.col("date_end").alias("mandate_end"))
        .distinct()
        .withColumn("_from", F.date_sub("mandate_end", days - 1))
        .withColumn("_to", F.date_add("mandate_end", days))
    )
    national = load_mobility(spark, data_dir).where(F.col("level") == 0).select("country_region", "date", "workplaces")
    joined = join_within(national, ends, ("country_region", "country"), "date", "_from", "_to")
    before = F.col("date") <= F.col("mandate_end")
    return joined.groupBy(F.col("country").alias("country_region"), "mandate_end").agg(
        F.avg(F.when(before, F.col("workplaces"))).alias("workplaces_before"),
        F.avg(F.when(~before, F.col("workplaces"))).alias("workplaces_after"),
        F.count(F.when(before, F.col("workplaces"))).alias("n_before"),
        F.count(F.when(~before, F.col("workplaces"))).alias("n_after"),
    )


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = (
    "top_mobility_change",
    "top_mobility_change_skipping_missing",
    "top_subregions_by_mobility",
    "mobility_after_threshold",
    "weekly_national_mobility",
    "mobility_missing_audit",
    "approx_median_mobility_change",
    "approx_distinct_areas_per_country",
    "cases_mobility_correlation",
    "mobility_since_first_crossing",
    "mobility_under_mask_mandate",
    "mobility_around_mandate_end",
)
