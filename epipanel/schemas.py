"""Declared schemas of the three raw tables and of the typed tables the jobs write.

Readers always pass these; nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five numeric measures of a case report, in table order.
CASE_MEASURES = ["total_cases", "new_cases", "total_deaths", "new_deaths", "total_tests"]

# The six mobility categories, in table order; the raw column is <category>_percent_change_from_baseline.
MOBILITY_CATEGORIES = [
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
]
MOBILITY_SUFFIX = "_percent_change_from_baseline"

CASE_REPORTS = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in CASE_MEASURES],
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# The case panel as stored: the case-report columns plus the month it is partitioned by.
CASE_PANEL = T.StructType(CASE_REPORTS.fields + [T.StructField("month", T.DateType())])

RESPONSE_MEASURES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("response_measure", T.StringType()),
        T.StructField("date_start", T.StringType()),
        T.StructField("date_end", T.StringType()),
    ]
)

MOBILITY_REPORTS = T.StructType(
    [
        T.StructField("country_region_code", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("sub_region_1", T.StringType()),
        T.StructField("sub_region_2", T.StringType()),
        T.StructField("iso_3166_2_code", T.StringType()),
        T.StructField("census_fips_code", T.LongType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(c + MOBILITY_SUFFIX, T.StringType()) for c in MOBILITY_CATEGORIES],
    ]
)

POPULATIONS = T.StructType([T.StructField("location", T.StringType()), T.StructField("population", T.LongType())])

# Typed mobility rows, as the ingestion jobs write them.
MOBILITY_TYPED = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("sub_region_1", T.StringType()),
        T.StructField("sub_region_2", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("level", T.IntegerType()),
        *[T.StructField(c, T.IntegerType()) for c in MOBILITY_CATEGORIES],
    ]
)

# Typed response-measure intervals.
MEASURE_INTERVALS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("response_measure", T.StringType()),
        T.StructField("date_start", T.DateType()),
        T.StructField("date_end", T.DateType()),
        T.StructField("open", T.BooleanType()),
    ]
)

RAW_TABLES = {
    "case_reports": CASE_REPORTS,
    "response_measures": RESPONSE_MEASURES,
    "mobility_reports": MOBILITY_REPORTS,
    "populations": POPULATIONS,
}
