"""Inputs shared by the analyses: the case panel, European names, typed intervals and mobility rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.config import table_location
from epipanel.functions.cleaning import whole_number
from epipanel.functions.predicates import area_level
from epipanel.operators.current import case_panel
from epipanel.operators.intervals import typed_intervals
from epipanel.schemas import CASE_PANEL, CASE_REPORTS, MOBILITY_CATEGORIES, MOBILITY_SUFFIX
from epipanel.sources.readers import read_case_reports, read_mobility_reports, read_response_measures
from epipanel.sources.writers import read_written, table_exists

# The day that closes open-ended measures when an analysis needs a closed interval.
DEFAULT_OPEN_END = dt.date(2020, 8, 1)


# When "true", analyses read the case panel table that ``ingest_case_reports`` wrote for the same
# data folder instead of choosing current records from the raw reports again.
STORED_PANEL_CONF = "spark.epipanel.storedPanel"


def load_panel(
    spark: SparkSession, data_dir: str, of_days: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """The case panel: the current, cleaned record per (location, date).

    By default it is computed from the raw reports (one shuffle of all records). With
    ``spark.epipanel.storedPanel=true`` the stored panel is read instead, so a team that ingests
    once pays for that shuffle once; keeping the table current is then the ingestion's job.
    ``of_days`` may leave out whole days. It is applied before current records are chosen, which it
    can't change, since a day is part of their key.
    """
    if spark.conf.get(STORED_PANEL_CONF, "false").lower() == "true":
        path = table_location(spark, "case_panel", source=data_dir)
        if not table_exists(spark, path, CASE_PANEL):
            raise FileNotFoundError(f"{STORED_PANEL_CONF} is set, but {path} holds no panel: run ingest_case_reports")
        return of_days(read_written(spark, path, CASE_PANEL).select(*CASE_REPORTS.fieldNames()))
    return case_panel(of_days(read_case_reports(spark, data_dir)))


def continent_locations(spark: SparkSession, data_dir: str, continent: str) -> DataFrame:
    """Distinct locations with at least one case record in ``continent`` (exact text)."""
    cases = read_case_reports(spark, data_dir)
    return cases.where(F.col("continent") == continent).select("location").distinct()


def measure_intervals(
    spark: SparkSession,
    data_dir: str,
    open_end: str | dt.date | None = DEFAULT_OPEN_END,
) -> DataFrame:
    """Response measures with typed dates; ``NA`` ends become ``open_end`` (NULL when None)."""
    return typed_intervals(read_response_measures(spark, data_dir), open_end=open_end)


def typed_mobility(raw: DataFrame) -> DataFrame:
    """Mobility rows with the six measures as integers (NULL unless whole-number text), blank
    sub-regions as NULL and the area ``level`` (0 national, 1 state, 2 finer)."""
    return raw.select(
        "country_region",
        F.when(F.col("sub_region_1") != "", F.col("sub_region_1")).alias("sub_region_1"),
        F.when(F.col("sub_region_2") != "", F.col("sub_region_2")).alias("sub_region_2"),
        "place_id",
        "date",
        area_level().alias("level"),
        *[whole_number(c + MOBILITY_SUFFIX).alias(c) for c in MOBILITY_CATEGORIES],
    )


def load_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_mobility(read_mobility_reports(spark, data_dir))
