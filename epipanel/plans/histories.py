"""Case reports as they were delivered and as they were known: loading text files without loss, and the
history of every published version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.config import table_location
from epipanel.functions.cleaning import blank_to_null, nan_to_null
from epipanel.operators.current import PANEL_KEY, with_month
from epipanel.operators.merge import write_by_partition
from epipanel.schemas import CASE_MEASURES, CASE_REPORTS
from epipanel.sources.readers import read_case_reports, read_table
from epipanel.sources.writers import materialize, read_written

# --- text files ---------------------------------------------------------------------------------

#: How case reports are written as text: comma-separated, quotes doubled inside quotes, missing values
#: empty, times with their offset. Space around a value belongs to it.
CASE_FILE_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LOADED_CASE_REPORTS_SQL = """
SELECT nullif(iso_code, '') AS iso_code, nullif(continent, '') AS continent, location, date,
{measures},
       reported_at
FROM case_reports
""".replace(
    "{measures}",
    ",\n".join(f"       CASE WHEN CAST({m} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {m} END AS {m}" for m in CASE_MEASURES),
)


def read_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of comma-separated case reports, and the ``line`` of those that don't fit the declared
    columns and types, as it stands.

    Values may hold line breaks, so a file is read by one task: deliver large reports as many files. A file
    whose header names other columns stops the job.
    """
    schema = T.StructType([*CASE_REPORTS.fields, T.StructField("line", T.StringType())])
    return read_table(
        spark,
        folder,
        schema,
        fmt="csv",
        multiLine="true",
        enforceSchema="false",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="line",
        **CASE_FILE_FORMAT,
    )


def load_case_report_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Loads the case reports that ``folder`` holds as comma-separated files into a table, and returns it.

    Every record is kept with its values unchanged, but for NaN and empty texts, which become NULL. Lines
    that don't fit are set aside (``read_refused_lines``). Both lie under ``path``, by default in the
    warehouse, and come from a single pass over the files.
    """
    path = path or table_location(spark, "case_files_loaded", source=folder)
    records = read_case_files(spark, folder).withColumn("refused", F.col("line").isNotNull())
    cleaned = records.select(
        *[
            (nan_to_null(c) if c in CASE_MEASURES else blank_to_null(c) if c in ("iso_code", "continent") else F.col(c)).alias(c)
            for c in CASE_REPORTS.fieldNames()
        ],
        "line",
        "refused",
    )
    materialize(cleaned, path, partition_by=["refused"])
    return _loaded(spark, path).where("not refused").select(*CASE_REPORTS.fieldNames())


def read_refused_lines(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The lines that ``load_case_report_files`` set aside, as they stand in the files."""
    return _loaded(spark, path or table_location(spark, "case_files_loaded", source=folder)).where("refused").select("line")


def _loaded(spark: SparkSession, path: str) -> DataFrame:
    fields = [*CASE_REPORTS.fields, T.StructField("line", T.StringType()), T.StructField("refused", T.BooleanType())]
    return read_written(spark, path, T.StructType(fields))


# --- versions -----------------------------------------------------------------------------------

REVISION_HISTORY = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_cases_change", T.DoubleType()),
    ]
)

REVISION_HISTORY_SQL = """
WITH versions AS (
    SELECT location, date, reported_at,
           any_value(CASE WHEN CAST(new_cases AS VARCHAR) NOT IN ('nan', '-nan') THEN new_cases END) AS new_cases,
           any_value(CASE WHEN CAST(total_cases AS VARCHAR) NOT IN ('nan', '-nan') THEN total_cases END) AS total_cases
    FROM case_reports GROUP BY 1, 2, 3
)
SELECT location, date, CAST(row_number() OVER w AS INTEGER) AS version, reported_at AS valid_from,
       lead(reported_at) OVER w AS valid_to, new_cases, total_cases, new_cases - lag(new_cases) OVER w AS new_cases_change
FROM versions WINDOW w AS (PARTITION BY location, date ORDER BY reported_at)
"""


def revision_history(records: DataFrame) -> DataFrame:
    """Every version of each (location, date), with the time from which and until which it was current.

    Copies of a record count once; they are dropped before records are brought together by day, so a record
    repeated very often costs no more than one per task.
    """
    versions = records.select(*PANEL_KEY, "reported_at", "new_cases", "total_cases").dropDuplicates([*PANEL_KEY, "reported_at"])
    w = Window.partitionBy(*PANEL_KEY).orderBy("reported_at")
    cases = nan_to_null("new_cases")
    return versions.select(
        *PANEL_KEY,
        F.row_number().over(w).alias("version"),
        F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(w).alias("valid_to"),
        cases.alias("new_cases"),
        nan_to_null("total_cases").alias("total_cases"),
        (cases - F.lag(cases).over(w)).alias("new_cases_change"),
    )


def build_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every published version of each location and day as a table, partitioned by month, and returns it."""
    path = table_location(spark, "revision_history", source=data_dir)
    write_by_partition(with_month(revision_history(read_case_reports(spark, data_dir))), path, "month", mode="overwrite")
    return read_written(spark, path, REVISION_HISTORY)


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The figures as anyone could know them at ``moment``: at most one version per location and day."""
    at = F.timestamp_micros(F.lit(round(moment.timestamp() * 1_000_000)))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = ("load_case_report_files", "build_revision_history")
