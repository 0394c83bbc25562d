"""Readers for the raw tables.

Each raw table lives in a data folder as ``<name>.parquet`` (a file or a folder of part files).
Readers pass the declared schema, so the scan reads only the columns and row groups a plan needs:
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipanel.schemas import RAW_TABLES


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the three raw tables, read with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(raw_path(data_dir, name))


def read_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "case_reports")


def read_response_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "response_measures")


def read_mobility_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "mobility_reports")


def read_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """A table by catalog name (``fmt="table"``) or by path in a file format, with a declared schema.

    CSV inputs keep every column as declared; pass string columns and type them with
    ``epipanel.functions.cleaning`` when the files hold text such as ``NA``.
    """
    if fmt == "table":
        return spark.table(source)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt != "parquet":
        raise ValueError("text formats need a declared schema")
    return reader.load(source)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A collection exported as JSON lines, read with a declared schema.

    Declare the fields as strings when documents mix numbers and text in one field, then type them
    with the cleaning functions. Fields absent from a document read as null.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def stream_raw(
    spark: SparkSession,
    folder: str,
    name: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A raw table read as a stream of Parquet files.

    With ``file_filter`` (a glob on file names) the stream watches ``folder`` for matching files.
    Without it, it watches the table's usual place, ``<folder>/<name>.parquet``, whether that is a
    file or a folder of part files, and whether or not anything is there yet.
    """
    # As a pattern, the place may be missing when the stream starts.
    source = f"{raw_path(folder, name)[:-1]}[t]" if file_filter is None else folder
    reader = spark.readStream.schema(RAW_TABLES[name]).option("pathGlobFilter", file_filter or "*.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
