"""Writing work tables.

Tables are Parquet folders. Results that several later steps read are written once to the session's
shared checkpoint folder with ``cut_lineage``, so a lost executor costs no recomputation of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipanel.config import checkpoint_root


def table_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        reader.parquet(path)
        return True
    except AnalysisException:
        return False


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by these jobs, with columns in schema order (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Creates or replaces (``mode="overwrite"``) or extends (``mode="append"``) a table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    materialize(df, path, mode="append", partition_by=partition_by)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns a DataFrame reading it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder with all it holds. For folders that the same run made, and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
