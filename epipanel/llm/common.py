"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.config import share_library
from epipanel.sources.readers import raw_path

#: The blank characters between words: the space, and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[ \t-\r]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of a data folder; its columns come from the files."""
    return spark.read.parquet(raw_path(data_dir, name))


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow``, for functions that use this library. Spark can't pass column names with dots or
    backticks to a function, so such columns come under other names."""
    share_library(df.sparkSession)
    names = [free_name(df, f"_{i}") if "." in c or "`" in c else c for i, c in enumerate(df.columns)]
    return df.toDF(*names).mapInArrow(function, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it, also
    inside the functions that ``body`` applies to array elements."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ``BLANKS``. NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: Column) -> Column:
    """How many ``words`` a text has, without making a list of them."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0))


def column(name: str) -> Column:
    """The column called exactly ``name``, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key() -> Column:
    """Tells documents apart by id and text, so that missing or repeated ids do no harm. Rows equal
    in both are copies of one document."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def bucket_bits(n_rows: int) -> int:
    """Bits for about as many buckets as a bucket holds rows: sums over the buckets and sums within
    a bucket then both stay small, whatever the number of rows."""
    return max(1, math.ceil(math.log2(max(n_rows, 2)) / 2))


def running_total(
    df: DataFrame, value: str, order: list[str], bucket: str, within: list[str], name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows up to and including this one, in ``order``,
    among the rows equal in ``within``. Rows equal in ``order`` share the sum over all of them.

    ``bucket`` must never fall as ``order`` rises. Each bucket is summed on its own, then shifted by
    the total of the buckets before it, so that no task needs all rows of a group.
    """
    base = free_name(df, "_base")
    key = [F.col(c) for c in [*within, bucket]]
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(*key)
        .agg(F.sum(value).alias(base))
        .withColumn(base, F.coalesce(F.sum(base).over(before), F.lit(0)))
    )
    other = totals.select(*[F.col(c).alias(f"{base}{i}") for i, c in enumerate([*within, bucket])], base)
    inside = Window.partitionBy(*key).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = [F.col(c).eqNullSafe(F.col(f"{base}{i}")) for i, c in enumerate([*within, bucket])]
    return (
        df.withColumn(name, F.sum(value).over(inside))
        .join(other, matched)
        .withColumn(name, F.col(name) + F.col(base))
        .drop(base, *[f"{base}{i}" for i in range(len(matched))])
    )
