"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. All start in one bucket; a bucket above the byte
limit is split on the next bit, and only that one, until every bucket fits. The buckets are the
shards. The split points follow from byte sums over hash prefixes, so no document moves twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import column, free_name, read_corpus_table
from epipanel.sources.writers import cut_lineage

#: Bits of a document's place.
PLACE_BITS = 60


def fitting_depths(sizes: DataFrame, bits: int, first: int, limit: int) -> DataFrame:
    """For each ``place`` of ``bits`` bits in ``sizes``, with its ``bytes``: the smallest ``depth`` from
    ``first`` on at which all places with the same leading bits fit the limit together, and ``filled``,
    the bytes of that shard. NULL where not even the place alone fits."""
    prefix = F.expr(f"shiftright(place, {bits} - depth)")
    levels = sizes.select("place", "bytes", F.explode(F.sequence(F.lit(first), F.lit(bits))).alias("depth"))
    buckets = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("filled"))
    fitting = buckets.where(F.col("filled") <= limit)
    at = F.struct("depth", "filled")
    best = (
        levels.select("place", "depth", prefix.alias("prefix"))
        .join(fitting, ["depth", "prefix"])
        .groupBy("place")
        .agg(F.min(at).alias("at"))
    )
    return sizes.select("place").join(best, "place", "left").select("place", "at.depth", "at.filled")


def assign_shards(docs: DataFrame, size: Column, limit: int) -> DataFrame:
    """Adds to each document its ``shard``, written as the leading hash bits that name it, and the
    shard's ``shard_bytes``.

    No shard exceeds ``limit`` bytes unless it holds a single document, or copies equal in id and text,
    which no bit can part. An empty table has no shards; a table that fits is one, named "". ``size`` is
    a document's bytes, NULL counts as 0. Columns of ``docs`` named like an added one are replaced.
    """
    held = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "shard_bytes")])
    place, leaf, depth, filled = (free_name(held, c) for c in ("_place", "_leaf", "_depth", "_filled"))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - PLACE_BITS)
    placed = held.withColumn(place, hashed)
    sizes = cut_lineage(
        placed.groupBy(F.col(place).alias("place")).agg(F.sum(F.coalesce(size, F.lit(0)).cast("long")).alias("bytes"))
    )
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    # Deep enough that only very large documents keep a leaf above the limit.
    bits = min(PLACE_BITS - 1, max(0, math.ceil(math.log2(max(1, total / limit)))) + 4)
    top = F.shiftright("place", PLACE_BITS - bits)
    leaves = cut_lineage(
        fitting_depths(sizes.groupBy(top.alias("place")).agg(F.sum("bytes").alias("bytes")), bits, 0, limit)
    )
    full = leaves.where(F.col("depth").isNull()).select(F.col("place").alias("leaf"))
    rest = sizes.join(full, top == F.col("leaf"), "left_semi")
    deeper = fitting_depths(rest, PLACE_BITS, bits + 1, limit).join(rest, "place").select(
        F.col("place").alias(f"{place}2"),
        F.coalesce("depth", F.lit(PLACE_BITS)).alias(f"{depth}2"),
        F.coalesce("filled", "bytes").alias(f"{filled}2"),
    )
    found = leaves.select(F.col("place").alias(leaf), F.col("depth").alias(depth), F.col("filled").alias(filled))
    joined = (
        placed.join(found, F.shiftright(place, PLACE_BITS - bits) == F.col(leaf))
        .join(deeper, F.col(place) == F.col(f"{place}2"), "left")
        .withColumn(depth, F.coalesce(f"{depth}2", depth))
    )
    name = F.substring(F.lpad(F.bin(place), PLACE_BITS, "0"), F.lit(1), F.col(depth))
    return joined.select(*[column(c) for c in held.columns], name.alias("shard"), F.coalesce(f"{filled}2", filled).alias("shard_bytes"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MiB of text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, F.octet_length("text"), 64 << 20).drop("text")
