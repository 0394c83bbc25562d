"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish time is the number of
words queued up to its end, divided by its source's target: sources advance in step, and each has
delivered its target at time 1. Taking documents in the order of their finish times until the budget
is spent gives every source its share, and a mixture that is even from beginning to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.common import bucket_bits, column, free_name, read_corpus_table, running_total, word_count
from epipanel.sources.writers import cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """The words each source should give, from ``sizes`` with a row for each ``source`` and its
    ``source_size``.

    Sources in code-point order, a missing name last, take the ``weights`` in turn and divide
    ``share`` times all words among themselves. None gives more than ``max_repeats`` times its size;
    what it can't give goes to the others by weight, until none is above.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (n % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit to weight. Once a source is not limited, what
    # is left by those before it is shared by weight, and no later source is limited either.
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / weights_left)
        .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
    )
    # The level at the first source that is not limited holds for all that follow.
    level = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return ranked.select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("limit"), level["level"] * F.col("weight")), F.col("limit")).alias("target"),
    )


def plan_mixture(
    docs: DataFrame,
    size: Column,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Adds to each document its ``size`` in words, its source's ``source_size`` and ``target``, the
    number of ``copies`` the mixture takes of it, and the ``finish`` time of its first copy.

    The queues are shuffled by a hash of the document, so a rerun takes the same documents. A source
    whose target exceeds its size is queued again from the start. Empty documents cost nothing and
    are taken as their place in the queue falls. Columns of ``docs`` named like an added one are
    replaced; ``source`` may be NULL, which is a source of its own.
    """
    added = {"size", "source_size", "target", "copies", "finish"}
    held = docs.drop(*[c for c in docs.columns if c.lower() in added])
    place, bucket, queued, other, at = (free_name(held, c) for c in ("_place", "_bucket", "_queued", "_source", "_at"))
    bits = bucket_bits(docs.count())
    placed = held.withColumn(place, F.xxhash64(F.lit(seed), "doc_id", F.col("text")))
    # The queues hold places and sizes alone. Texts join them once, when the plan is made.
    sizes = cut_lineage(
        placed.select("source", place, F.shiftright(place, 64 - bits).alias(bucket), size.cast("long").alias("size"))
    )
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats
    )
    timed = cut_lineage(
        running_total(sizes, "size", [place], bucket, ["source"], queued)
        .join(targets.withColumnRenamed("source", other), F.col("source").eqNullSafe(F.col(other)))
        .withColumn("finish", F.coalesce(F.try_divide(F.col(queued), F.col("target")), F.lit(0.0)))
        .select(other, F.col(place).alias(at), "size", "source_size", "target", "finish")
    )
    lap = F.coalesce(F.try_divide(F.col("source_size"), F.col("target")), F.lit(0.0))
    finishes = F.transform(F.array(*[F.lit(k) for k in range(max_repeats)]), lambda k: F.col("finish") + k * lap)
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = _last_finish(timed.select("size", F.explode(finishes).alias("at")), budget, 1 << bits)
    # Copies of a document have the same place, size and finish time.
    plan = timed.dropDuplicates([other, at]).withColumn("copies", F.size(F.filter(finishes, lambda x: x <= F.lit(last))))
    return placed.join(plan, F.col("source").eqNullSafe(F.col(other)) & (F.col(place) == F.col(at))).drop(place, other, at)


def _last_finish(items: DataFrame, budget: float, buckets: int) -> float:
    """The latest finish time ``at`` up to which all items together stay within the budget."""
    queue = items.groupBy("at").agg(F.sum("size").alias("size")).withColumn("slot", F.floor(F.col("at") * buckets))
    total = running_total(queue, "size", ["at"], "slot", [], "total")
    return total.where(F.col("total") <= F.lit(budget)).agg(F.max("at")).first()[0] or 0.0


def mix(docs: DataFrame, **parameters) -> DataFrame:
    """The mixture itself: the documents taken, one row for each copy, in the order of their finish
    times, with the columns of ``docs``. Takes the parameters of ``plan_mixture``."""
    whole = free_name(docs, "_document")
    held = docs.withColumn(whole, F.struct(*[column(c) for c in docs.columns]))
    plan = plan_mixture(held, word_count(F.col("text")), **parameters)
    lap = F.coalesce(F.try_divide(F.col("source_size"), F.col("target")), F.lit(0.0))
    at = free_name(docs, "_at")
    copies = plan.where(F.col("copies") > 0).select(
        whole, F.explode(F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: F.col("finish") + k * lap)).alias(at)
    )
    return copies.orderBy(at).select(f"{whole}.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes of each document: sources weigh 3, 1 and 2 in turn and share
    one and a half times all words, none repeated more than twice."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = plan_mixture(docs, word_count(F.col("text")))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source"
    )
