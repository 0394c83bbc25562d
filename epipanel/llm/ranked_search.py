"""Ranked lexical search through documents ordered by the length of their impact vectors.

A document is a vector with one impact per term, an item (the text searched for) one with a weight per
term; their inner product is the score. Documents are ordered by the length of their vectors and read in
buckets of like length. By the Cauchy-Schwarz inequality, an item passes over every bucket whose longest
vector can't reach the item's k-th best score so far. Inside a bucket, the item's heaviest terms pick the
documents worth a look, and a bound on the terms left out drops most of those. The others are scored
exactly, in whole numbers.

The k-th best scores start from a few thousand vectors and rise as a task goes through its buckets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.common import map_batches, read_corpus_table
from epipanel.sources.writers import cut_lineage

#: Bytes of terms as they are (A-Z in lower case), all others as spaces. Terms are runs of ASCII letters
#: and digits and of everything beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Bounds are computed in floating point; this much more than covers their rounding.
SLACK = 1 + 1e-9

#: How many vectors give the first bounds.
FIRST_VECTORS = 4096

VECTORS = "doc_id long, n_terms long, terms array<int>, counts array<long>"
IMPACT_VECTORS = pa.schema(
    [("doc_id", pa.int64()), ("terms", pa.list_(pa.int32())), ("impacts", pa.list_(pa.int64())), ("length", pa.float64())]
)


def text_terms(text: bytes, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, from about ``size`` bytes at a time."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and TERM_BYTES[text[end]] != 0x20:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document the number of its terms, and how often it has those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                found: Counter[bytes] = Counter()
                for part in text_terms(text.as_py() or b""):
                    found.update(part)
                known = found.keys() & vocabulary.keys()
                lengths.append(found.total())
                terms.append([vocabulary[t] for t in known])
                counts.append([found[t] for t in known])
            arrays = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_terms", "terms", "counts"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), count, VECTORS)


def impacts(counts: Column, n_terms: Column, n_documents: int, all_terms: int) -> Column:
    """What each term adds to a score per unit of weight: more for frequent terms, less in long documents.
    Whole numbers of up to a million."""
    wide = F.lit(90).cast("decimal(2,0)") * n_terms.cast("decimal(18,0)") * F.lit(n_documents).cast("decimal(18,0)")
    damping = F.floor(wide / F.lit(max(all_terms, 1)).cast("decimal(18,0)")).cast("long") + 10
    return F.transform(
        F.transform(counts, lambda tf: F.struct(tf.alias("tf"), damping.alias("m"))),
        lambda x: F.call_function("div", x["tf"] * 1_000_000_000, x["tf"] * 1000 + x["m"] * 8),
    )


class Item:
    """One text searched for: its terms from the heaviest down, and the best documents found so far."""

    def __init__(self, number: int, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> None:
        order = np.argsort(-weights, kind="stable")
        self.number, self.k, self.least = number, k, least
        self.terms, self.weights = terms[order], weights[order]
        squares = self.weights.astype(np.float64) ** 2
        #: Length of the item's vector without its first i terms.
        self.rest = np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0)) * SLACK
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes scored documents in, keeps the ``k`` best and raises the ``least`` score worth a look."""
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.k:
            self.least = max(self.least, int(self.scores[-1]))


class Bucket:
    """Documents of like vector length, with postings from each term to the documents that have it."""

    def __init__(self, batch: pa.RecordBatch, n_vocabulary: int) -> None:
        self.ids, self.lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        lists = batch.column("terms")
        self.terms = lists.flatten().to_numpy()
        self.impacts = batch.column("impacts").flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        self.starts = np.append(0, np.cumsum(sizes))
        by_term = np.argsort(self.terms, kind="stable")
        self.postings = np.searchsorted(self.terms[by_term], np.arange(n_vocabulary + 1, dtype=self.terms.dtype))
        self.posted_rows = np.repeat(np.arange(len(sizes)), sizes)[by_term]
        self.posted_impacts = self.impacts[by_term]

    def search(self, item: Item, weight_of: np.ndarray) -> None:
        """Offers ``item`` every document here that may be among its best."""
        longest = self.lengths.max(initial=0.0)
        if item.rest[0] * longest < item.least:
            return
        # A document without any of the first ``focus`` terms can't reach the least score.
        focus = int(np.argmax(item.rest * longest < max(item.least, 1)))
        partial = np.zeros(len(self.ids), np.int64)
        seen = np.zeros(len(self.ids))
        for term, weight in zip(item.terms[:focus], item.weights[:focus]):
            posted = slice(self.postings[term], self.postings[term + 1])
            rows, impact = self.posted_rows[posted], self.posted_impacts[posted]
            partial[rows] += weight * impact
            seen[rows] += impact.astype(np.float64) ** 2
        found = np.flatnonzero(partial)
        left = np.sqrt(np.maximum(self.lengths[found] ** 2 * SLACK - seen[found], 0.0))
        found = found[partial[found] * SLACK + item.rest[focus] * left >= item.least]
        if len(found):
            complete = focus == len(item.terms)
            item.offer(self.ids[found], partial[found] if complete else self.exact_scores(found, item, weight_of))

    def exact_scores(self, rows: np.ndarray, item: Item, weight_of: np.ndarray) -> np.ndarray:
        """The scores of the documents at ``rows``. ``weight_of`` is a spare row of zeros, one per term."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        weight_of[item.terms] = item.weights
        scores = np.add.reduceat(weight_of[self.terms[places]] * self.impacts[places], ends - sizes)
        weight_of[item.terms] = 0
        return scores


def item_terms(items: DataFrame) -> dict[int, set[bytes]]:
    """The terms of each item; rows with the same ``item_id`` are one item."""
    found: dict[int, set[bytes]] = {}
    for item_id, text in items.select("item_id", "text").collect():
        found.setdefault(item_id, set()).update(*text_terms((text or "").encode()))
    return found


def search_block(documents: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """The best documents for one block of items, as ``rank_documents`` returns them."""
    spark = documents.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    vectors = cut_lineage(term_vectors(documents, vocabulary))
    n_documents, all_terms = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of the block's items.
    frequency = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(vocabulary))],
        np.int64,
    )
    impact = impacts(F.col("counts"), F.col("n_terms"), n_documents, all_terms)
    squares = F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = (
        vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
        .select("doc_id", "terms", impact.alias("impacts"))
        .withColumn("length", F.sqrt(squares))
    )
    item_ids = list(items)
    wanted = [np.array(sorted(vocabulary[t] for t in items[i]), np.int64) for i in item_ids]

    def best(batches: Iterator[pa.RecordBatch], least: list[int]) -> list[Item]:
        asked = [Item(n, terms, weight[terms], least[n], k) for n, terms in enumerate(wanted)]
        weight_of = np.zeros(len(weight), np.int64)
        for batch in batches:
            bucket = Bucket(batch, len(weight))
            for item in asked:
                bucket.search(item, weight_of)
        return asked

    # Any vectors give every item a first bound; Spark reads no more partitions than it needs for them.
    some = pa.RecordBatch.from_pylist([row.asDict() for row in lengths.take(FIRST_VECTORS)], IMPACT_VECTORS)
    least = [item.least for item in best(iter([some]), [1] * len(item_ids))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in best(batches, least):
            ids = pa.array([item_ids[item.number]] * len(item.ids), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(item.ids), pa.array(item.scores)], ["item_id", "doc_id", "score"])

    # Copies have vectors of one length; the id parts them.
    by_length = lengths.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
    found = map_batches(by_length, search, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.where("score > 0").withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_items: int = 1000) -> DataFrame:
    """The ``k`` best ``documents`` for each of ``items``: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term weighs more the fewer documents have it; equal scores go to the smaller ``doc_id``. Only scores
    above 0 count. Missing and empty texts have no terms. Repeated documents each take their own place;
    documents without an id count in the statistics but are never found. Rows of ``items`` with the same id are
    one item. Items are taken in blocks of about ``block_items``, which go to every task.
    """
    n_blocks = max(1, math.ceil(items.count() / block_items))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)))
    blocks = (item_terms(dealt.where(F.col("block") == n)) for n in range(n_blocks))
    found = [search_block(documents, block, k) for block in blocks if any(block.values())]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to spot test passages in training data."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return rank_documents(documents, read_corpus_table(spark, data_dir, "benchmark"))
