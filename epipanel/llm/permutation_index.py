"""Approximate nearest neighbours by pivot permutations.

Close vectors see a set of fixed pivots in nearly the same order. The index keeps, for each vector, its
nearest pivots in that order, and posts the vector under each of them with the pivot's place. A query
walks the postings of its own nearest pivots, which adds up the footrule distance between its order and
that of every vector met. The vectors ranked best are then compared by their true distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.common import map_batches, read_corpus_table

FOUND = "query_id long, vec_id long, distance double"


def is_usable(vector: Column) -> Column:
    """Whether a vector can be compared: it is there, not zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` distinct vectors, from a sample of eight times as many drawn by a hash of the id.

    Each pivot is the sampled vector farthest from those before it. So a large group of near copies gets
    few of them, and the orders tell all other vectors apart. Only vectors of the commonest length take part.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(8 * count).collect()
    length = mode(len(row[0]) for row in rows)
    sample = np.array([row[0] for row in rows if len(row[0]) == length], dtype=np.float64)
    chosen = [0]
    apart = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen].astype(np.float32)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the ``length`` nearest pivots of each vector, nearest first."""
    distance = (pivots.astype(np.float64) ** 2).sum(axis=1) - 2 * vectors.astype(np.float64) @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :length]


class PivotPostings:
    """An inverted file from pivots to the vectors that have them among their nearest."""

    def __init__(self, orders: np.ndarray, n_pivots: int) -> None:
        self.n, self.length = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.rows, self.places = np.divmod(by_pivot, self.length)
        self.starts = np.searchsorted(flat[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance between ``order`` and that of each vector. A pivot that one of them
        lacks counts as if it came right after the last."""
        lists = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        rows = np.concatenate([self.rows[s] for s in lists])
        # A shared pivot saves what both sides would pay if the other lacked it.
        saved = np.concatenate([self.length - np.maximum(self.places[s], i) for i, s in enumerate(lists)])
        return self.length * (self.length + 1) - 2 * np.bincount(rows, saved, self.n)


class Segment:
    """Part of the vectors, in the order of their ids, with the inverted file that ranks them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, length: int, reranked: float) -> None:
        self.ids, self.vectors = ids, vectors
        self.postings = PivotPostings(nearest_pivots(vectors, pivots, length), len(pivots))
        self.reranked = reranked

    def nearest(self, query: int, vector: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of the ``k`` nearest vectors found for a query, but for its own id."""
        count = len(self.ids)
        size = min(count, max(k + 1, math.ceil(self.reranked * count)))
        # Equal footrules go to the smaller id.
        ranked = self.postings.footrule(order) * count + np.arange(count)
        near = np.argpartition(ranked, size - 1)[:size]
        near = near[self.ids[near] != query]
        distance = np.sqrt(((self.vectors[near].astype(np.float64) - vector.astype(np.float64)) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[near], distance))[:k]
        return self.ids[near][best], distance[best]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    pivots: int = 128,
    order_length: int = 48,
    reranked: float = 0.25,
    segment_rows: int = 65_536,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, as ``query_id``, ``rank`` from 1, ``vec_id`` and
    the Euclidean ``distance``; ties go to the smaller ``vec_id``. Both inputs have a ``vec_id`` and an
    ``embedding``; a query never finds its own id.

    Vectors are dealt by a hash of the id into segments, each with an inverted file of its own; so copies of
    one vector spread evenly. A task reads a segment once, and the queries pass by it a batch at a time. In a
    segment the share ``reranked`` of the vectors, and never fewer than ``k + 1``, is compared exactly. Vectors
    that are not usable, or not as long as the pivots, take no part. A NULL id takes no part either. Repeated
    rows are candidates of their own.
    """
    usable = vectors.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    points = choose_pivots(usable, pivots) if usable.take(1) else np.zeros((0, 0), dtype=np.float32)
    fits = F.size("embedding") == points.shape[1]
    n_segments = max(32, math.ceil(vectors.count() / segment_rows))
    length = min(order_length, len(points))

    def compare(segment: Segment, asked: pa.RecordBatch) -> pa.RecordBatch:
        query_ids, wanted = _matrix([asked])
        found = [segment.nearest(*query, k) for query in zip(query_ids, wanted, nearest_pivots(wanted, points, length))]
        sizes = [len(ids) for ids, _ in found]
        columns = [np.repeat(query_ids, sizes), *(np.concatenate(c) for c in zip(*found))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "distance"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        segment, current = None, -1
        for number, is_query, part in runs(batches):
            if number != current:
                rows, segment, current = [], None, number
            if not is_query:
                rows.append(part)
                continue
            if rows:
                segment = Segment(*_first_copies(*_matrix(rows), k + 1), points, length, reranked)
                rows = []
            if segment:
                yield compare(segment, part)

    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    index = usable.where(fits).select(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_segments)).alias("segment"), F.lit(False).alias("is_query"), *columns
    )
    asked = queries.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull() & fits).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_segments - 1).cast("long"))).alias("segment"),
        F.lit(True).alias("is_query"),
        *columns,
    )
    dealt = index.unionByName(asked).repartition("segment").sortWithinPartitions("segment", "is_query")
    found = map_batches(dealt, search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Sorted rows in parts of one segment and kind each, with the segment and whether they are queries."""
    for batch in batches:
        place = 2 * batch.column("segment").to_numpy() + batch.column("is_query").to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield int(place[start] // 2), bool(place[start] % 2), batch.slice(start, end - start)


def _matrix(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The ids, ascending, and the vectors as a matrix."""
    rows = pa.Table.from_batches(batches)
    ids = rows.column("vec_id").to_numpy()
    flat = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def _first_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves out rows that can't be among the nearest of any query, since ``count`` rows with the same
    vector and smaller ids come first. So a very common vector doesn't crowd out the others."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(group.ravel(), kind="stable")
    sizes = np.bincount(group.ravel())
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = np.sort(order[place < count])
    return ids[kept], vectors[kept]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    return found.withColumnRenamed("distance", "score")
