"""Document scores learnt from preference pairs.

The Bradley-Terry model gives each document a worth such that the difference of two tells how likely
one is preferred to the other. Here a worth is a weighted sum of text features, so the weights follow
from logistic loss on feature differences of pairs of a good and a poor document. Features are a few
shares that tell of a text's shape, and how often it uses each word, words being dealt to buckets. Scores
rank documents; a quantile of the scores of labelled documents then divides them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.config import share_library
from epipanel.llm.common import let, read_corpus_table, words
from epipanel.llm.quality_rules import text_measurements

#: The score at which a document counts as good.
PASS_SCORE = 0.3
#: Words are dealt to so many buckets by hash, each with a weight of its own.
BUCKETS = 256
#: The share of a bucket's words counts so many times, since it is small next to the other features.
WORD_SCALE = 3.0
#: Pairs are compared so many at a time, which bounds the memory for their differences.
PAIRS_AT_ONCE = 10_000


class Ranker(NamedTuple):
    """Weights of the features (those of ``text_shape``, then those of the word buckets), and the worth ``cut``
    that gets the score ``PASS_SCORE``."""

    weights: list[float]
    cut: float


def word_buckets(text: Column) -> Column:
    """The bucket of each word of a text, whatever its case."""
    return F.transform(words(F.lower(text)), lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def text_shape(text: Column) -> Column:
    """What tells of a text's shape, as an array of shares between 0 and 1. Empty texts have zeros."""

    def shares(m: Column) -> Column:
        def share(part: Column, whole: Column) -> Column:
            return F.least(F.coalesce(F.try_divide(part, whole), F.lit(0.0)), F.lit(1.0)).cast("double")

        length = F.coalesce(F.try_divide(m["word_chars"], m["n_words"]), F.lit(5.0))
        return F.array(
            share(10 * m["n_symbols"], m["n_words"]),
            share(3 * m["n_upper"], m["word_chars"]),
            share(m["n_repeat_words"], m["n_words"]),
            share(m["n_dup_lines"], m["n_lines"]),
            F.least(F.abs(length - 5) / 5, F.lit(1.0)).cast("double"),
        )

    return let(text_measurements(text), shares)


def fit_ranker(features: np.ndarray, good: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3, seed: int = 7) -> Ranker:
    """Fits a ranker to labelled documents: rows of ``features``, and whether each is ``good``.

    Draws ``pairs`` random pairs of a good and a poor document and minimises the mean logistic loss of
    their feature differences by Newton's method, with a small quadratic ``penalty``. The cut is the
    quantile of the worths at the share of poor documents. Without both kinds every document gets
    the same score: 0.5 if there are good ones only or no labels, else below ``PASS_SCORE``.
    """
    good = np.asarray(good, dtype=bool)
    if good.all() or not good.any():
        return Ranker([0.0] * features.shape[1], -0.8473 if good.all() else 1.0)
    rng = np.random.default_rng(seed)
    better, worse = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        gradient, curvature = penalty * weights, penalty * np.eye(len(weights))
        for at in range(0, pairs, PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            difference = features[better[part]] - features[worse[part]]
            wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
            gradient = gradient - difference.T @ wrong / pairs
            curvature += (difference * (wrong * (1 - wrong))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    cut = np.quantile(features @ weights, 1 - good.mean(), method="midpoint")
    return Ranker(weights.tolist(), float(cut))


@F.pandas_udf(T.BinaryType())
def bucket_shares(buckets: pd.Series) -> pd.Series:
    """The scaled share of each bucket among a text's words, packed as 4-byte numbers."""

    def packed(row: np.ndarray) -> bytes:
        return (WORD_SCALE * np.bincount(row, minlength=BUCKETS) / max(len(row), 1)).astype("<f4").tobytes()

    return buckets.map(packed)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and ``good`` flags of at most ``limit`` labelled documents, drawn by a hash of the id.
    ``limit`` bounds what reaches the driver and what is sent to each task."""
    share_library(docs.sparkSession)
    chosen = labels.where(F.col("good").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = (
        docs.join(F.broadcast(chosen), "doc_id")
        .select(text_shape(F.col("text")).alias("shape"), bucket_shares(word_buckets(F.col("text"))).alias("wording"), "good")
        .toPandas()
    )
    if rows.empty:
        return np.zeros((0, 5 + BUCKETS)), np.zeros(0, dtype=bool)
    wording = np.stack([np.frombuffer(packed, dtype="<f4") for packed in rows["wording"]])
    return np.hstack([np.stack(rows["shape"].to_numpy()), wording]), rows["good"].to_numpy(dtype=bool)


def quality_score(text: Column, ranker: Ranker) -> Column:
    """The score of a text between 0 and 1, ``PASS_SCORE`` at the ranker's cut."""
    n_shape = len(ranker.weights) - BUCKETS
    by_bucket = F.lit(ranker.weights[n_shape:])

    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda sum_, x: sum_ + x)

    shape = total(F.zip_with(text_shape(text), F.lit(ranker.weights[:n_shape]), lambda x, w: x * w))
    wording = let(
        word_buckets(text),
        lambda buckets: WORD_SCALE * total(F.transform(buckets, lambda b: F.get(by_bucket, b))) / F.greatest(F.size(buckets), F.lit(1)),
    )
    return 1 / (1 + F.exp(F.lit(ranker.cut - np.log(PASS_SCORE / (1 - PASS_SCORE))) - shape - wording))


def score_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """Adds a ``score`` to each document, learnt from at most ``max_labels`` rows of ``labels``, which
    has a ``doc_id`` and whether that document is ``good``. Missing texts score like empty ones."""
    held = docs.drop(*[c for c in docs.columns if c.lower() == "score"])
    ranker = fit_ranker(*labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "good"), max_labels))
    return held.withColumn("score", quality_score(F.col("text"), ranker))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PASS_SCORE).cast("int").alias("predicted")
    )
