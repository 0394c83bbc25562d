"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. ``run`` writes every stage's result as a table, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.config import table_location
from epipanel.llm.common import column, free_name, read_corpus_table
from epipanel.llm.line_dedup import remove_repeated_passages
from epipanel.llm.near_duplicates import drop_near_duplicates
from epipanel.llm.packing import pack_documents
from epipanel.llm.quality_rules import keep_good_documents
from epipanel.llm.source_mixing import mix
from epipanel.llm.tokens import tokenizer_path
from epipanel.sources.writers import remove_folder


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that pass the current quality policy."""
    return keep_good_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that an earlier document has, and documents of which at most a fifth is left: these are
    near copies, and the rest of them would stand without its context."""
    whole = free_name(docs, "_whole")
    cut = remove_repeated_passages(docs.withColumn(whole, F.length("text")))
    left = cut.where((F.col("text") != "") & (5 * F.length("text") > F.col(whole)))
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else column(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints over three-word shingles are linked by two
    differing bits or fewer."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes sources by their target weights, repeating documents where a source is short."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts and packs the mixture into training sequences of 2048 token ids."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor_documents),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces.

    Every run writes to a folder of its own. What a stage wrote goes as soon as the next one has read it, so
    only the pieces stay."""
    folder = f"{table_location(spark, 'corpus_pipeline', source=data_dir)}/{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, data_dir, "documents")
    done = None
    for number, (name, stage) in enumerate(STAGES, start=1):
        table = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(table)
        docs = spark.read.parquet(table)
        if done:
            remove_folder(spark, done)
        done = table
    return docs
