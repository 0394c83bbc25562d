"""Token counts of documents, without keeping any token.

Texts are encoded in batches of even size in bytes, whatever the lengths of the documents. SentencePiece
never joins characters across a single space, so texts are cut there: a long text fills several batches,
and a word that a batch holds many times is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from epipanel.llm.common import column, map_batches, read_corpus_table
from epipanel.llm.tokens import tokenizer_path

#: How SentencePiece writes a space. In a text it counts as one.
MARK = "▁"
#: A space that ends one word and starts the next. Runs of spaces may be tokens of their own.
BOUNDARY = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")
COUNTS = ["n_bytes", "n_tokens", "over_limit"]


@cache
def load_model(path: str) -> SentencePieceProcessor:
    """The SentencePiece model at ``path``; its tokens must not reach across a space between words."""
    model = SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has tokens that join words, so texts can't be cut between them")
    return model


def cut(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut at boundaries between words only."""
    start = 0
    while len(text) - start > size and (space := BOUNDARY.search(text, start + size)):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


def split_words(text: str) -> list[str]:
    """The stretches of ``text`` between its boundaries."""
    if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
        return BOUNDARY.split(text)
    return text.split(" ")


def token_lengths(model: SentencePieceProcessor, parts: list[str]) -> list[int]:
    """The number of tokens of each part."""
    split = [split_words(part) for part in parts]
    different = list(set().union(*split))
    length = dict(zip(different, map(len, model.encode(different, num_threads=1))))
    return [sum(map(length.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, batch_chars: int = 4_000_000) -> DataFrame:
    """``docs`` without ``text``, but with its UTF-8 length ``n_bytes``, its ``n_tokens`` without special
    tokens, and whether these are ``over_limit``.

    Every row gives one row, repeated rows too. Missing and empty texts have no tokens. Columns of ``docs``
    named like a new one are replaced. ``model_path`` is a SentencePiece model that executors can read.
    """
    others = [field for field in docs.schema.fields if field.name.lower() not in ("text", *COUNTS)]
    schema = T.StructType([*others, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            tokens = np.zeros(len(texts), np.int64)
            rows: list[int] = []
            parts: list[str] = []
            waiting = 0
            for row, text in enumerate(texts):
                for part in cut(text.as_py() or "", batch_chars):
                    rows.append(row)
                    parts.append(part)
                    waiting += len(part)
                    if waiting >= batch_chars:
                        np.add.at(tokens, rows, token_lengths(model, parts))
                        rows, parts, waiting = [], [], 0
            if parts:
                np.add.at(tokens, rows, token_lengths(model, parts))
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, pa.array(tokens)], names=schema.names)

    counted = map_batches(docs.select(*[column(f.name) for f in others], "text"), count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
