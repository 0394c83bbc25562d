"""Packing documents into training sequences of equal cost.

Attention makes a long document dearer than several short ones of the same total length, so sequences
that are merely full take unequal time. Here a document's cost has a part that grows with its length
and one that grows with the square. Documents go, the dearest first, to the sequence that has cost
least so far and still has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import map_batches, read_corpus_table
from epipanel.llm.tokens import text_encoder, tokenizer_path

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Ids that are packed together; bounds a task's memory.
BLOCK_IDS = 1 << 22
#: Words that a worker remembers: fewer than usual, as it also holds a block.
REMEMBERED_WORDS = 500_000


def balanced_places(
    lengths: np.ndarray, capacity: int, quadratic: float = 1 / 2048
) -> list[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths in as few sequences as can hold them.

    Returns pieces as (document, start in it, length, sequence, offset there). A document costs
    ``length + quadratic * length ** 2``. Each goes whole to the cheapest sequence with room; one that
    fits nowhere, or is longer than a sequence, is cut to fill the emptiest.
    """
    pieces = []
    sequence = 0
    rest = []
    for doc, length in enumerate(lengths.tolist()):
        full = length // capacity
        pieces += [(doc, i * capacity, capacity, sequence + i, 0) for i in range(full)]
        sequence += full
        if length % capacity:
            rest.append((length % capacity, doc, full * capacity))
    count = -(-sum(length for length, _, _ in rest) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            to = int(np.argmin(np.where(room >= length, cost, np.inf)))
            if room[to] < length:
                to = int(np.argmax(room))
            taken = min(length, int(room[to]))
            pieces.append((doc, start, taken, sequence + to, capacity - int(room[to])))
            room[to] -= taken
            cost[to] += taken + quadratic * taken**2
            start += taken
            length -= taken
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` ids, and returns their pieces.

    A document is its text's ids and ``end_id``; a missing text is empty. A piece has its document's
    ``doc_id`` and length ``doc_tokens``, the ``start`` within it, its ``length`` and ``ids`` (unsigned
    little-endian 32-bit integers), and its ``sequence_id`` and ``offset`` there. Sequences have no
    gaps, and only their ends may need padding. Rows with the same or no ``doc_id`` are documents of
    their own.

    Each task packs what it reads, ``BLOCK_IDS`` ids at a time. A block leaves less than one sequence
    of padding, so blocks may be packed apart from each other and no text is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer, REMEMBERED_WORDS), np.array([end_id], dtype="<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        block: list[tuple[int | None, bytes]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal first, held
            places = balanced_places(np.array([len(ids) // 4 for _, ids in block]), capacity)
            rows = [
                (block[d][0], start, n, len(block[d][1]) // 4, first + s, at, block[d][1][4 * start : 4 * (start + n)])
                for d, start, n, s, at in places
            ]
            first += max(s for _, _, _, s, _ in places) + 1
            block.clear()
            held = 0
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                block.append((doc_id, ids))
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield packed()
        if block:
            yield packed()

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids: where each piece lies, and a checksum of it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
