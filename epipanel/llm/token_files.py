"""Token-id files with compressed document boundaries.

A shard is two files. ``<shard>.ids`` holds the ids of its documents one after the other, in two bytes
each where the vocabulary allows it and else in four, ready to be mapped into memory.
``<shard>.bounds`` tells where documents begin: an Elias-Fano code of the boundaries and one of the
document ids, each a little over two bits more than what separates neighbours, with marks from which
any single entry is found without reading the others.
"""

from __future__ import annotations

import io
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.config import table_location
from epipanel.llm.common import map_batches, read_corpus_table
from epipanel.llm.tokens import text_encoder, tokenizer_path
from epipanel.sources.writers import cut_lineage

MANIFEST = "shard long, path string, n_docs long, n_ids long"


class EliasFano:
    """A rising sequence of integers in near-minimal space.

    Each value is split: the low bits are stored as they are, the high bits as a row of bits in which
    entry ``i`` is the one at place ``high(i) + i``. Every ``MARK`` entries that place is noted, so
    ``select`` reads a few bytes from the nearest mark on.
    """

    MARK = 256

    def __init__(self, base: int, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray) -> None:
        self.base, self.n, self.low_bits, self.low, self.high, self.marks = base, n, low_bits, low, high, marks

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        base = int(values[0]) if n else 0
        shifted = (values - base).astype(np.uint64)
        span = int(shifted[-1]) if n else 0
        low_bits = max(0, (span // n).bit_length() - 1) if n else 0
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((shifted[:, None] >> places & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (shifted >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(base, n, low_bits, low, np.packbits(bits, bitorder="little"), ones[:: cls.MARK].astype("<u4"))

    def select(self, i: int) -> int:
        """Entry ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        return int(self.entries(i, i + 1)[0])

    def entries(self, start: int, end: int) -> np.ndarray:
        """The entries from ``start`` up to ``end``, read from the nearest mark on."""
        end = min(end, self.n)
        if start >= end:
            return np.zeros(0, np.int64)
        at, skip, wanted = int(self.marks[start // self.MARK]), start % self.MARK, end - start
        byte, size = at // 8, 64 + wanted // 2
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + size], bitorder="little")) + 8 * byte
            ones = ones[ones >= at]
            if len(ones) >= skip + wanted:
                break
            size *= 4
        high = (ones[skip : skip + wanted] - np.arange(start, end)).astype(np.int64) << self.low_bits
        return self.base + (high | np.array(self._low(start, end), dtype=np.int64))

    def find(self, value: int) -> range:
        """The places of the entries equal to ``value``."""
        places = range(self.n)
        return range(bisect_left(places, value, key=self.select), bisect_right(places, value, key=self.select))

    def _low(self, start: int, end: int) -> list[int]:
        if not self.low_bits:
            return [0] * (end - start)
        first = start * self.low_bits
        held = self.low[first // 8 : -(-end * self.low_bits // 8)]
        bits = np.unpackbits(held, bitorder="little")[first % 8 :][: (end - start) * self.low_bits]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(-1, self.low_bits) * weights).sum(axis=1, dtype=np.uint64).tolist()

    def write(self, out: Any) -> None:
        head = {"base": self.base, "n": self.n, "low_bits": self.low_bits}
        parts = {"low": self.low, "high": self.high, "marks": self.marks}
        line = json.dumps(head | {name: part.nbytes for name, part in parts.items()}).encode() + b"\n"
        out.write(line + b"".join(part.tobytes() for part in parts.values()))

    @classmethod
    def read(cls, source: Any) -> EliasFano:
        head = json.loads(source.readline())
        low, high, marks = (source.read(head[name]) for name in ("low", "high", "marks"))
        as_bytes = [np.frombuffer(part, np.uint8) for part in (low, high)]
        return cls(head["base"], head["n"], head["low_bits"], *as_bytes, np.frombuffer(marks, "<u4"))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Writes the ids of all documents to ``folder``, in ascending ``doc_id`` order, and returns a
    manifest with the ``path``, number of documents and number of ids of each ``shard``.

    A document is its text's ids and ``end_id``; a missing text is empty. ``folder`` must be new and
    open to all executors. Documents without an id come first, and repeated ids follow each other. A
    task writes its shard under a name of its own and renames it when complete, so a task that is
    repeated does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        store, root = open_store(folder)
        shard = TaskContext.get().partitionId()
        path, draft = f"{root}/{shard:06d}", f"{root}/_{shard:06d}-{uuid.uuid4().hex}"
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        out = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out = out or store.open_output_stream(f"{draft}.ids")
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                out.write(ids.astype("<u2").tobytes() if narrow else ids.tobytes())
                doc_ids.append(doc_id)
                lengths.append(len(ids))
        if out is None:
            return
        out.close()
        without_id = doc_ids.count(None)
        with store.open_output_stream(f"{draft}.bounds") as bounds:
            bounds.write(json.dumps({"id_bytes": 2 if narrow else 4, "without_id": without_id}).encode() + b"\n")
            EliasFano.encode(np.cumsum([0, *lengths])).write(bounds)
            EliasFano.encode(np.array(doc_ids[without_id:], dtype=np.int64)).write(bounds)
        for kind in ("ids", "bounds"):
            store.move(f"{draft}.{kind}", f"{path}.{kind}")
        row = {"shard": [shard], "path": [f"{folder}/{shard:06d}"], "n_docs": [len(lengths)], "n_ids": [sum(lengths)]}
        yield pa.RecordBatch.from_pydict(row)

    from tokenizers import Tokenizer

    narrow = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16
    store, root = open_store(folder)
    store.create_dir(root)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(map_batches(ordered, write, MANIFEST))


def read_token_files(
    manifest: DataFrame, summary: Callable[[np.ndarray], tuple] = lambda ids: (ids.astype("<u4").tobytes(),), columns: str = "ids binary"
) -> DataFrame:
    """The documents of written shards: ``doc_id``, ``start``, the number of ids in all documents
    before it, ``n_tokens``, and what ``summary`` makes of its ids, by default the ids themselves."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).select("path", "before")
    schema = f"doc_id long, start long, n_tokens long, {columns}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in schema.split(", "))])
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(row["path"])
            with store.open_input_stream(f"{path}.bounds") as source:
                held = io.BytesIO(source.read())
            head = json.loads(held.readline())
            bounds, doc_ids = EliasFano.read(held), EliasFano.read(held)
            without_id = head["without_id"]
            with store.open_input_file(f"{path}.ids") as source:
                for first in range(0, without_id + doc_ids.n, 1000):
                    edges = bounds.entries(first, first + 1001)
                    known = doc_ids.entries(max(0, first - without_id), max(0, first + 1000 - without_id)).tolist()
                    names = [None] * (len(edges) - 1 - len(known)) + known
                    source.seek(int(edges[0]) * head["id_bytes"])
                    ids = np.frombuffer(source.read(int(edges[-1] - edges[0]) * head["id_bytes"]), f"<u{head['id_bytes']}")
                    parts = np.split(ids, edges[1:-1] - edges[0])
                    rows = zip(names, (edges[:-1] + row["before"]).tolist(), map(len, parts), *zip(*map(summary, parts)))
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return map_batches(shards.repartition(max(1, manifest.count())), read, schema)


def read_documents(manifest: DataFrame, wanted: list[int]) -> DataFrame:
    """The ``ids`` of single documents, by ``doc_id``. Finds them by their boundaries alone, without reading
    or expanding the rest of a shard. A document that is not there gives no row, a repeated one several."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in (place.as_py() for batch in batches for place in batch.column("path")):
            store, path = open_store(place)
            with store.open_input_stream(f"{path}.bounds") as source:
                held = io.BytesIO(source.read())
            head = json.loads(held.readline())
            bounds, doc_ids = EliasFano.read(held), EliasFano.read(held)
            width = head["id_bytes"]
            with store.open_input_file(f"{path}.ids") as source:
                for doc_id in wanted:
                    for row in doc_ids.find(doc_id):
                        start, end = (bounds.select(head["without_id"] + row + i) for i in (0, 1))
                        source.seek(start * width)
                        ids = np.frombuffer(source.read((end - start) * width), f"<u{width}")
                        yield pa.RecordBatch.from_pydict({"doc_id": [doc_id], "ids": pa.array([ids.astype(np.int64)])})

    return map_batches(manifest.select("path"), read, "doc_id long, ids array<long>")


ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "double": pa.float64()}


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files and reads them back: where each document begins, its
    length and a checksum of its ids."""
    folder = f"{table_location(spark, 'token_files', source=data_dir)}/{uuid.uuid4().hex}"
    manifest = write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, tokenizer_path())
    return read_token_files(manifest, checksum, "ids_crc32 long")


def checksum(ids: np.ndarray) -> tuple[int]:
    import zlib

    return (zlib.crc32(ids.astype("<u4").tobytes()),)
