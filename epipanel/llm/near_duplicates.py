"""Groups of documents with nearly equal SimHash fingerprints.

A fingerprint has 64 bits, eight bytes in eight positions. When two of them differ in at most two
bits, at least six of the eight positional bytes are equal. An inverted index finds the pairs that
reach this count: a fingerprint is posted under every choice of six positions, together with its bytes
there, so two fingerprints meet in a posting list exactly if they share six bytes or more. Those that
meet are then compared bit by bit. A list under a single byte would hold one in 256 of all
fingerprints; under six bytes it holds little but true neighbours, and never more than 65,536.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import free_name, map_batches, read_corpus_table, row_key
from epipanel.llm.components import smallest_reachable
from epipanel.sources.writers import cut_lineage

#: Posting lists up to this length are compared pair by pair.
SHORT_LIST = 64


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in more than half the hashes of its shingles.

    Shingles are runs of ``shingle`` words, every occurrence counted, with A-Z in lower case. A shorter
    text is one shingle; a text without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes.view(np.uint8).reshape(-1, 8), len(hashes) // 250 + 1):
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """For each document its ``row`` key, ``doc_id`` and ``fingerprint``, the 64 bits as a long."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            signed = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), signed], ["doc_id", "text_hash", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(texts, fingerprints, "doc_id long, text_hash long, fingerprint long")


def link_lists(lists: np.ndarray, members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within posting lists: ``members`` are fingerprints, sorted by the number of their list in
    ``lists``. Returns each linked member and the smallest fingerprint it reaches within its list, so a
    list gives no more links than it has members."""
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[starts, len(lists)])
    labels = members.copy()
    size_of = np.repeat(sizes, sizes)
    pairs = []
    for step in range(1, min(SHORT_LIST, int(sizes.max(initial=1)))):
        near = (lists[step:] == lists[:-step]) & (size_of[step:] <= SHORT_LIST)
        near[near] = np.bitwise_count(members[step:][near] ^ members[:-step][near]) <= distance
        at = np.flatnonzero(near)
        pairs.append((at, at + step))
    if pairs:
        left, right = (np.concatenate(side) for side in zip(*pairs))
        _settle(labels, left, right)
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        _link_long_list(members[start : start + size], labels[start : start + size], distance)
    linked = labels != members
    return members[linked], labels[linked]


def _settle(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Gives both ends of each link the smaller label until all agree."""
    while len(left):
        low = np.minimum(labels[left], labels[right])
        if (low == labels[left]).all() and (low == labels[right]).all():
            return
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)


def _link_long_list(members: np.ndarray, labels: np.ndarray, distance: int) -> None:
    """The same for one long list, in time that grows with its length: members differ in few bits of
    two bytes, so those within ``distance`` are equal once some ``distance`` of these bits are masked."""
    differing = np.bitwise_or.reduce(members ^ members[0])
    free = [np.uint64(1 << bit) for bit in range(64) if int(differing) >> bit & 1]
    links = []
    for bits in combinations(free, min(distance, len(free))):
        masked = members & ~np.bitwise_or.reduce(np.array(bits, dtype=np.uint64))
        order = np.argsort(masked, kind="stable")
        same = masked[order][1:] == masked[order][:-1]
        links.append((order[:-1][same], order[1:][same]))
    left, right = (np.concatenate(side) for side in zip(*links))
    _settle(labels, left, right)


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``distance`` bits.

    Posts each fingerprint under every choice of ``8 - distance`` positional bytes. The links are fewer
    than all close pairs, but join the same groups.
    """

    def mask(positions: tuple[int, ...]) -> int:
        value = sum(0xFF << 8 * p for p in positions)
        return value - (1 << 64) if value >> 63 else value

    postings = F.array(
        *[
            F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask(p))).alias("bytes"))
            for i, p in enumerate(combinations(range(8), 8 - distance))
        ]
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((0,), dtype=np.uint64)] * 3

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            choice, shared, members = columns
            new = np.r_[False, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])]
            found = link_lists(np.cumsum(new), members, distance)
            return pa.record_batch([pa.array(side.view(np.int64)) for side in found], ["a", "b"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in batch.columns]
            held = [np.concatenate(both) for both in zip(held, new)]
            # The last list may go on in the next batch.
            if len(held[0]):
                last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
                cut = int(np.argmax(last))
                if cut:
                    yield links([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if len(held[0]):
            yield links(held)

    lists = (
        fingerprints.select("fingerprint")
        .distinct()
        .select(F.inline(postings), "fingerprint")
        .repartition("choice", "bytes")
        .sortWithinPartitions("choice", "bytes", "fingerprint")
    )
    return map_batches(lists, link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """For each document its ``doc_id``, ``text_hash`` and ``fingerprint``, and its group: all documents
    reached over links of at most ``distance`` differing bits. ``root`` is the group's smallest fingerprint
    and ``component_id`` its smallest ``doc_id``.

    Missing and blank texts have the fingerprint 0 and are linked like any other. Equal fingerprints
    are handled once, however many documents share them. ``component_id`` is NULL only for a group
    in which no document has an id.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle))
    links = fingerprint_links(prints, distance)
    groups = smallest_reachable(links).withColumnRenamed("node", "fingerprint")
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    grouped = cut_lineage(
        lowest.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    ids = grouped.join(components, "root").select("fingerprint", "root", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one whose id is smallest, and of rows with that
    same id the one with the smallest text hash. A group without ids keeps one document too."""
    groups = near_duplicate_groups(docs, shingle, distance)
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("text_hash").alias("text_hash"))
    keep = groups.groupBy("root").agg(F.min(place).alias("first"))
    row, kept = free_name(docs, "_row"), free_name(docs, "_kept_row")
    chosen = keep.select(F.struct("first.doc_id", "first.text_hash").alias(kept))
    return (
        docs.withColumn(row, row_key())
        .join(chosen, F.col(row) == F.col(kept), "left_semi")
        .dropDuplicates([row])
        .drop(row)
    )


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles, and its group of near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
