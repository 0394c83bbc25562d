"""Operators on documents, against plain Python versions on small made-up corpora with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from epipanel.llm import line_dedup, near_duplicates, quality_ranker, quality_rules, sharding, source_mixing
from pyspark.sql import functions as F

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, size string, _row int, n_chars long"

# Texts made up for the test: missing, blank, very long, repeated, and a near copy.
LONG = " ".join(f"w{i % 997}x{i % 13}" for i in range(20_000))
STORY = "\n".join(f"line {i} tells part {i * i} of a story that is told once more" for i in range(12))
TEXTS = [
    None,
    "",
    " \t\n\x0b\n",
    "one",
    "one two",
    LONG,
    STORY,
    STORY,
    "an opening of its own\n" + STORY + "\nand an end",
    STORY.replace("line 7 tells", "line 7 told"),
    "all the same\n" * 30,
    "BUY*** NOW!!! " * 60,
    "Çé ü x\x1cy ñ. " * 20,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "ab"[i % 2] if i % 5 else None, "clash", i, len(text or "")) for i, text in enumerate(TEXTS)]
    # A repeated row, a row without an id, and an id used twice.
    rows += [rows[6], (None, STORY, "a", None, None, None), (3, "other words", "b", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def measured(text):
    words = WORD.findall(text or "")
    phrases = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if phrases[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_ledger_measures_whole_texts(docs):
    ledger = quality_rules.with_ledger(docs.select("*", F.col("text").alias("copy")))
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.copy)


def test_policies_and_ablation_follow_from_the_bits(docs, no_docs):
    ledger = quality_rules.with_ledger(docs)
    rows = ledger.select("failed_rules", quality_rules.passes(2).alias("kept")).collect()
    mask = quality_rules.policy_mask(2)
    assert all(r.kept == (r.failed_rules & mask == 0) for r in rows)
    for r in quality_rules.rule_ablation(ledger, 2).collect():
        bit = 1 << [rule.name for rule in quality_rules.RULES].index(r.rule)
        assert r.rejected == sum(x.failed_rules & bit > 0 for x in rows)
        assert r.rejected_alone == sum(x.failed_rules & mask == bit for x in rows)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def deduplicated(rows):
    """Line dedup in plain Python, over rows of a key and a text."""
    seen, out = {}, {}
    for key, text in sorted({(k, t) for k, t in rows if t is not None}, key=lambda r: r[0]):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for start in range(max(len(filled) - 2, min(len(filled), 1))):
            window = tuple(lines[i] for i in filled[start : start + 3])
            if seen.setdefault(window, (key, start)) != (key, start):
                gone.update(filled[start : start + 3])
        left = "" if gone and len(gone) == len(filled) else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        out[key, text] = left
    return out


def test_repeated_passages_go_after_their_first_occurrence(spark, docs, no_docs):
    unique = docs.where(F.col("doc_id").isNotNull() & (F.col("text") != "other words"))
    want = deduplicated([(r.doc_id, r.text) for r in unique.collect()])
    got = line_dedup.remove_repeated_passages(unique.select("*", F.col("text").alias("before")), removed="gone").collect()
    assert len(got) == unique.count()
    for r in got:
        assert r.text == (None if r.before is None else want[r.doc_id, r.before])
        assert r.gone == len([x for x in (r.before or "").split("\n") if WORD.search(x)]) - len(
            [x for x in (r.text or "").split("\n") if WORD.search(x)]
        )
    assert line_dedup.remove_repeated_passages(docs).count() == docs.count()
    assert line_dedup.remove_repeated_passages(no_docs).count() == 0


def test_line_dedup_hashes_a_text_once(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "x")], "doc_id long, text string, `meta.lang` string")
    assert line_dedup.remove_repeated_passages(docs, removed="Meta.Lang").columns == ["doc_id", "text", "Meta.Lang"]
    plan = line_dedup.new_windows(docs)._jdf.queryExecution().optimizedPlan().toString()
    hashing = [line for line in plan.splitlines() if "xxhash64(text" in line]
    assert len(hashing) == 1 and "Generate" in hashing[0], plan
    # Made-up text of many lines, the last quarter a repeat.
    long = "\n".join(f"line {i % 60_000}" for i in range(80_000))
    row = line_dedup.remove_repeated_passages(spark.createDataFrame([(1, long)], "doc_id long, text string"), removed="gone").first()
    assert (row.gone, row.text) == (20_000, "\n".join(f"line {i}" for i in range(60_000)))


def fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprints(text):
    assert near_duplicates.text_fingerprint(text) == fingerprint(text)


def brute_groups(prints):
    groups = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in groups:
            for b in groups:
                if (a ^ b).bit_count() <= 2 and groups[a] != groups[b]:
                    groups[a] = groups[b] = min(groups[a], groups[b])
                    changed = True
    return groups


def test_fingerprint_groups_match_brute_force(spark):
    from epipanel.llm.components import smallest_reachable

    # A chain of single-bit steps, a dense ball that fills long posting lists, and lone values.
    chain = [(1 << i) - 1 for i in range(0, 20)]
    ball = [0xABCD_EF01_2345_0000 | v for v in range(0, 1 << 12, 7)]
    lone = [xxhash.xxh64_intdigest(str(i).encode()) for i in range(100)]
    values = list(dict.fromkeys(chain + ball + lone))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = near_duplicates.fingerprint_links(spark.createDataFrame(signed * 2, "fingerprint long"))
    root = {r.node % (1 << 64): r.root % (1 << 64) for r in smallest_reachable(links).collect()}
    want = brute_groups(values)
    parts = {}
    for v in values:
        parts.setdefault(want[v], set()).add(root.get(v, v))
    assert all(len(found) == 1 for found in parts.values())
    assert len({next(iter(found)) for found in parts.values()}) == len(parts)


def test_one_of_each_group_of_near_duplicates_stays(docs, no_docs):
    rows = docs.collect()
    groups = brute_groups({fingerprint(r.text) for r in rows})
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(groups[fingerprint(r.text)] for r in kept.collect()) == Counter(set(groups.values()))
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_mixture_meets_its_targets(spark, no_docs):
    rows = [(i, "w " * (i % 9), "abcd"[min(i % 10, 3)] if i % 7 else None, "clash", 0, 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = source_mixing.plan_mixture(docs, source_mixing.word_count(F.col("text")))
    sources = taken.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("size"), F.max("copies").alias("copies")
    ).collect()
    total = sum(r.source_size for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(1.5 * total)
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    levels = {r.target / weights[r.source] for r in sources if r.target < 2 * r.source_size}
    assert max(levels) == pytest.approx(min(levels))
    for r in sources:
        assert r.size == r.source_size and r.copies <= 2 and abs(r.taken - r.target) <= 20
    mixed = source_mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(
        r.doc_id for r in taken.collect() for _ in range(r.copies)
    )
    assert source_mixing.mix(no_docs).count() == 0


def test_mixing_takes_odd_documents(docs):
    assert source_mixing.plan_mixture(docs, source_mixing.word_count(F.col("text"))).count() == docs.count()


@pytest.mark.parametrize("limit", [3_000, 40_000, 10_000_000])
def test_shards_fit_their_limit(docs, no_docs, limit):
    shards = {}
    for r in sharding.assign_shards(docs, F.octet_length("text"), limit).collect():
        shards.setdefault(r.shard, []).append(r)
    for name, rows in shards.items():
        size = sum(len((r.text or "").encode()) for r in rows)
        assert size == rows[0].shard_bytes
        assert size <= limit or len({(r.doc_id, r.text) for r in rows}) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
    assert sum(map(len, shards.values())) == docs.count()
    assert sharding.assign_shards(no_docs, F.octet_length("text"), limit).count() == 0


def test_ranker_tells_good_from_poor_documents_it_has_not_seen(spark):
    good = [(i, " ".join(f"word{(i * k) % 991}" for k in range(1, 80)), True) for i in range(1, 200)]
    poor = [(i, "BUY*** THIS### " * (i % 30 + 5), False) for i in range(200, 300)]
    docs = spark.createDataFrame([*good, *poor, (None, None, None), (301, "", None)], "doc_id long, text string, good boolean")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "good")
    scored = quality_ranker.score_documents(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= quality_ranker.PASS_SCORE) == r.good for r in scored if r.good is not None)
    unlabelled = quality_ranker.score_documents(docs, labels.limit(0)).collect()
    assert len({r.score for r in unlabelled}) == 1


def test_ranker_learns_words_where_shape_tells_nothing(spark):
    # Made-up documents: words of the same form throughout, a third of them from one of two lists.
    chance = random.Random(5)

    def text(own):
        return " ".join(f"{chance.choice(own if chance.random() < 0.3 else 'klmnopqrst')}{chance.choice('aeiou')}rd" for _ in range(120))

    rows = [(i, text("abcde" if i % 3 else "fghij"), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scored = quality_ranker.score_documents(docs, docs.where("doc_id % 2 = 0").select("doc_id", "good")).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.score >= quality_ranker.PASS_SCORE) == r.good for r in scored]) > 0.95


def test_scores_equal_a_plain_computation(spark):
    chance = np.random.default_rng(4)
    weights = chance.normal(size=5 + quality_ranker.BUCKETS).tolist()
    docs = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    rows = docs.select(
        "text", quality_ranker.text_shape(F.col("text")).alias("shape"), quality_ranker.quality_score(F.col("text"), quality_ranker.Ranker(weights, 0.5)).alias("score")
    ).collect()
    for row in rows:
        found = [xxhash.xxh64_intdigest(word.encode(), seed=42) % quality_ranker.BUCKETS for word in WORD.findall((row.text or "").lower())]
        worth = np.dot(row.shape, weights[:5]) + quality_ranker.WORD_SCALE * sum(weights[5 + b] for b in found) / max(len(found), 1)
        assert row.score == pytest.approx(1 / (1 + np.exp(0.5 - np.log(0.3 / 0.7) - worth)))
