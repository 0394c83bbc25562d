"""Ranked search and token counts against plain versions that look at every document."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from epipanel.llm.ranked_search import benchmark_matches, rank_documents
from epipanel.llm.token_counts import count_tokens, cut, document_token_counts, load_model, token_lengths
from epipanel.llm.tokens import tokenizer_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made-up documents: no text, no terms, copies, letters that only Unicode lower-cases, blanks beyond ASCII.
DOCUMENTS = [
    (1, "The cat sat on the mat."),
    (2, "the CAT sat, the cat slept"),
    (3, None),
    (4, "... !!!"),
    (5, ""),
    (6, "the cat sat on the mat"),
    (7, "ÉTÉ été cat"),
    (8, "dog " * 300_000 + "mat"),
    (9, "cat"),
    (10, "7 cats\x00and 7 mats"),
    (None, "the mat"),
]
ITEMS = [(1, "Cat mat"), (2, "été"), (3, None), (4, "nothing here"), (5, "the the THE"), (1, "dog"), (6, "7")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_ranking(documents, items, k=10):
    counts = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in documents]
    n_documents = sum(1 for _, c in counts if c)
    all_terms = sum(c.total() for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    wanted: dict[int, set[str]] = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(TERM.findall(lower(text)))
    rows = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + (90 * c.total() * n_documents) // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms
                if c[t]
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("k,block_items", [(10, 1000), (2, 2)])
def test_ranking_equals_scoring_every_document(spark, k, block_items):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = [tuple(row) for row in rank_documents(documents, items, k, block_items).collect()]
    assert sorted(found) == plain_ranking(DOCUMENTS, ITEMS, k)


def test_many_copies_tie_by_id_and_crowd_nothing_out(spark):
    # Made-up corpus: one text 3,000 times, and for each of 40 items a document that fits it better.
    rows = [(i, "alpha beta gamma delta") for i in range(3000)]
    rows += [(5000 + i, f"beta w{i} w{i} alpha") for i in range(40)]
    asked = [(i, f"w{i} alpha beta") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = rank_documents(documents, spark.createDataFrame(asked, "item_id long, text string"))
    assert sorted(tuple(row) for row in found.collect()) == plain_ranking(rows, asked)


def test_search_of_nothing(spark):
    no_documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert rank_documents(no_documents, items).collect() == []
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.where("false")).collect() == []


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_benchmark_matches(spark, request, sample):
    folder = request.getfixturevalue(sample)
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("documents", "benchmark"))
    found = sorted(tuple(row) for row in benchmark_matches(spark, folder).collect())
    assert found == plain_ranking([d[:2] for d in documents], items)


def test_texts_are_cut_where_no_token_reaches_across():
    model = load_model(tokenizer_path("piece_bpe_32k.model"))
    # Made-up texts with runs of spaces, the mark that stands for a space, bytes without a token, no spaces.
    texts = ["", " ", "   ", " a b ", "a  b   c", "a▁b ▁ c", "x" * 500, "\n\n a\n b\t c ", "<s> </s> <unk>", "日本 語 \x00 é", "it's 10,000.5 !"]
    for text in texts:
        for size in (1, 3, 1000):
            parts = list(cut(text, size))
            assert sum(token_lengths(model, parts)) == len(model.encode(text)), (text, size)


def test_token_counts_of_odd_rows(spark):
    rows = [(1, "a", None, 5), (2, "b", "", 5), (3, None, "é a", 5), (3, None, "é a", 5), (None, "c", "word " * 5000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, `meta.lang` string, text string, N_Tokens int")
    got = count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), limit=3, batch_chars=700)
    assert got.columns == ["doc_id", "meta.lang", "n_bytes", "n_tokens", "over_limit"]
    whole = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    want = [(i, lang, len((t or "").encode()), len(whole.encode(t or "")), len(whole.encode(t or "")) > 3) for i, lang, t, _ in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert count_tokens(docs.where("false"), tokenizer_path("piece_bpe_32k.model")).collect() == []


def test_document_token_counts(spark, odd_dir):
    whole = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {row.doc_id: row.n_tokens for row in document_token_counts(spark, odd_dir).collect()}
    assert got == {doc_id: len(whole.encode(text or "")) for doc_id, text in texts}
