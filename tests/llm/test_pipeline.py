"""The corpus pipeline: each stage on a small made-up corpus, and a whole run."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `meta.lang` string, _row int, size string"


def story(seed: int, lines: int = 30) -> list[str]:
    chance = random.Random(seed)
    words = [f"{a}{b}" for a in ("mo", "ka", "ri", "tes", "lun") for b in ("ra", "li", "do", "men", "vas", "ke")]
    return [" ".join(chance.choices(words, k=12)).capitalize() + "." for _ in range(lines)]


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up documents: 12 stories, an exact copy of each, near copies with one line changed, a passage that
    # two stories share, junk, and rows without a text or id.
    texts = {i: story(i) for i in range(12)}
    texts |= {100 + i: texts[i] for i in range(12)}
    texts |= {200 + i: [*texts[i][:9], story(500 + i, 1)[0], *texts[i][10:]] for i in range(12)}
    texts[300] = [*story(300), *texts[0][:6], *story(301)]
    rows = [(i, "\n".join(lines), "en", "ab"[i % 2], 0, "x", i, "s") for i, lines in texts.items()]
    rows += [(400, None, "en", "a", 0, "x", 1, "s"), (401, "", None, None, 0, None, 1, None), (402, "BUY!!! *** " * 80, "en", "a", 0, "x", 1, "s")]
    rows += [(None, "\n".join(story(900)), "en", None, 0, "x", 1, "s")] * 2
    return spark.createDataFrame(rows, SCHEMA)


def ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.where("doc_id is not null").select("doc_id").collect())


def test_stages_keep_columns_and_good_documents(spark, corpus):
    docs = corpus
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, "")
        assert done.columns == corpus.columns, name
        docs = done.checkpoint()
        kept[name] = ids(docs)
    stories = [*range(12), 300]
    assert set(kept["quality rules"]) >= {*stories, 100, 200} and not {400, 401, 402} & set(kept["quality rules"])
    # Copies and near copies are gone; the story that quotes another one keeps its own lines.
    assert kept["line dedup"] == kept["near duplicates"] == stories
    assert set(kept["source mixing"]) <= set(stories) and len(kept["source mixing"]) >= len(stories)
    quoting = docs.where("doc_id = 300").first()
    assert quoting.text.split("\n") == [*story(300), *story(301)]


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    text = " ".join(story(1, 200))
    other = " ".join(story(2, 200))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text + " end."), (4, other)], "doc_id long, text string")
    assert ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [1, 4]


def test_a_run_leaves_only_its_result(spark, corpus):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    corpus.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.agg(F.countDistinct("doc_id")).first()[0] > 10
    result = pieces.inputFiles()[0].rsplit("/", 2)[0]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(result)
    left = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    assert [entry.getPath().getName() for entry in left] == ["5_packing"]


def test_an_empty_corpus_gives_no_pieces(spark, corpus):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    corpus.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
