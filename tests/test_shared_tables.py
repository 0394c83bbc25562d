"""Where tables go on a cluster whose session names no warehouse."""

from __future__ import annotations

import pytest

from epipanel import config
from epipanel.llm import token_files
from epipanel.plans import histories
from epipanel.schemas import CASE_REPORTS


@pytest.fixture
def on_cluster(spark, monkeypatch):
    """Makes the session look like one of a cluster, with the warehouse that Spark makes up."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    monkeypatch.setattr(config, "is_default_warehouse", lambda *folders: True)
    return f"{spark.conf.get('spark.checkpoint.dir')}/tables"


def test_token_files_are_shared(spark, on_cluster, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    folders = []
    write = token_files.write_token_files
    monkeypatch.setattr(token_files, "write_token_files", lambda docs, folder, *rest: folders.append(folder) or write(docs, folder, *rest))
    assert [row.doc_id for row in token_files.document_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()] == [1, 2]
    assert folders[0].startswith(f"{on_cluster}/token_files/")


def load_files(spark, folder):
    spark.createDataFrame([], CASE_REPORTS).write.csv(f"{folder}/delivery")
    return histories.load_case_report_files(spark, f"{folder}/delivery")


def test_a_named_warehouse_is_kept(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    monkeypatch.setattr(spark.conf, "get", {"spark.epipanel.warehouse": "/shared/spark-warehouse"}.get)
    assert config.warehouse_root(spark) == "/shared/spark-warehouse"


def test_executors_on_the_same_machine_share_tables_too(spark, on_cluster, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[3,4,10240]")
    assert config.warehouse_root(spark) == on_cluster
    monkeypatch.setattr(spark.sparkContext, "master", "local[4]")
    assert config.warehouse_root(spark) == spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
