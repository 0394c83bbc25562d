"""A hot group: one (location, date) pair whose exact copies make up a third of all records."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from epipanel.plans import audits, cases
from epipanel.sources.readers import read_case_reports


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir):
    raw = read_case_reports(spark, small_dir)
    n = raw.count()
    one = raw.where(F.col("location") == raw.select(F.min("location")).first()[0]).limit(1)
    copies = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).select(*raw.columns)
    folder = tempfile.mkdtemp(prefix="hot-", dir="/tmp")
    raw.unionByName(copies).repartition(8).write.parquet(f"{folder}/case_reports.parquet")
    for table in ("response_measures", "mobility_reports"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_copies_collapse_before_the_shuffle(spark, hot_dir):
    plan = audits.duplicate_report_audit(spark, hot_dir)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.index("Exchange")
    assert "partial_count" in plan[first_exchange:]  # a partial aggregate sits below the first exchange
    panel_plan = cases.monthly_cases_global(spark, hot_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in panel_plan and "Partial" in panel_plan
