"""Response-measure analyses against their SQL statements, on the small sample and the odd sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epipanel.plans import mandates, mobility
from epipanel.schemas import RAW_TABLES
from tests.conftest import assert_same_rows, run_sql

PAIRS = [
    (mandates.countries_with_mask_measure, mandates.COUNTRIES_WITH_MASK_MEASURE_SQL),
    (mandates.countries_with_mask_measure_anywhere, mandates.COUNTRIES_WITH_MASK_MEASURE_ANYWHERE_SQL),
    (mandates.countries_with_mask_measure_case_sensitive, mandates.COUNTRIES_WITH_MASK_MEASURE_CASE_SENSITIVE_SQL),
    (mandates.countries_with_mask_measure_loose_grouping, mandates.COUNTRIES_WITH_MASK_MEASURE_LOOSE_GROUPING_SQL),
    (mandates.peak_mandate_days, mandates.PEAK_MANDATE_DAYS_SQL),
    (mandates.peak_mandate_days_by_intervals, mandates.PEAK_MANDATE_DAYS_BY_INTERVALS_SQL),
    (mandates.peak_mandate_period, mandates.PEAK_MANDATE_PERIOD_SQL),
    (mandates.cases_during_peak, mandates.CASES_DURING_PEAK_SQL),
    (mandates.cases_across_peak_span, mandates.CASES_ACROSS_PEAK_SPAN_SQL),
    (mandates.interval_coverage_by_measure, mandates.INTERVAL_COVERAGE_BY_MEASURE_SQL),
    (mandates.peak_periods_by_measure, mandates.PEAK_PERIODS_BY_MEASURE_SQL),
    (mandates.measure_catalogue, mandates.MEASURE_CATALOGUE_SQL),
    (mandates.mandate_day_lists, mandates.MANDATE_DAY_LISTS_SQL),
    (mandates.cases_under_measure, mandates.CASES_UNDER_MEASURE_SQL),
    (mandates.build_mandate_calendar, mandates.BUILD_MANDATE_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_staged_mandates_are_numbered_densely(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    staged = mandates.stage_mask_mandates(spark, data_dir)
    rows = staged.collect()
    assert sorted(r.number for r in rows) == list(range(1, len(rows) + 1))
    want = run_sql(
        data_dir,
        """
        SELECT DISTINCT country, TRY_CAST(date_start AS DATE),
               CASE WHEN date_end = 'NA' THEN DATE '2020-08-01' ELSE TRY_CAST(date_end AS DATE) END
        FROM response_measures
        WHERE response_measure = 'MasksMandatory'
          AND country IN (SELECT location FROM case_reports WHERE continent = 'Europe')
        """,
    )
    assert sorted((r.country, r.date_start, r.date_end) for r in rows) == sorted(want)
    # Rerunning replaces the table instead of failing or growing it.
    again = mandates.stage_mask_mandates(spark, data_dir)
    assert again.count() == len(rows)
    assert again.where(F.col("number").isNull()).count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (mandates.cases_per_measure_interval, mandates.CASES_PER_MEASURE_INTERVAL_SQL),
        (mandates.mandate_days, mandates.MANDATE_DAYS_SQL),
    ],
    ids=["cases_per_measure_interval", "mandate_days"],
)
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_interval_join_and_unwind_match_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_interval_join_plans_as_a_hash_join(spark, small_dir):
    plan = mandates.cases_per_measure_interval(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [mandates.cases_under_measure, mandates.measure_overlap_days, mobility.mobility_under_mask_mandate],
    ids=lambda job: job.__name__,
)
def test_days_of_intervals_never_pass_the_driver(spark, tmp_path, job):
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
