"""Mobility analyses against their SQL statements, and approximate statistics against exact ones."""

from __future__ import annotations

import bisect

import pytest

from epipanel.plans import audits, mobility
from tests.conftest import assert_same_rows, run_sql

PAIRS = [
    (mobility.top_mobility_change, mobility.TOP_MOBILITY_CHANGE_SQL),
    (mobility.top_mobility_change_skipping_missing, mobility.TOP_MOBILITY_CHANGE_SKIPPING_MISSING_SQL),
    (mobility.top_subregions_by_mobility, mobility.TOP_SUBREGIONS_BY_MOBILITY_SQL),
    (mobility.mobility_after_threshold, mobility.MOBILITY_AFTER_THRESHOLD_SQL),
    (mobility.weekly_national_mobility, mobility.WEEKLY_NATIONAL_MOBILITY_SQL),
    (mobility.mobility_missing_audit, mobility.MOBILITY_MISSING_AUDIT_SQL),
    (mobility.cases_mobility_correlation, mobility.CASES_MOBILITY_CORRELATION_SQL),
    (mobility.mobility_since_first_crossing, mobility.MOBILITY_SINCE_FIRST_CROSSING_SQL),
    (mobility.mobility_under_mask_mandate, mobility.MOBILITY_UNDER_MASK_MANDATE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _rank_ok(sorted_values: list, value, target_rank: float, slack: float) -> bool:
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    # Any rank the value occupies may be the one within the allowed distance.
    return lo - slack <= target_rank <= hi + slack


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_approx_median_within_one_percent(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    got = mobility.approx_median_mobility_change(spark, data_dir).collect()
    exact = run_sql(
        data_dir,
        f"""
        WITH {mobility.MOBILITY_ROWS_SQL}
        SELECT country_region, category, list(v ORDER BY v) FROM long WHERE v IS NOT NULL GROUP BY 1, 2
        """,
    )
    values = {(c, k): vs for c, k, vs in exact}
    assert {(r.country_region, r.category) for r in got} == set(values)
    for r in got:
        vs = values[(r.country_region, r.category)]
        assert r.n_values == len(vs)
        assert _rank_ok(vs, r.median_change, len(vs) / 2, 0.01 * len(vs) + 1)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_approx_distinct_areas_within_five_percent(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    got = {r.country_region: r for r in mobility.approx_distinct_areas_per_country(spark, data_dir).collect()}
    exact = run_sql(
        data_dir,
        "SELECT country_region, count(DISTINCT place_id), count(*) FROM mobility_reports GROUP BY 1",
    )
    assert set(got) == {c for c, _, _ in exact}
    for c, areas, rows in exact:
        assert got[c].n_rows == rows
        assert abs(got[c].n_areas - areas) <= 0.05 * areas


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_approx_lag_quantiles_within_one_percent(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    got = audits.approx_reporting_lag_quantiles(spark, data_dir).collect()
    exact = run_sql(
        data_dir,
        """
        SELECT CASE WHEN continent = '' THEN NULL ELSE continent END AS c,
               list(CAST(reported_at AS DATE) - date ORDER BY CAST(reported_at AS DATE) - date)
        FROM case_reports GROUP BY 1
        """,
    )
    lags = {c: vs for c, vs in exact}
    assert {r.continent for r in got} == set(lags)
    for r in got:
        vs = lags[r.continent]
        assert r.n_records == len(vs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vs, v, q * len(vs), 0.01 * len(vs) + 1)
