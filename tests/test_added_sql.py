"""Growth, severity and mandate-timing analyses against their SQL statements."""

from __future__ import annotations

import pytest

from epipanel.plans import audits, cases, mandates, mobility
from tests.conftest import assert_same_rows

PAIRS = [
    (cases.weekly_case_growth, cases.WEEKLY_CASE_GROWTH_SQL),
    (cases.case_fatality_by_continent, cases.CASE_FATALITY_BY_CONTINENT_SQL),
    (mandates.mandate_to_crossing_lead_time, mandates.MANDATE_TO_CROSSING_LEAD_TIME_SQL),
    (mobility.mobility_around_mandate_end, mobility.MOBILITY_AROUND_MANDATE_END_SQL),
    (audits.reporting_gap_runs, audits.REPORTING_GAP_RUNS_SQL),
    (mandates.mandate_coverage_share, mandates.MANDATE_COVERAGE_SHARE_SQL),
    (mandates.measure_overlap_days, mandates.MEASURE_OVERLAP_DAYS_SQL),
    (mandates.excess_growth_after_mandate_end, mandates.EXCESS_GROWTH_AFTER_MANDATE_END_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    df = job(spark, data_dir)
    assert df.count() > 0
    assert_same_rows(df, data_dir, sql)
