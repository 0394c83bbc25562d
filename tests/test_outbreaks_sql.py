"""Zero-run analyses against their SQL statements, on the small sample and on the odd sample."""

from __future__ import annotations

import pytest

from epipanel.plans import outbreaks
from tests.conftest import assert_same_rows

PAIRS = [
    (outbreaks.flattened_curve, outbreaks.FLATTENED_CURVE_SQL),
    (outbreaks.flattened_curve_breaking_on_gaps, outbreaks.FLATTENED_CURVE_BREAKING_ON_GAPS_SQL),
    (outbreaks.flattened_curve_nulls_as_zero, outbreaks.FLATTENED_CURVE_NULLS_AS_ZERO_SQL),
    (outbreaks.flattened_curve_runs_of_14, outbreaks.FLATTENED_CURVE_RUNS_OF_14_SQL),
    (outbreaks.second_wave, outbreaks.SECOND_WAVE_SQL),
    (outbreaks.second_wave_latest_run, outbreaks.SECOND_WAVE_LATEST_RUN_SQL),
    (outbreaks.second_wave_any_day, outbreaks.SECOND_WAVE_ANY_DAY_SQL),
    (outbreaks.followup_cases_after_runs, outbreaks.FOLLOWUP_CASES_AFTER_RUNS_SQL),
    (outbreaks.zero_case_runs, outbreaks.ZERO_CASE_RUNS_SQL),
    (outbreaks.enrich_cases, outbreaks.ENRICH_CASES_SQL),
    (outbreaks.stage_flattening_runs, outbreaks.STAGE_FLATTENING_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_results_are_not_trivially_empty(spark, odd_dir):
    assert outbreaks.flattened_curve(spark, odd_dir).count() > 0
    assert outbreaks.second_wave(spark, odd_dir).count() > 0
