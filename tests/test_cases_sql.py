"""Case-panel analyses against their SQL statements, on the small sample and on the odd sample."""

from __future__ import annotations

import pytest

from epipanel.plans import cases
from tests.conftest import assert_same_rows

PAIRS = [
    (cases.locations_in_continent, cases.LOCATIONS_IN_CONTINENT_SQL, False),
    (cases.locations_above_on_date, cases.LOCATIONS_ABOVE_ON_DATE_SQL, False),
    (cases.locations_above_through_next_day, cases.LOCATIONS_ABOVE_THROUGH_NEXT_DAY_SQL, False),
    (cases.locations_in_or_above, cases.LOCATIONS_IN_OR_ABOVE_SQL, False),
    (cases.locations_below_in_period, cases.LOCATIONS_BELOW_IN_PERIOD_SQL, False),
    (cases.locations_without_tests, cases.LOCATIONS_WITHOUT_TESTS_SQL, False),
    (cases.locations_without_nonzero_tests, cases.LOCATIONS_WITHOUT_NONZERO_TESTS_SQL, False),
    (cases.monthly_cases_global, cases.MONTHLY_CASES_GLOBAL_SQL, True),
    (cases.monthly_cases_by_continent, cases.MONTHLY_CASES_BY_CONTINENT_SQL, True),
    (cases.monthly_cases_nested_key, cases.MONTHLY_CASES_NESTED_KEY_SQL, False),
    (cases.cases_in_period_by_continent, cases.CASES_IN_PERIOD_BY_CONTINENT_SQL, False),
    (cases.continent_daily_totals, cases.CONTINENT_DAILY_TOTALS_SQL, False),
    (cases.peak_case_days, cases.PEAK_CASE_DAYS_SQL, False),
    (cases.top_locations_by_cases, cases.TOP_LOCATIONS_BY_CASES_SQL, False),
    (cases.first_crossing_dates, cases.FIRST_CROSSING_DATES_SQL, False),
    (cases.complete_case_panel, cases.COMPLETE_CASE_PANEL_SQL, False),
    (cases.case_date_spine, cases.CASE_DATE_SPINE_SQL, True),
    (cases.daily_case_change, cases.DAILY_CASE_CHANGE_SQL, False),
    (cases.trailing_7day_average_cases, cases.TRAILING_7DAY_AVERAGE_CASES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql, ordered):
    data_dir = request.getfixturevalue(sample)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
