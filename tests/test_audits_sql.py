"""Audits against their SQL statements, on the small sample and on the odd sample."""

from __future__ import annotations

import pytest

from epipanel.plans import audits
from tests.conftest import assert_same_rows

PAIRS = [
    (audits.audit_date_span, audits.AUDIT_DATE_SPAN_SQL),
    (audits.audit_date_gaps, audits.AUDIT_DATE_GAPS_SQL),
    (audits.audit_zero_tests, audits.AUDIT_ZERO_TESTS_SQL),
    (audits.negative_cases_audit, audits.NEGATIVE_CASES_AUDIT_SQL),
    (audits.late_report_audit, audits.LATE_REPORT_AUDIT_SQL),
    (audits.duplicate_report_audit, audits.DUPLICATE_REPORT_AUDIT_SQL),
    (audits.cumulative_consistency_audit, audits.CUMULATIVE_CONSISTENCY_AUDIT_SQL),
    (audits.unmatched_country_names, audits.UNMATCHED_COUNTRY_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
