"""Ingestion jobs: results against SQL, quarantine, and the laws of the revision merge."""

from __future__ import annotations

import pytest


def test_analyses_refuse_a_stored_panel_that_is_missing(spark, tmp_path):
    from epipanel.plans import cases

    spark.conf.set("spark.epipanel.storedPanel", "true")
    try:
        with pytest.raises(FileNotFoundError):
            cases.monthly_cases_global(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.epipanel.storedPanel")
