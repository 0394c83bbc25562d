"""Loading case reports from text files, their versions, and weekly forecasts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epipanel.operators.current import case_panel
from epipanel.plans import forecasts, histories
from epipanel.plans.common import load_panel
from epipanel.schemas import CASE_REPORTS
from epipanel.sources.readers import read_case_reports, read_table
from tests.conftest import assert_same_rows, run_sql, spark_rows

UTC = dt.timezone.utc
NAMES = ['a,"b"', "back\\slash\\", "two\nlines", "two\r\nlines", " outer ", "NA", "NaN", "null", '"', "Ünïté 国 🙂", "#x", "a;b\tc", "'", '\\"', ","]


def report(location, **values):
    row = dict(iso_code="XX", continent="Europe", location=location, date=dt.date(2020, 3, 1), total_cases=1.5, new_cases=-0.1)
    row |= dict(total_deaths=1e300, new_deaths=None, total_tests=float("nan"), reported_at=dt.datetime(2020, 3, 2, 1, 2, 3, 456789, UTC))
    return tuple((row | values)[name] for name in CASE_REPORTS.fieldNames())


@pytest.mark.parametrize("files", [1, 5])
def test_text_files_come_back_unchanged(spark, files):
    # Made-up reports with names that text formats like to bend, and every kind of missing value.
    rows = [report(name) for name in NAMES] + [report("x", iso_code="", continent=None), report("x", continent="")] * 2
    folder = tempfile.mkdtemp(prefix="reports-", dir="/tmp") + "/in"
    written = spark.createDataFrame(rows, CASE_REPORTS).repartition(files)
    written.write.options(**histories.CASE_FILE_FORMAT, emptyValue='""', timeZone="UTC").csv(folder)
    loaded = histories.load_case_report_files(spark, folder)
    want = written.replace(float("nan"), None).replace("", None, ["iso_code", "continent"])
    assert sorted(map(str, loaded.collect())) == sorted(map(str, want.collect()))
    assert loaded.schema == CASE_REPORTS
    assert histories.read_refused_lines(spark, folder).count() == 0


def test_lines_that_do_not_fit_are_set_aside_as_they_stand(spark):
    good = 'XX,Europe,"Good, land",2020-03-01,1,2,,,NaN,2020-03-02T00:00:00.000000Z'
    # Made-up lines: a bad number, a bad date, an impossible date, a value too few, one too many, other text.
    bad = [
        "XX,Europe,A,2020-03-01,many,2,,,,2020-03-02T00:00:00.000000Z",
        "XX,Europe,B,01.03.2020,1,2,,,,2020-03-02T00:00:00.000000Z",
        "XX,Europe,C,2020-02-30,1,2,,,,2020-03-02T00:00:00.000000Z",
        "XX,Europe,D,2020-03-01,1,2,,,2020-03-02T00:00:00.000000Z",
        "XX,Europe,E,2020-03-01,1,2,,,,2020-03-02T00:00:00.000000Z,9",
        "see the notes",
    ]
    folder = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as file:
        file.write("\n".join([",".join(CASE_REPORTS.fieldNames()), good, *bad, good]) + "\n")
    loaded = histories.load_case_report_files(spark, folder).collect()
    assert [(row.location, row.total_cases, row.new_deaths, row.total_tests) for row in loaded] == [("Good, land", 1.0, None, None)] * 2
    assert sorted(row.line for row in histories.read_refused_lines(spark, folder).collect()) == sorted(bad)


def test_a_header_of_other_columns_stops_the_job(spark):
    folder = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as file:
        names = CASE_REPORTS.fieldNames()
        file.write(",".join([names[1], names[0], *names[2:]]) + "\nXX,Europe,A,2020-03-01,1,2,,,,2020-03-02T00:00:00.000000Z\n")
    with pytest.raises(Exception, match="header"):
        histories.load_case_report_files(spark, folder)


def test_a_table_by_catalog_name(spark, small_dir):
    read_case_reports(spark, small_dir).createOrReplaceTempView("delivered_cases")
    assert read_table(spark, "delivered_cases", fmt="table").count() == read_case_reports(spark, small_dir).count()
    with pytest.raises(ValueError):
        read_table(spark, small_dir, fmt="csv")


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_history_matches_sql(spark, request, sample):
    folder = request.getfixturevalue(sample)
    history = histories.build_revision_history(spark, folder)
    assert_same_rows(history, folder, histories.REVISION_HISTORY_SQL)
    # What is valid now is the current panel.
    current = history.where("valid_to is null").select("location", "date", "new_cases", "total_cases")
    panel = case_panel(read_case_reports(spark, folder)).select("location", "date", "new_cases", "total_cases")
    assert sorted(spark_rows(current), key=str) == sorted(spark_rows(panel), key=str)


def test_one_version_is_valid_at_any_moment(spark):
    def at(n):
        return dt.datetime(2020, 3, n, tzinfo=UTC)

    # Made-up versions, out of order and with a copy; the third changes nothing.
    rows = [report("A", new_cases=n, reported_at=at(day)) for n, day in [(5.0, 4), (float("nan"), 2), (5.0, 6), (5.0, 4), (8.0, 9)]]
    history = histories.revision_history(spark.createDataFrame(rows, CASE_REPORTS))
    versions = sorted((row.version, row.valid_from.day, row.new_cases, row.new_cases_change) for row in history.collect())
    assert versions == [(1, 2, None, None), (2, 4, 5.0, None), (3, 6, 5.0, 0.0), (4, 9, 8.0, 3.0)]
    valid = {day: [row.version for row in histories.known_at(history, at(day)).collect()] for day in (1, 2, 3, 4, 8, 9, 30)}
    assert valid == {1: [], 2: [1], 3: [1], 4: [2], 8: [3], 9: [4], 30: [4]}


def test_forecasts_match_sql_and_beat_last_week(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = {row[:2]: row[2:] for row in spark_rows(forecasts.forecast_weekly_cases(spark, folder))}
        want = {row[:2]: row[2:] for row in run_sql(folder, forecasts.FORECAST_WEEKLY_CASES_SQL)}
        assert got.keys() == want.keys()
        for key, (actual, predicted) in got.items():
            assert actual == want[key][0]
            assert predicted == pytest.approx(want[key][1], rel=1e-6, abs=1e-6)
    week = dt.timedelta(days=7)
    known = [(actual, predicted, got[location, start - week][0]) for (location, start), (actual, predicted) in got.items() if (location, start - week) in got]
    assert sum(abs(p - a) for a, p, _ in known) < sum(abs(before - a) for a, _, before in known)


def test_later_values_do_not_change_a_forecast(spark, odd_dir):
    panel = load_panel(spark, odd_dir).where("continent is not null")
    start = dt.date(2020, 11, 2)
    changed = panel.withColumn("new_cases", F.when(F.col("date") < start, F.col("new_cases")).otherwise(F.col("new_cases") * 7 + 99))

    def until(df):
        return sorted((r.location, r.week_start, r.predicted_cases) for r in forecasts.weekly_forecasts(df).where(F.col("week_start") <= start).collect())

    before, after = until(panel), until(changed)
    assert [row[:2] for row in before] == [row[:2] for row in after]
    assert [row[2] for row in after] == pytest.approx([row[2] for row in before])
