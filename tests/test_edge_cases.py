"""Jobs on a tiny data folder of made-up rows, each row planted to sit on an edge of a rule."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from epipanel.plans import cases, mandates, mobility, outbreaks
from epipanel.schemas import CASE_REPORTS, MOBILITY_REPORTS, RESPONSE_MEASURES


def day(n: int) -> dt.date:
    return dt.date(2020, 3, 1) + dt.timedelta(days=n)


def published(n: int) -> dt.datetime:
    return dt.datetime(2020, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def case_row(location, n, total, new, continent="Europe"):
    return ("XX", continent, location, day(n), total, new, 0.0, 0.0, None, published(n))


def zero_run_then(location, followup):
    """60 cases, then 14 zero days (days 1-14), then ``followup`` new cases over days 15-21 (whole
    numbers: the rest on day 15, then 1 a day)."""
    rows = [case_row(location, 0, 60.0, 60.0)]
    rows += [case_row(location, n, 60.0, 0.0) for n in range(1, 15)]
    daily = [followup - 6] + [1.0] * 6
    total = 60.0
    for n, new in enumerate(daily, start=15):
        total += new
        rows.append(case_row(location, n, total, new))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    folder = tempfile.mkdtemp(prefix="planted-", dir="/tmp")
    # Made-up case reports.
    case_rows = zero_run_then("Fifty", 50.0) + zero_run_then("FiftyOne", 51.0)
    # A total of exactly 20,000 never crosses; Dip crosses on day 3, dips below on day 4.
    case_rows += [case_row("Exact", n, 20000.0, 0.0) for n in range(5)]
    case_rows += [case_row("Dip", 2, 19000.0, 1.0), case_row("Dip", 3, 21000.0, 1.0), case_row("Dip", 4, 19500.0, 1.0)]
    spark.createDataFrame(case_rows, CASE_REPORTS).write.parquet(f"{folder}/case_reports.parquet")

    # Made-up measures: two separate peaks (days 2-3 and 20-31, the second longer than ten days),
    # plus a one-day, an inverted and a repeated interval.
    measures = [
        ("Fifty", "MasksMandatory", day(2).isoformat(), day(3).isoformat()),
        ("FiftyOne", "MasksMandatory", day(0).isoformat(), day(3).isoformat()),
        ("FiftyOne", "MasksMandatory", day(0).isoformat(), day(3).isoformat()),
        ("Fifty", "MasksMandatory", day(20).isoformat(), day(31).isoformat()),
        ("FiftyOne", "MasksMandatory", day(20).isoformat(), day(31).isoformat()),
        ("Exact", "MasksMandatory", day(9).isoformat(), day(9).isoformat()),
        ("Dip", "MasksMandatory", day(8).isoformat(), day(5).isoformat()),
    ]
    spark.createDataFrame(measures, RESPONSE_MEASURES).write.parquet(f"{folder}/response_measures.parquet")

    # Made-up mobility: national rows of four countries; B and C tie for second in retail, D for
    # third with C in parks; parks is missing for A on every day.
    def mob(country, n, retail, parks):
        values = [retail, "12", parks, "1", "-3", "4"]
        return ("XX", country, None, "", None, None, f"place-{country}", day(n), *values)

    mobility_rows = []
    for n in range(3):
        mobility_rows += [mob("A", n, "-40", "NA"), mob("B", n, "-20", "10"), mob("C", n, "20", "-5"), mob("D", n, "-5", "5")]
    spark.createDataFrame(mobility_rows, MOBILITY_REPORTS).write.parquet(f"{folder}/mobility_reports.parquet")
    return folder


def test_followup_must_exceed_fifty(spark, planted):
    assert [r.location for r in outbreaks.second_wave(spark, planted).collect()] == ["FiftyOne"]
    followups = {r.location: r.followup_cases for r in outbreaks.followup_cases_after_runs(spark, planted).collect()}
    assert followups == {"Fifty": 50.0, "FiftyOne": 51.0}


def test_runs_of_exactly_fourteen_days(spark, planted):
    assert outbreaks.flattened_curve(spark, planted).count() == 0
    assert sorted(r.location for r in outbreaks.flattened_curve_runs_of_14(spark, planted).collect()) == ["Fifty", "FiftyOne"]


def test_exact_threshold_does_not_cross_and_a_dip_keeps_the_first_day(spark, planted):
    crossings = {r.location: r.first_date for r in cases.first_crossing_dates(spark, planted).collect()}
    assert "Exact" not in crossings
    assert crossings["Dip"] == day(3)


def test_top_k_ties_missing_metric_and_fewer_countries(spark, planted):
    top = mobility.top_mobility_change(spark, planted).collect()
    retail = [(r.rank, r.country_region) for r in top if r.category == "retail_and_recreation"]
    assert retail == [(1, "A"), (2, "B"), (3, "C")]  # B and C tie at 20; the name breaks the tie
    parks_zero = [(r.rank, r.country_region, r.mean_abs_change) for r in top if r.category == "parks"]
    assert parks_zero == [(1, "B", 10.0), (2, "C", 5.0), (3, "D", 5.0)]
    skipped = mobility.top_mobility_change_skipping_missing(spark, planted).collect()
    parks_skip = [r.country_region for r in skipped if r.category == "parks"]
    assert "A" not in parks_skip and len(parks_skip) == 3
    four = mobility.top_mobility_change(spark, planted, k=10).collect()
    assert len([r for r in four if r.category == "workplaces"]) == 4  # fewer countries than k


def test_two_separate_peak_periods_and_a_long_one(spark, planted):
    periods = sorted((r.period_start, r.period_end, r.n_days, r.n_countries)
                     for r in mandates.peak_mandate_period(spark, planted).collect())
    assert periods == [(day(2), day(3), 2, 2), (day(20), day(31), 12, 2)]
    by_intervals = {r.date: r.n_intervals for r in mandates.peak_mandate_days_by_intervals(spark, planted).collect()}
    # The repeated row counts once, so the peak by intervals equals the peak by countries here.
    assert set(by_intervals) == {day(2), day(3)} | {day(n) for n in range(20, 32)}
