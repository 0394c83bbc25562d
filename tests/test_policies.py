"""Combinations of measures, repaired country names and measure effects on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest

from epipanel.operators.intervals import periods_by_set, typed_intervals
from epipanel.plans import policies
from epipanel.schemas import CASE_REPORTS, MOBILITY_CATEGORIES, RESPONSE_MEASURES
from tests.conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (policies.policy_periods, policies.POLICY_PERIODS_SQL),
        (policies.resolve_measure_countries, policies.RESOLVE_MEASURE_COUNTRIES_SQL),
    ],
)
def test_matches_sql(spark, request, sample, job, sql):
    folder = request.getfixturevalue(sample)
    assert_same_rows(job(spark, folder), folder, sql)


def periods(spark, rows):
    intervals = typed_intervals(spark.createDataFrame(rows, RESPONSE_MEASURES), open_end="2020-08-01")
    found = periods_by_set(intervals, ["country"], "response_measure", "date_start", "date_end", "measures")
    return sorted((r.country, r.period_start.isoformat(), r.period_end.isoformat(), r.measures) for r in found.collect())


def test_periods_change_with_the_set_only(spark):
    # Made-up measures: b joins a and outlasts it; c is inverted, d unreadable; e leaves a gap.
    rows = [
        ("X", "a", "2020-03-01", "2020-03-10"),
        ("X", "b", "2020-03-05", "2020-03-12"),
        ("X", "c", "2020-03-09", "2020-03-02"),
        ("X", "d", "soon", "2020-03-02"),
        ("X", "e", "2020-07-31", "NA"),
        ("Y", "B", "2020-01-01", "2020-01-01"),
        ("Y", "a", "2020-01-01", "2020-01-01"),
    ]
    want = [
        ("X", "2020-03-01", "2020-03-04", ["a"]),
        ("X", "2020-03-05", "2020-03-10", ["a", "b"]),
        ("X", "2020-03-11", "2020-03-12", ["b"]),
        ("X", "2020-07-31", "2020-08-01", ["e"]),
        ("Y", "2020-01-01", "2020-01-01", ["B", "a"]),
    ]
    assert periods(spark, rows) == want
    # Splitting, repeating or overlapping an interval changes nothing.
    split = [("X", "a", "2020-03-01", "2020-03-06"), ("X", "a", "2020-03-07", "2020-03-10"), ("X", "a", "2020-03-02", "2020-03-08")]
    assert periods(spark, rows[1:] + split + rows[1:3]) == want


def test_a_country_needs_a_single_match(spark):
    folder = tempfile.mkdtemp(prefix="names-", dir="/tmp")

    # Made-up reports: Twin and TWIN differ in letter case only; Blank has an outer space of its own.
    def report(location, code, day, published):
        return (code, "Europe", location, dt.date(2020, 3, day), *[1.0] * 5, dt.datetime(2020, 4, published))

    reports = [
        report("Élan", "OLD", 1, 9),
        report("Élan", "ELA", 2, 1),
        report("Élan", None, 2, 2),
        report("Twin", "TW1", 1, 1),
        report("TWIN", "TW2", 1, 1),
        report("Blank ", "BLA", 1, 1),
    ]
    names = ["Élan", "élan　", " \t ÉLAN ", "Elan", "TWIN", "twin", " blank"]
    measures = [(name, "m", "2020-01-01", "NA") for name in names] + [("ÉLAN", "m", "2020-01-02", "2020-01-01")]
    spark.createDataFrame(reports, CASE_REPORTS).write.parquet(f"{folder}/case_reports.parquet")
    spark.createDataFrame(measures, RESPONSE_MEASURES).write.parquet(f"{folder}/response_measures.parquet")
    found = {tuple(row) for row in policies.resolve_measure_countries(spark, folder).collect()}
    assert found == {
        ("Élan", None, "m", "2020-01-01", "NA"),
        ("Élan", None, "m", "2020-01-02", "2020-01-01"),
        ("TWIN", "TW2", "m", "2020-01-01", "NA"),
        ("Blank ", "BLA", "m", "2020-01-01", "NA"),
    }
    left = {(row.country, row.reason) for row in policies.read_unresolved_measures(spark, folder).collect()}
    assert left == {("Elan", "unknown"), ("twin", "ambiguous")}


def dense_effects(values, in_force, names):
    """Least squares over dummy columns: the effects and which of them are determined."""
    countries, dates = sorted({v[0] for v in values}), sorted({v[1] for v in values})
    design = np.zeros((len(values), len(countries) + len(dates) + len(names)))
    for row, (country, date, _) in enumerate(values):
        design[row, countries.index(country)] = 1
        design[row, len(countries) + dates.index(date)] = 1
        for name in in_force.get((country, date), ()):
            design[row, len(countries) + len(dates) + names.index(name)] = 1
    solution = np.linalg.lstsq(design, np.array([v[2] for v in values], float), rcond=None)[0]
    rank = np.linalg.matrix_rank(design)
    start = len(countries) + len(dates)
    # A column that the others can't replace has an effect of its own.
    determined = [np.linalg.matrix_rank(np.delete(design, start + i, axis=1)) < rank for i in range(len(names))]
    return {n: (solution[start + i] if determined[i] else None, int(design[:, start + i].sum())) for i, n in enumerate(names)}


def intervals_of(intervals):
    return periods_by_set(intervals, ["country"], "m", "s", "e", "measures")


def test_effects_equal_those_of_a_dense_solver(spark):
    # Made-up mobility of seven countries: gaps, two areas in one country, a category with one value.
    chance = random.Random(3)
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=n) for n in range(20)]
    names = ["always", "masks", "never", "same1", "same2", "schools", "shops"]
    spans, in_force = [], {}
    for c in range(7):
        for name in ("masks", "schools", "shops", "same1"):
            first = chance.randrange(18)
            last = min(19, first + chance.randrange(2, 12))
            if (c, name) != (3, "masks"):
                spans += [(c, name, first, last)] + [(c, "same2", first, last)] * (name == "same1")
        spans += [(c, "always", 0, 19)]
    for c, name, first, last in spans:
        for n in range(first, last + 1):
            in_force.setdefault((f"C{c}", days[n]), set()).add(name)
    rows = [
        (f"C{c}", day, chance.randint(-80, 20), chance.randint(-9, 9) if c < 2 else None, 4 if (c, n) == (0, 3) else None)
        for c in range(7)
        for n, day in enumerate(days)
        for _ in range(1 + (c == 2))
        if chance.random() < 0.9 or (c, n) == (0, 3)
    ]
    columns = ["retail_and_recreation", "parks", "workplaces"]
    schema = "country_region string, date date, " + ", ".join(f"{c} int" for c in columns)
    mobility = spark.createDataFrame(rows, schema)
    for c in MOBILITY_CATEGORIES:
        if c not in columns:
            mobility = mobility.selectExpr("*", f"cast(null as int) as {c}")
    intervals = spark.createDataFrame(
        [(f"C{c}", name, days[a], days[b]) for c, name, a, b in spans], "country string, m string, s date, e date"
    )
    found = policies.measure_effects(mobility, intervals_of(intervals), names).collect()
    got = {(r.category, r.response_measure): (r.effect, r.n_in_force) for r in found}
    assert len(got) == len(MOBILITY_CATEGORIES) * len(names)
    for i, category in enumerate(columns, start=2):
        want = dense_effects([(r[0], r[1], r[i]) for r in rows if r[i] is not None], in_force, names)
        for name in names:
            effect, count = got[category, name]
            assert count == want[name][1], (category, name)
            assert effect == pytest.approx(want[name][0], abs=1e-7), (category, name)
    assert got["retail_and_recreation", "always"][0] is None and got["retail_and_recreation", "same1"][0] is None
    assert got["retail_and_recreation", "masks"][0] is not None
    assert all(got["residential", name] == (None, 0) for name in names)
    nothing = policies.measure_effects(mobility.where("false"), intervals_of(intervals), names).collect()
    assert len(nothing) == len(got) and not any(row.effect or row.n_in_force for row in nothing)


def test_effects_on_a_whole_folder(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = spark_rows(policies.measure_effects_on_mobility(spark, folder))
        assert len(rows) % 6 == 0 and any(row[2] is not None for row in rows)
