"""Cases by population, repaired totals and mobility breaks, against SQL and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from epipanel.plans import comparisons
from epipanel.plans.common import load_panel
from epipanel.schemas import MOBILITY_CATEGORIES
from tests.conftest import assert_same_rows, spark_rows

PAIRS = [
    (comparisons.burden_per_million, comparisons.BURDEN_PER_MILLION_SQL),
    (comparisons.mobility_break_dates, comparisons.MOBILITY_BREAK_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, sample, job, sql):
    folder = request.getfixturevalue(sample)
    assert_same_rows(job(spark, folder), folder, sql)


def day(n):
    return dt.date(2020, 1, 30) + dt.timedelta(days=n)


def test_only_countries_with_a_population_count(spark):
    # Made-up panel: B has no figure, C none at all, D moves to another continent within a month.
    rows = [("A", "X", day(0), 2.0, None), ("A", "X", day(1), 1.0, None), ("A", "X", day(5), -4.0, 1.0), ("B", "X", day(0), 9.0, 9.0)]
    rows += [("C", "X", day(0), 9.0, 9.0), ("D", "X", day(0), None, 0.0), ("D", "Y", day(1), 5.0, 0.0)]
    panel = spark.createDataFrame(rows, "location string, continent string, date date, new_cases double, new_deaths double")
    people = spark.createDataFrame([("A", 1_000_000), ("B", None), ("D", 4_000_000), ("E", 7)], "location string, population long")
    january, february = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert sorted(spark_rows(comparisons.burden(panel, people)), key=str) == [
        ("continent", "X", january, 5_000_000, 0.6, 0.0),
        ("continent", "X", february, 1_000_000, -4.0, 1.0),
        ("continent", "Y", january, 4_000_000, 1.25, 0.0),
        ("country", "A", january, 1_000_000, 3.0, None),
        ("country", "A", february, 1_000_000, -4.0, 1.0),
        ("country", "D", january, 4_000_000, 1.25, 0.0),
        ("world", "World", january, 5_000_000, 1.6, 0.0),
        ("world", "World", february, 1_000_000, -4.0, 1.0),
    ]


def test_the_nearest_rising_series():
    chance = random.Random(1)
    for _ in range(300):
        values = np.array([chance.randint(-4, 12) for _ in range(chance.randint(0, 9))], float)
        fitted = comparisons.rising_fit(values)
        # The value at i is the largest, over starts up to i, of the smallest mean of a stretch that ends at i or later.
        want = [
            max(0.0, max(min(values[a : b + 1].mean() for b in range(i, len(values))) for a in range(i + 1))) for i in range(len(values))
        ]
        assert fitted == pytest.approx(want)
        assert comparisons.rising_fit(fitted) == pytest.approx(fitted)


def test_repaired_series(spark, odd_dir):
    # Made-up totals: missing at first and in between, and one that falls after a correction.
    totals = [None, 3.0, None, 10.0, 4.0, 8.0]
    panel = spark.createDataFrame([("A", day(n), t) for n, t in enumerate(totals)] + [("B", day(0), None)], "location string, date date, total_cases double")
    rows = sorted(spark_rows(comparisons.repaired_series(panel)), key=lambda r: (r[0], r[1]))
    assert [row[3:] for row in rows] == [(None, None), (3.0, 3.0), (3.0, 0.0), (7.0, 4.0), (7.0, 0.0), (8.0, 1.0), (None, None)]
    whole = spark_rows(comparisons.repair_case_series(spark, odd_dir))
    assert len(whole) == load_panel(spark, odd_dir).count()
    assert all(new is None or new >= 0 for *_, new in whole)


def test_breaks_equal_a_search_through_all_cuts(spark):
    chance = random.Random(2)
    values = {place: [chance.choice([None, *range(-6, 3)]) for _ in range(chance.randint(0, 12))] for place in range(30)}
    rows = [("X", str(place), day(n), *[v] * 6) for place, series in values.items() for n, v in enumerate(series)]
    schema = "country_region string, place_id string, date date, " + ", ".join(f"{c} int" for c in MOBILITY_CATEGORIES)
    found = comparisons.mobility_breaks(spark.createDataFrame(rows, schema)).where("category = 'parks'").collect()
    want = {}
    for place, series in values.items():
        known = [(day(n), v) for n, v in enumerate(series) if v is not None]
        cuts = []
        for i in range(1, len(known)):
            parts = [np.array([v for _, v in part], float) for part in (known[:i], known[i:])]
            cuts.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts), 9), known[i][0], parts[0].mean(), parts[1].mean()))
        if cuts:
            want[str(place)] = min(cuts)[1:]
    assert {row.place_id: (row.break_date, row.mean_before, row.mean_after) for row in found} == want
