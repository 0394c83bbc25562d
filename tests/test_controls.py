"""Mandates against controls, and the search for the nearest point behind them."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from epipanel.operators.nearest import nearest_in_group
from epipanel.plans import controls
from tests.conftest import assert_same_rows, data_root, spark_rows

POINTS = "start int, name string, place array<double>"


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, sample):
    folder = os.path.join(data_root(), sample)
    assert_same_rows(controls.mask_mandates_against_controls(spark, folder), folder, controls.MASK_MANDATES_AGAINST_CONTROLS_SQL)


def test_nearest_equals_a_search_through_all_points(spark):
    chance = random.Random(3)

    def places(count, groups):
        # Clusters, ties on a coarse grid, and points far outside the cells.
        kinds = [lambda: chance.gauss(0, 0.01), lambda: float(chance.randint(-1, 2)), lambda: chance.gauss(0, 1e7), lambda: chance.expovariate(1) - 1]
        return [(chance.choice(groups), f"p{n}", [kind() for _ in range(3)]) for n in range(count) for kind in [chance.choice(kinds)]]

    searching, points = places(200, [1, 2, 3]), places(400, [1, 2, 4])
    found = nearest_in_group(spark.createDataFrame(searching, POINTS), spark.createDataFrame(points, POINTS), "start")

    def nearest(group, place):
        # Added in order: ``sum`` would round less than Spark does.
        squares = ([(x - y) * (x - y) for x, y in zip(place, other)] + [name] for g, name, other in points if g == group)
        return min((a + b + c, name) for a, b, c, name in squares)

    want = {(g, name): nearest(g, place) for g, name, place in searching if g != 3}
    assert {(row.start, row.name): (row.distance, row.nearest) for row in found.select("start", "name", "nearest", "distance").collect()} == want


def test_a_control_has_no_mandate_yet(spark):
    # Made-up weekly levels from week -3 to 3 around 2020-06-01.
    start = dt.date(2020, 6, 1)
    levels = {
        "treated": [1, 2, 4, 8, 8, 8, 8],
        "soon": [1, 2, 4, 8, 16, 32, 64],
        "later": [10, 20, 40, 70, 140, 280, 560],
        "never": [4, 4, 4, 4, 4, 4, 4],
        "gap": [1, 2, 4, 8, None, 8, 8],
        "from nothing": [0, 2, 4, 8, 8, 8, 8],
    }
    rows = [
        (name, start + dt.timedelta(days=7 * week - 28 + day), None if level is None else float(level))
        for name, series in levels.items()
        for week, level in enumerate(series)
        for day in range(7)
    ]
    panel = spark.createDataFrame(rows, "location string, date date, new_cases double")

    def matched(mandates):
        return spark_rows(controls.against_controls(panel, spark.createDataFrame(mandates, "location string, start date")))

    day20, day21 = start + dt.timedelta(days=20), start + dt.timedelta(days=21)
    assert matched([("treated", start), ("soon", day20), ("later", day21)]) == [("treated", start, "later", 0.0, 1.0, -1.0)]
    assert matched([("treated", start), ("soon", day20), ("later", day20)]) == [("treated", start, "never", 0.0, 0.0, 0.0)]
    assert matched([("treated", start), *[(name, start) for name in levels if name != "treated"]]) == []
    assert matched([]) == []


def test_a_location_is_summed_up_in_one_task(spark):
    panel = spark.createDataFrame([("A", dt.date(2020, 6, 1), 1.0)], "location string, date date, new_cases double")
    starts = spark.createDataFrame([(dt.date(2020, 6, 1),)], "start date")
    plan = controls.weekly_growth(panel, starts)._jdf.queryExecution().executedPlan().toString()
    # Else every task would hold sums of all locations for all starts.
    assert re.findall(r"hashpartitioning\((\w+)#\d+(?:, (\w+)#\d+)?", plan) == [("location", "")]
