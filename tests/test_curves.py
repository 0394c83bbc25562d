"""Groups of like epidemic curves."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.plans import curves
from epipanel.plans.common import load_panel

SCHEMA = "location string, date date, new_cases double"


def test_curves_do_not_depend_on_size(spark):
    # Made-up weeks from Monday 2020-03-02: an early and a late wave in three sizes, and one without cases.
    shapes = {"early": [9, 5, 1, 0, 0, 0], "late": [0, 0, 0, 1, 5, 9]}
    rows = [
        (f"{name}{size}", dt.date(2020, 3, 2) + dt.timedelta(days=7 * week), float(cases * size))
        for name, shape in shapes.items()
        for size in (1, 10, 1000)
        for week, cases in enumerate(shape)
        if cases
    ]
    rows += [("none", dt.date(2020, 3, 2), -5.0), ("none", dt.date(2020, 3, 9), None)]
    found = curves.case_curves(spark.createDataFrame(rows, SCHEMA))
    got = {row.location: row.curve for row in found.collect()}
    assert got.keys() == {f"{name}{size}" for name in shapes for size in (1, 10, 1000)}
    assert all(curve == pytest.approx(np.array(shapes[name.rstrip("01")]) / 15) for name, curve in got.items())
    groups = {row.location: (row.group_id, row.distance) for row in curves.grouped_curves(found).collect()}
    assert len({g for g, _ in groups.values()}) == 2 and {g for g, _ in groups.values()} == {1, 2}
    assert len({groups[f"early{size}"][0] for size in (1, 10, 1000)}) == 1
    assert all(distance == pytest.approx(0, abs=1e-9) for _, distance in groups.values())
    assert curves.grouped_curves(found.where("false")).collect() == []


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_countries_are_nearest_to_their_own_group(spark, request, sample):
    folder = request.getfixturevalue(sample)
    shape = {r.location: np.array(r.curve) for r in curves.case_curves(load_panel(spark, folder).where(F.col("continent").isNotNull())).collect()}
    rows = curves.group_countries_by_curve(spark, folder).collect()
    assert {row.location for row in rows} == shape.keys()
    members = {g: [shape[r.location] for r in rows if r.group_id == g] for g in range(1, 5)}
    assert all(members.values())
    centres = {g: np.mean(m, axis=0) for g, m in members.items()}
    for row in rows:
        distances = {g: np.linalg.norm(shape[row.location] - c) for g, c in centres.items()}
        assert row.distance == pytest.approx(distances[row.group_id]) and row.distance <= min(distances.values()) + 1e-9
