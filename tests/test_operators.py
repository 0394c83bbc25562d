"""Operators against plain-Python versions on many generated inputs at once (one key per case),
plus hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epipanel.functions.cleaning import int_or_default, iso_date, whole_number
from epipanel.functions.dates import utc_day, week_start
from epipanel.operators.current import latest_per_key
from epipanel.operators.intervals import consecutive_periods, coverage, expand_intervals, merge_overlaps
from epipanel.operators.ranking import rows_at_max, top_k
from epipanel.operators.relational import unwind, with_row_index
from epipanel.operators.streaks import (
    is_zero,
    runs,
    with_forward_sum,
    with_run_numbers,
    with_trailing_stats,
)

BASE = dt.date(2020, 2, 20)  # ranges below cross the leap day 2020-02-29


def _panels(seed: int, n_keys: int = 120):
    """Random daily series: distinct sorted days with gaps, values 0, 1, 5 or missing."""
    rng = random.Random(seed)
    rows = []
    for k in range(n_keys):
        day = 0
        for _ in range(rng.randint(0, 30)):
            day += rng.choice([1, 1, 1, 2, 3])
            value = rng.choice([0.0, 0.0, 0.0, 1.0, 5.0, None])
            rows.append((f"k{k}", BASE + dt.timedelta(days=day), value))
    rng.shuffle(rows)
    return rows


def _by_key(rows):
    out = {}
    for k, d, v in rows:
        out.setdefault(k, []).append((d, v))
    return {k: sorted(v) for k, v in out.items()}


def _brute_runs(series, gaps: str, null_as_zero: bool):
    found, streaks = [], {}
    current = []
    prev_day = None
    for d, v in series:
        z = (v == 0) or (v is None and null_as_zero)
        contiguous = gaps == "ignore" or (prev_day is not None and (d - prev_day).days == 1)
        if z and current and contiguous:
            current.append(d)
        elif z:
            if current:
                found.append(current)
            current = [d]
        else:
            if current:
                found.append(current)
            current = []
        streaks[d] = len(current) if z else 0
        prev_day = d
    if current:
        found.append(current)
    return [(r[0], r[-1], len(r)) for r in found], streaks


@pytest.mark.parametrize("gaps", ["ignore", "break"])
@pytest.mark.parametrize("null_as_zero", [False, True])
def test_runs_and_streaks_match_a_loop(spark, gaps, null_as_zero):
    rows = _panels(seed=11 + (gaps == "break") + 2 * null_as_zero)
    df = spark.createDataFrame(rows, "key string, date date, v double").repartition(5)
    cond = is_zero("v", null_as_zero)
    got_runs = {(r.key, r.run_start, r.run_end, r.run_days) for r in runs(df, "key", "date", cond, gaps).collect()}
    got_streaks = {(r.key, r.date): r.streak for r in with_run_numbers(df, "key", "date", cond, gaps).collect()}
    want_runs, want_streaks = set(), {}
    for key, series in _by_key(rows).items():
        found, streaks = _brute_runs(series, gaps, null_as_zero)
        want_runs |= {(key, *r) for r in found}
        want_streaks |= {(key, d): s for d, s in streaks.items()}
    assert got_runs == want_runs
    assert got_streaks == want_streaks


def test_runs_carry_the_value_of_the_last_row(spark):
    rows = [("a", BASE + dt.timedelta(days=i), 0.0, float(i)) for i in range(5)] + [
        ("a", BASE + dt.timedelta(days=6), 3.0, 60.0)
    ]
    df = spark.createDataFrame(rows, "key string, date date, v double, tag double")
    got = runs(df, "key", "date", is_zero("v"), carry={"last_tag": "tag"}).collect()
    assert [(r.run_days, r.last_tag) for r in got] == [(5, 4.0)]


def test_calendar_windows_match_a_loop(spark):
    rows = _panels(seed=5)
    df = spark.createDataFrame(rows, "key string, date date, v double").repartition(4)
    out = with_trailing_stats(with_forward_sum(df, "key", "date", "v", 7, "ahead"), "key", "date", "v", 7, "mean", "n")
    got = {(r.key, r.date): (r.ahead, r.mean, r.n) for r in out.collect()}
    for key, series in _by_key(rows).items():
        for d, _ in series:
            ahead = [v for e, v in series if 1 <= (e - d).days <= 7 and v is not None]
            behind = [v for e, v in series if 0 <= (d - e).days <= 6 and v is not None]
            want = (
                sum(ahead) if ahead else None,
                sum(behind) / len(behind) if behind else None,
                len(behind),
            )
            assert got[(key, d)] == pytest.approx(want), (key, d)


def _intervals(seed: int):
    """Random intervals: one-day, inverted, open (NULL end), repeated and overlapping ones."""
    rng = random.Random(seed)
    rows = []
    for g in ("M1", "M2"):
        for e in range(12):
            for _ in range(rng.randint(0, 4)):
                start = BASE + dt.timedelta(days=rng.randint(0, 40))
                kind = rng.random()
                if kind < 0.1:
                    end = start - dt.timedelta(days=rng.randint(1, 5))
                elif kind < 0.2:
                    end = start
                elif kind < 0.25:
                    end = None
                else:
                    end = start + dt.timedelta(days=rng.randint(1, 20))
                rows.append((g, f"c{e}", start, end))
                if rng.random() < 0.1:
                    rows.append((g, f"c{e}", start, end))
    return rows


def test_coverage_matches_expansion(spark):
    rows = _intervals(seed=3)
    df = spark.createDataFrame(rows, "g string, entity string, s date, e date")
    got = {(r.g, r.date): (r.n_entities, r.n_intervals) for r in coverage(df, ["g"], "entity", "s", "e").collect()}
    want = {}
    for g, ent, s, e in rows:
        if e is None or e < s:
            continue
        for i in range((e - s).days + 1):
            entities, n = want.get((g, s + dt.timedelta(days=i)), (set(), 0))
            want[(g, s + dt.timedelta(days=i))] = (entities | {ent}, n + 1)
    assert got == {k: (len(v[0]), v[1]) for k, v in want.items()}


def test_merge_overlaps_gives_disjoint_islands_covering_the_same_days(spark):
    rows = _intervals(seed=9)
    df = spark.createDataFrame(rows, "g string, entity string, s date, e date")
    islands = merge_overlaps(df, ["g", "entity"], "s", "e").collect()
    by_key = {}
    for r in islands:
        by_key.setdefault((r.g, r.entity), []).append((r.s, r.e))
    for key, spans in by_key.items():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert s2 > e1 + dt.timedelta(days=1), key
    covered = {(r.g, r.entity, r.day) for r in expand_intervals(df, "s", "e", "day").collect()}
    from_islands = set()
    for (g, ent), spans in by_key.items():
        for s, e in spans:
            from_islands |= {(g, ent, s + dt.timedelta(days=i)) for i in range((e - s).days + 1)}
    assert covered == from_islands


def test_expand_skips_inverted_and_open_intervals(spark):
    rows = [("a", dt.date(2020, 2, 28), dt.date(2020, 3, 1)), ("b", dt.date(2020, 3, 2), dt.date(2020, 3, 1)),
            ("c", dt.date(2020, 3, 2), None), ("d", dt.date(2020, 3, 5), dt.date(2020, 3, 5))]
    df = spark.createDataFrame(rows, "k string, s date, e date")
    got = sorted((r.k, r.day) for r in expand_intervals(df, "s", "e").collect())
    assert got == [("a", dt.date(2020, 2, 28)), ("a", dt.date(2020, 2, 29)), ("a", dt.date(2020, 3, 1)),
                   ("d", dt.date(2020, 3, 5))]
    assert expand_intervals(df.limit(0), "s", "e").count() == 0


def test_consecutive_periods_match_a_loop(spark):
    rng = random.Random(4)
    rows = [(g, BASE + dt.timedelta(days=d)) for g in ("x", "y") for d in sorted(rng.sample(range(60), 25))]
    df = spark.createDataFrame(rows, "g string, date date")
    got = {(r.g, r.period_start, r.period_end, r.n_days) for r in consecutive_periods(df, ["g"]).collect()}
    want = set()
    for g in ("x", "y"):
        days = sorted(d for h, d in rows if h == g)
        start = prev = days[0]
        for d in days[1:] + [None]:
            if d is not None and (d - prev).days == 1:
                prev = d
                continue
            want.add((g, start, prev, (prev - start).days + 1))
            if d is not None:
                start = prev = d
    assert got == want


def test_latest_per_key_ignores_input_order(spark):
    rng = random.Random(2)
    rows = [(f"k{rng.randint(0, 30)}", rng.randint(0, 1000), float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    want = {}
    for k, t, v in rows:
        if k not in want or t > want[k][0] or (t == want[k][0] and v > want[k][1]):
            want[k] = (t, v)
    tie_free = {k for k in want if sum(1 for kk, t, _ in rows if kk == k and t == want[k][0]) == 1}
    for shuffled in (df, df.repartition(7), df.orderBy(F.rand(1))):
        got = {r.k: (r.t, r.v) for r in latest_per_key(shuffled, ["k"], "t").collect()}
        assert set(got) == set(want)
        assert all(got[k] == want[k] for k in tie_free)


def test_row_index_is_dense_over_many_partitions(spark):
    df = spark.range(1000).repartition(9)
    numbers = sorted(r.number for r in with_row_index(df, "number").collect())
    assert numbers == list(range(1, 1001))


def test_top_k_keeps_ties_out_by_the_tiebreak_and_allows_fewer_rows(spark):
    rows = [("a", "x", 3.0), ("a", "y", 3.0), ("a", "z", 3.0), ("a", "w", 1.0), ("b", "x", None), ("b", "q", 2.0)]
    df = spark.createDataFrame(rows, "g string, name string, v double").where(F.col("v").isNotNull())
    got = sorted((r.g, r.rank, r.name) for r in top_k(df, ["g"], [F.col("v").desc(), F.col("name")], 2).collect())
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "q")]
    overall = [(r.rank, r.name) for r in top_k(df, [], [F.col("v").desc(), F.col("name")], 10).orderBy("rank").collect()]
    assert overall == [(1, "x"), (2, "y"), (3, "z"), (4, "q"), (5, "w")]


def test_rows_at_max_returns_every_tie(spark):
    rows = [("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 4.0), ("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, d int, v double")
    assert sorted((r.g, r.d) for r in rows_at_max(df, ["g"], "v").collect()) == [("a", 1), ("a", 2), ("b", 1)]
    assert sorted(r.d for r in rows_at_max(df, [], "v").collect()) == [1, 2]


def test_text_parsing_edge_cases(spark):
    texts = ["+5", "-3", "007", " 4", "4.0", "NA", "", None, "99999999999", "1e3", "--1", "12a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.n, r.d) for r in df.select(whole_number("t").alias("n"), int_or_default("t").alias("d")).collect()]
    assert got == [(5, 5), (-3, -3), (7, 7)] + [(None, 0)] * 9
    dates = ["2020-02-29", "2021-02-29", "2020-2-3", "NA", "2020-08-01T00:00", None]
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    assert [r.d for r in df.select(iso_date("t").alias("d")).collect()] == [dt.date(2020, 2, 29)] + [None] * 5


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=6), st.integers(-10**12, 10**12).map(str)), max_size=20))
def test_whole_number_accepts_exactly_the_integer_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(whole_number("t").alias("n")).collect()]

    def expected(t):
        if t is None or not t or not all(c in "0123456789" for c in t.lstrip("+-")) or t.lstrip("+-") == "":
            return None
        if t[0] in "+-" and t[1:2] in ("+", "-"):
            return None
        value = int(t)
        return value if -(2**31) <= value < 2**31 else None

    assert got == [expected(t) for t in texts]


def test_unwind_handles_arrays_empties_nulls_and_scalars(spark):
    arrays = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, xs array<int>")
    assert sorted((r.k, r.xs) for r in unwind(arrays, "xs").collect()) == [(1, 1), (1, 2)]
    scalars = spark.createDataFrame([(1, 5), (2, None)], "k int, xs int")
    assert [(r.k, r.xs) for r in unwind(scalars, "xs").collect()] == [(1, 5)]


def test_calendar_helpers_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2020, 3, 1, 2, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_day("ts").alias("d")).first().d == dt.date(2020, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    days = spark.createDataFrame([(dt.date(2020, 3, 1),), (dt.date(2020, 3, 2),)], "d date")
    assert [r.w for r in days.select(week_start("d").alias("w")).collect()] == [dt.date(2020, 2, 24), dt.date(2020, 3, 2)]


def test_windows_reuse_one_partitioning(spark):
    df = spark.createDataFrame(_panels(seed=1, n_keys=5), "key string, date date, v double")
    plan = runs(with_forward_sum(df, "key", "date", "v", 7, "ahead"), "key", "date", is_zero("v"), carry={"a": "ahead"})
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1, text


def test_command_line_lists_every_job_with_a_description():
    from epipanel import cli

    jobs = cli._jobs()
    assert len(jobs) > 70
    assert all((job.__doc__ or "").strip() for job in jobs.values())


def test_mentions_takes_search_text_literally_and_ignores_case(spark):
    from epipanel.functions.predicates import matches, mentions

    names = ["MasksMandatory", "FacemaskAdvice", "MASKS", "Mask_50%", "Maskless", "StayHomeOrder"]
    df = spark.createDataFrame([(n,) for n in names], "m string")
    assert [r.m for r in df.where(mentions("m", "mask")).collect()] == names[:5]
    assert [r.m for r in df.where(mentions("m", "_50%")).collect()] == ["Mask_50%"]
    assert [r.m for r in df.where(mentions("m", "%")).collect()] == ["Mask_50%"]
    assert [r.m for r in df.where(matches("m", "Mask|mask")).collect()] == ["MasksMandatory", "FacemaskAdvice", "Mask_50%", "Maskless"]


def test_coverage_and_merging_of_no_intervals(spark):
    empty = spark.createDataFrame([], "g string, entity string, s date, e date")
    assert coverage(empty, ["g"], "entity", "s", "e").count() == 0
    assert merge_overlaps(empty, ["g", "entity"], "s", "e").count() == 0
    assert consecutive_periods(empty.select("g", F.col("s").alias("date")), ["g"]).count() == 0


def test_command_line_parameters_are_typed():
    from epipanel.cli import parse_param

    assert parse_param("days=8") == ("days", 8)
    assert parse_param("threshold=20000.5") == ("threshold", 20000.5)
    assert parse_param("null_as_zero=true") == ("null_as_zero", True)
    assert parse_param("anchor=last_run") == ("anchor", "last_run")
    with pytest.raises(ValueError):
        parse_param("days")


def test_numbers_and_dates_are_read_strictly(spark):
    from epipanel.functions.cleaning import iso_date, trim_blanks, whole_number

    # Made-up texts for the test.
    texts = ["12", "12\n", "-3", "1 2", "\t12", "12\x7f", "/12", ".5", ",1", "-", "\uff11\uff12"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(whole_number("t")).collect()] == [12, None, -3] + [None] * 8
    dates = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",)], "t string")
    assert [r[0] is None for r in dates.select(iso_date("t")).collect()] == [False, True]
    names = spark.createDataFrame([("\tNew  Land \n",)], "t string")
    assert names.select(trim_blanks("t")).first()[0] == "New  Land"


def test_a_made_up_warehouse_is_recognised():
    from epipanel.config import is_default_warehouse

    assert is_default_warehouse("file:/home/me/spark-warehouse")
    assert not is_default_warehouse("hdfs://store/spark-warehouse") and not is_default_warehouse("/shared/tables")


def test_command_line_values_make_lists():
    from epipanel.cli import parse_param

    assert parse_param("continents=Africa,Europe") == ("continents", ["Africa", "Europe"])
    assert parse_param("days=8") == ("days", 8) and parse_param("days=8,") == ("days", [8])
