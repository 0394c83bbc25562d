"""Zero-case runs and what follows them: flattened curves, second waves and the enriched panel.

A run is a maximal sequence of consecutive panel rows of one location, in date order, whose new
cases are 0. By default a NULL value ends a run and a missing calendar day does not; both choices
are parameters. Runs are looked for among the rows that pass a total-cases floor, while follow-up
sums read every panel row of the location.

Plan shape: the panel is shuffled once by (location, date) to pick current records and once by
location; the forward sum, the run numbering and the per-run aggregates all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.config import table_location
from epipanel.operators.streaks import is_zero, runs, with_forward_sum, with_run_numbers
from epipanel.plans.cases import CASE_PANEL_SQL
from epipanel.plans.common import load_panel
from epipanel.sources.writers import materialize

# Zero runs among panel rows with total_cases >= 50, as classic islands: among a location's kept
# rows, the zero rows of one run share the difference between their row number and their number
# among zero rows.
_KEPT_RUNS_SQL = f"""
WITH {CASE_PANEL_SQL},
kept AS (
    SELECT location, date, coalesce(new_cases = 0, false) AS z
    FROM case_panel WHERE total_cases >= 50
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date)
            - row_number() OVER (PARTITION BY location, z ORDER BY date) AS island
    FROM kept
),
kept_runs AS (
    SELECT location, max(date) AS run_end, count(*) AS run_days
    FROM numbered WHERE z GROUP BY location, island
)"""


def _panel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, data_dir).select("location", "date", "new_cases", "total_cases")


# --- flattened curve --------------------------------------------------------------------------

FLATTENED_CURVE_SQL = f"""
{_KEPT_RUNS_SQL}
SELECT location, max(run_days) AS max_zero_days FROM kept_runs
GROUP BY location HAVING max(run_days) > 14
"""


def flattened_curve(
    spark: SparkSession,
    data_dir: str,
    min_total: float = 50,
    min_run: int = 15,
    gaps: str = "ignore",
    null_as_zero: bool = False,
) -> DataFrame:
    """Locations whose longest zero-case run, among rows with at least ``min_total`` total cases,
    has ``min_run`` rows or more, with that length as ``max_zero_days``.

    ``gaps="break"`` also ends a run at a missing calendar day; ``null_as_zero`` lets a missing
    value continue a run.
    """
    kept = _panel_columns(spark, data_dir).where(F.col("total_cases") >= min_total)
    zero_runs = runs(kept, "location", "date", is_zero("new_cases", null_as_zero), gaps)
    return (
        zero_runs.groupBy("location")
        .agg(F.max("run_days").alias("max_zero_days"))
        .where(F.col("max_zero_days") >= min_run)
    )


FLATTENED_CURVE_BREAKING_ON_GAPS_SQL = f"""
WITH {CASE_PANEL_SQL},
zeros AS (SELECT location, date FROM case_panel WHERE total_cases >= 50 AND new_cases = 0),
runs AS (
    SELECT location, count(*) AS run_days FROM (
        SELECT location,
               date - CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS island
        FROM zeros
    ) GROUP BY location, island
)
SELECT location, max(run_days) AS max_zero_days FROM runs GROUP BY location HAVING max(run_days) > 14
"""


def flattened_curve_breaking_on_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened-curve list where a missing calendar day also ends a run."""
    return flattened_curve(spark, data_dir, gaps="break")


FLATTENED_CURVE_NULLS_AS_ZERO_SQL = f"""
WITH {CASE_PANEL_SQL},
kept AS (
    SELECT location, date, coalesce(new_cases, 0) = 0 AS z
    FROM case_panel WHERE total_cases >= 50
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date)
            - row_number() OVER (PARTITION BY location, z ORDER BY date) AS island
    FROM kept
),
kept_runs AS (SELECT location, count(*) AS run_days FROM numbered WHERE z GROUP BY location, island)
SELECT location, max(run_days) AS max_zero_days FROM kept_runs
GROUP BY location HAVING max(run_days) > 14
"""


def flattened_curve_nulls_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened-curve list counting a missing new-case value as zero."""
    return flattened_curve(spark, data_dir, null_as_zero=True)


FLATTENED_CURVE_RUNS_OF_14_SQL = f"""
{_KEPT_RUNS_SQL}
SELECT location, max(run_days) AS max_zero_days FROM kept_runs
GROUP BY location HAVING max(run_days) >= 14
"""


def flattened_curve_runs_of_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened-curve list accepting runs of exactly 14 days."""
    return flattened_curve(spark, data_dir, min_run=14)


# --- second wave ------------------------------------------------------------------------------


def followup_anchors(
    panel: DataFrame,
    min_total: float = 50,
    min_run: int = 14,
    days: int = 7,
    anchor: str = "any_run",
    null_as_zero: bool = False,
    gaps: str = "ignore",
) -> DataFrame:
    """The days follow-ups start from, with ``followup``: new cases over the ``days`` calendar days
    after the anchor, summed over every panel row of the location.

    ``anchor`` is ``"any_run"`` (the last day of every run of ``min_run`` rows or more),
    ``"last_run"`` (only each location's latest such run) or ``"any_row"`` (every row whose streak
    has reached ``min_run``). Returns ``location, anchor_date, run_days, followup``.
    """
    if anchor not in ("any_run", "last_run", "any_row"):
        raise ValueError("anchor must be 'any_run', 'last_run' or 'any_row'")
    # The forward sum is taken before the total-cases floor, which only applies to the runs.
    ahead = with_forward_sum(panel, "location", "date", "new_cases", days, "_followup")
    kept = ahead.where(F.col("total_cases") >= min_total)
    zero = is_zero("new_cases", null_as_zero)
    if anchor == "any_row":
        streaks = with_run_numbers(kept, "location", "date", zero, gaps).where(F.col("streak") >= min_run)
        return streaks.select(
            "location",
            F.col("date").alias("anchor_date"),
            F.col("streak").alias("run_days"),
            F.col("_followup").alias("followup"),
        )
    found = runs(kept, "location", "date", zero, gaps, carry={"followup": "_followup"}).where(
        F.col("run_days") >= min_run
    )
    found = found.select("location", F.col("run_end").alias("anchor_date"), "run_days", "followup")
    if anchor == "last_run":
        latest = F.max_by(F.struct("anchor_date", "run_days", "followup"), F.col("anchor_date"))
        found = found.groupBy("location").agg(latest.alias("_r")).select("location", "_r.*")
    return found


SECOND_WAVE_SQL = f"""
{_KEPT_RUNS_SQL}
SELECT DISTINCT location FROM (
    SELECT r.location, r.run_end
    FROM kept_runs r JOIN case_panel p
      ON p.location = r.location AND p.date BETWEEN r.run_end + 1 AND r.run_end + 7
    WHERE r.run_days >= 14
    GROUP BY r.location, r.run_end HAVING sum(p.new_cases) > 50
)
"""


def second_wave(
    spark: SparkSession,
    data_dir: str,
    min_total: float = 50,
    min_run: int = 14,
    days: int = 7,
    threshold: float = 50,
    anchor: str = "any_run",
    null_as_zero: bool = False,
) -> DataFrame:
    """Locations where a zero-case run of at least ``min_run`` days (among rows with at least
    ``min_total`` total cases) was followed by more than ``threshold`` new cases in the next
    ``days`` days."""
    anchors = followup_anchors(
        _panel_columns(spark, data_dir), min_total, min_run, days, anchor, null_as_zero
    )
    return anchors.where(F.col("followup") > threshold).select("location").distinct()


SECOND_WAVE_LATEST_RUN_SQL = f"""
WITH {CASE_PANEL_SQL},
kept AS (
    SELECT location, date, coalesce(new_cases, 0) = 0 AS z
    FROM case_panel WHERE total_cases >= 50
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date)
            - row_number() OVER (PARTITION BY location, z ORDER BY date) AS island
    FROM kept
),
kept_runs AS (
    SELECT location, max(date) AS run_end FROM numbered WHERE z
    GROUP BY location, island HAVING count(*) >= 14
),
latest AS (SELECT location, max(run_end) AS run_end FROM kept_runs GROUP BY location)
SELECT r.location
FROM latest r JOIN case_panel p ON p.location = r.location AND p.date BETWEEN r.run_end + 1 AND r.run_end + 8
GROUP BY r.location HAVING sum(p.new_cases) > 50
"""


def second_wave_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-wave detection following up only each location's latest qualifying run, over 8 days,
    with missing values continuing a run."""
    return second_wave(spark, data_dir, days=8, anchor="last_run", null_as_zero=True)


SECOND_WAVE_ANY_DAY_SQL = f"""
WITH {CASE_PANEL_SQL},
kept AS (
    SELECT location, date, coalesce(new_cases = 0, false) AS z
    FROM case_panel WHERE total_cases >= 50
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date)
            - row_number() OVER (PARTITION BY location, z ORDER BY date) AS island
    FROM kept
),
streaks AS (
    SELECT location, date, row_number() OVER (PARTITION BY location, island ORDER BY date) AS streak
    FROM numbered WHERE z
)
SELECT DISTINCT location FROM (
    SELECT s.location, s.date
    FROM streaks s JOIN case_panel p ON p.location = s.location AND p.date BETWEEN s.date + 1 AND s.date + 7
    WHERE s.streak >= 15
    GROUP BY s.location, s.date HAVING sum(p.new_cases) > 50
)
"""


def second_wave_any_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-wave detection anchored at every day whose zero streak has reached 15 days."""
    return second_wave(spark, data_dir, min_run=15, anchor="any_row")


FOLLOWUP_CASES_AFTER_RUNS_SQL = f"""
{_KEPT_RUNS_SQL}
SELECT r.location, r.run_end, r.run_days,
       (SELECT sum(p.new_cases) FROM case_panel p
        WHERE p.location = r.location AND p.date BETWEEN r.run_end + 1 AND r.run_end + 7) AS followup_cases
FROM kept_runs r WHERE r.run_days >= 14
"""


def followup_cases_after_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zero-case run of at least 14 days after 50 total cases, with the new cases of the 7
    days after it (NULL when none of those days has a value)."""
    anchors = followup_anchors(_panel_columns(spark, data_dir))
    return anchors.select(
        "location",
        F.col("anchor_date").alias("run_end"),
        "run_days",
        F.col("followup").alias("followup_cases"),
    )


ZERO_CASE_RUNS_SQL = f"""
WITH {CASE_PANEL_SQL},
flagged AS (SELECT location, date, coalesce(new_cases = 0, false) AS z FROM case_panel),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date)
            - row_number() OVER (PARTITION BY location, z ORDER BY date) AS island
    FROM flagged
)
SELECT location, min(date) AS run_start, max(date) AS run_end, count(*) AS run_days
FROM numbered WHERE z GROUP BY location, island
"""


def zero_case_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal run of zero-case report days per location (roll-ups included), no floor."""
    panel = _panel_columns(spark, data_dir)
    return runs(panel, "location", "date", is_zero("new_cases"))


# --- work tables ------------------------------------------------------------------------------

ENRICH_CASES_SQL = f"""
WITH {CASE_PANEL_SQL},
flagged AS (
    SELECT *, coalesce(new_cases = 0, false) AS z,
           row_number() OVER (PARTITION BY location ORDER BY date)
         - row_number() OVER (PARTITION BY location, coalesce(new_cases = 0, false) ORDER BY date) AS island
    FROM case_panel
)
SELECT location, date, new_cases, total_cases,
       CASE WHEN z THEN row_number() OVER (PARTITION BY location, island, z ORDER BY date) ELSE 0 END AS zero_streak,
       sum(new_cases) OVER (PARTITION BY location ORDER BY date
                            RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 7 DAY FOLLOWING) AS next_7_days_cases
FROM flagged
"""


def enriched_cases(panel: DataFrame, days: int = 7) -> DataFrame:
    """Adds ``zero_streak`` (consecutive zero-case rows ending at each row) and
    ``next_7_days_cases`` (new cases over the following ``days`` calendar days) to a panel."""
    ahead = with_forward_sum(panel, "location", "date", "new_cases", days, "next_7_days_cases")
    streaks = with_run_numbers(ahead, "location", "date", is_zero("new_cases"))
    return streaks.select(
        "location",
        "date",
        "new_cases",
        "total_cases",
        F.col("streak").alias("zero_streak"),
        "next_7_days_cases",
    )


def enrich_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the enriched case panel table and returns it."""
    path = table_location(spark, "enriched_cases", source=data_dir)
    materialize(enriched_cases(_panel_columns(spark, data_dir)), path)
    return spark.read.parquet(path)


STAGE_FLATTENING_RUNS_SQL = f"""
{_KEPT_RUNS_SQL}
SELECT location, arg_max(run_days, run_end) AS run_days,
       max(run_end) + 1 AS start_date, max(run_end) + 7 AS end_date
FROM kept_runs WHERE run_days >= 14 GROUP BY location
"""


def flattening_runs(panel: DataFrame, min_total: float = 50, min_run: int = 14, days: int = 7) -> DataFrame:
    """Per location, its latest zero-case run of at least ``min_run`` rows and the ``days``-day
    follow-up window after it: ``run_days, start_date, end_date``."""
    kept = panel.where(F.col("total_cases") >= min_total)
    found = runs(kept, "location", "date", is_zero("new_cases")).where(F.col("run_days") >= min_run)
    latest = found.groupBy("location").agg(
        F.max_by("run_days", "run_end").alias("run_days"), F.max("run_end").alias("_end")
    )
    return latest.select(
        "location",
        "run_days",
        F.date_add("_end", 1).alias("start_date"),
        F.date_add("_end", days).alias("end_date"),
    )


def stage_flattening_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the work table of each location's latest long zero run and follow-up window."""
    path = table_location(spark, "flattening_runs", source=data_dir)
    materialize(flattening_runs(_panel_columns(spark, data_dir)), path)
    return spark.read.parquet(path)


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = (
    "flattened_curve",
    "flattened_curve_breaking_on_gaps",
    "flattened_curve_nulls_as_zero",
    "flattened_curve_runs_of_14",
    "second_wave",
    "second_wave_latest_run",
    "second_wave_any_day",
    "followup_cases_after_runs",
    "zero_case_runs",
    "enrich_cases",
    "stage_flattening_runs",
)
