"""Policies as countries lived them: the combinations of measures in force, the countries that misspelt
measures belong to, and what each measure by itself did to mobility."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.config import share_library, table_location
from epipanel.functions.cleaning import folded_name
from epipanel.functions.predicates import at_national_level
from epipanel.operators.intervals import periods_by_set
from epipanel.operators.relational import join_within
from epipanel.plans.common import DEFAULT_OPEN_END, measure_intervals, typed_mobility
from epipanel.schemas import MOBILITY_CATEGORIES
from epipanel.sources.readers import read_case_reports, read_mobility_reports, read_response_measures
from epipanel.sources.writers import materialize

# --- combinations of measures -------------------------------------------------------------------

# Every day with the sorted list of measures in force, then the stretches of days with equal lists.
POLICY_PERIODS_SQL = """
WITH typed AS (
    SELECT country, response_measure,
           CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_start AS DATE) END AS s,
           CASE WHEN date_end = 'NA' THEN DATE '2020-08-01'
                WHEN regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_end AS DATE) END AS e
    FROM response_measures
),
days AS (
    SELECT DISTINCT country, response_measure, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
    FROM typed WHERE s <= e
),
sets AS (SELECT country, day, list(response_measure ORDER BY response_measure) AS measures FROM days GROUP BY 1, 2),
numbered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY country, measures ORDER BY day) AS INTEGER) AS stretch FROM sets
)
SELECT country, min(day) AS period_start, max(day) AS period_end, measures
FROM numbered GROUP BY country, measures, stretch
"""


def policy_periods(
    spark: SparkSession, data_dir: str, open_end: str | dt.date = DEFAULT_OPEN_END
) -> DataFrame:
    """For each country, the successive periods in which the same combination of measures was in force.

    Days without any measure belong to no period. Open measures end on ``open_end``."""
    intervals = measure_intervals(spark, data_dir, open_end)
    return periods_by_set(intervals, ["country"], "response_measure", "date_start", "date_end", "measures")


# --- country names of measures ------------------------------------------------------------------

RESOLVE_MEASURE_COUNTRIES_SQL = r"""
WITH locations AS (
    SELECT location, arg_max(struct_pack(code := iso_code), struct_pack(d := date, r := reported_at)).code AS iso_code
    FROM case_reports GROUP BY 1
),
folded AS (
    SELECT lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS name, min(location) AS location
    FROM locations GROUP BY 1 HAVING count(*) = 1
),
resolved AS (
    SELECT m.*, coalesce(l.location, f.location) AS location
    FROM response_measures m LEFT JOIN locations l ON m.country = l.location
    LEFT JOIN folded f ON lower(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) = f.name
)
SELECT DISTINCT location, iso_code, response_measure, date_start, date_end FROM resolved JOIN locations USING (location)
"""


def resolved_measures(measures: DataFrame, cases: DataFrame) -> DataFrame:
    """``measures`` with the ``location`` of the case reports that each country means, its ``iso_code``, and
    a ``reason`` where there is none: ``unknown`` or ``ambiguous``.

    A country means the location of exactly its name, else the only one that equals it apart from letter
    case and white space around it. The code is that of the location's latest record.
    """
    locations = cases.groupBy("location").agg(F.max_by("iso_code", F.struct("date", "reported_at")).alias("iso_code"))
    # One row per folded name: a hot country's measures meet a single match.
    matches = locations.groupBy(folded_name("location").alias("folded")).agg(
        F.map_from_entries(F.collect_list(F.struct("location", F.struct("location", "iso_code")))).alias("spellings")
    )
    match = F.coalesce(
        F.try_element_at("spellings", F.col("country")),
        F.when(F.size("spellings") == 1, F.map_values("spellings")[0]),
    )
    reason = F.when(F.col("spellings").isNull(), "unknown").when(F.col("match").isNull(), "ambiguous")
    return (
        measures.withColumn("folded", folded_name("country"))
        .join(matches, "folded", "left")
        .withColumn("match", match)
        .select(*[measures[c] for c in measures.columns], "match.location", "match.iso_code", reason.alias("reason"))
    )


def resolve_measure_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the measures under the names and codes of the case reports, and a quarantine table of the
    measures whose country fits no location or several. Returns the repaired measures, each once."""
    resolved = resolved_measures(read_response_measures(spark, data_dir), read_case_reports(spark, data_dir))
    repaired_path = table_location(spark, "measures_resolved", source=data_dir)
    fits = F.col("reason").isNull()
    materialize(
        resolved.where(fits).select("location", "iso_code", "response_measure", "date_start", "date_end").distinct(),
        repaired_path,
    )
    materialize(
        resolved.where(~fits).select("country", "response_measure", "date_start", "date_end", "reason"),
        table_location(spark, "measures_unresolved", source=data_dir),
    )
    return spark.read.parquet(repaired_path)


def read_unresolved_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures that ``resolve_measure_countries`` could give to no country."""
    return spark.read.parquet(table_location(spark, "measures_unresolved", source=data_dir))


# --- effects of measures on mobility ------------------------------------------------------------

#: Relative size below which a number is rounding error.
NEGLIGIBLE = 1e-9
NORMAL_ROWS = "category string, place int, products array<double>"


def country_sums(batches, n_days: int, n_measures: int):
    """The normal equations of each category over the countries of one task, with the country effects taken
    out: each country's part is its sum of products less that of its means.

    Rows are one country's days, all together: ``day`` and ``measures`` as places, and for each category the
    number of values and their sum. A row of products ends with that of the values and the count of
    observations.
    """
    size = n_days + n_measures
    totals = {c: np.zeros((size, size + 2)) for c in MOBILITY_CATEGORIES}

    def add(country: pa.Table) -> None:
        days = country.column("day").to_numpy()
        lists = country.column("measures").combine_chunks()
        in_force = np.zeros((len(days), n_measures))
        rows = np.repeat(np.arange(len(days)), lists.value_lengths().to_numpy())
        in_force[rows, lists.flatten().to_numpy()] = 1
        places = np.append(days, np.arange(n_days, size))
        for category, total in totals.items():
            counts = country.column(f"{category}_n").to_numpy().astype(float)
            sums = country.column(f"{category}_sum").to_numpy().astype(float)
            if not counts.any():
                continue
            n, weighted = len(days), in_force * counts[:, None]
            observed = np.append(counts, weighted.sum(axis=0))
            products = np.outer(observed, -observed / counts.sum())
            products[np.arange(n), np.arange(n)] += counts
            products[:n, n:] += weighted
            products[n:, :n] += weighted.T
            products[n:, n:] += in_force.T @ weighted
            values = np.append(sums, in_force.T @ sums) - observed * sums.sum() / counts.sum()
            total[np.ix_(places, places)] += products
            total[places, size] += values
            total[places, size + 1] += observed

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        names = table.column("country_region").to_pylist()
        starts = [0, *[i for i in range(1, len(names)) if names[i] != names[i - 1]]]
        for start, end in zip(starts, starts[1:]):
            add(table.slice(start, end - start))
        waiting = table.slice(starts[-1]).to_batches() if names else []
    if waiting:
        add(pa.Table.from_batches(waiting))
        for category, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"category": [category] * size, "place": pa.array(range(size), pa.int32()), "products": list(total)}
            )


def as_matrix(rows: pa.Table) -> np.ndarray:
    """The products of all rows, one row each."""
    return rows.column("products").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def added_rows(rows: pa.Table) -> pa.Table:
    """The sum of the rows of each place, over all tasks."""
    places, row_of = np.unique(rows.column("place").to_numpy(), return_inverse=True)
    matrix = as_matrix(rows)
    total = np.zeros((len(places), matrix.shape[1]))
    np.add.at(total, row_of, matrix)
    return pa.table({"category": [rows.column("category")[0].as_py()] * len(places), "place": places, "products": list(total)})


def solved_effects(rows: pa.Table, n_days: int, names: list[str]) -> pa.Table:
    """The effects of all measures on one category, from its normal equations. Effects that the observations
    don't determine are null."""
    order = np.argsort(rows.column("place").to_numpy())
    matrix = as_matrix(rows)[order]
    products, values, counts = matrix[:, :-2], matrix[:, -2], matrix[:, -1]
    spread = products.diagonal()
    varies = np.flatnonzero(spread > NEGLIGIBLE * np.maximum(counts, 1))
    effects: list[float | None] = [None] * len(names)
    if len(varies):
        scale = 1 / np.sqrt(spread[varies])
        roots, vectors = np.linalg.eigh(products[np.ix_(varies, varies)] * np.outer(scale, scale))
        real = roots > NEGLIGIBLE * roots[-1]
        solution = vectors[:, real] @ ((vectors[:, real].T @ (values[varies] * scale)) / roots[real]) * scale
        # An effect is free to change along the directions without any spread, if it has a part in them.
        free = (vectors[:, ~real] ** 2).sum(axis=1) > NEGLIGIBLE
        for place, effect, undetermined in zip(varies, solution, free):
            if place >= n_days and not undetermined:
                effects[place - n_days] = float(effect)
    return pa.table(
        {
            "category": pa.array([rows.column("category")[0].as_py()] * len(names)),
            "response_measure": pa.array(names),
            "effect": pa.array(effects, pa.float64()),
            "n_in_force": pa.array(counts[n_days:].round().astype(np.int64)),
        }
    )


def measure_effects(mobility: DataFrame, periods: DataFrame, names: list[str]) -> DataFrame:
    """How many percentage points each measure by itself moved each mobility category.

    Least squares over all values of ``mobility`` (``country_region``, ``date`` and the categories): a value
    is the sum of an effect of its country, one of its day and those of the measures in force, as ``periods``
    (``country``, ``period_start``, ``period_end``, ``measures``) has them. Countries are handled one by one
    where they lie; what the tasks add up grows with the days of the calendar and the measures only.
    """
    spark = mobility.sparkSession
    share_library(spark)
    days = mobility.groupBy("country_region", "date").agg(
        *[F.count(c).alias(f"{c}_n") for c in MOBILITY_CATEGORIES],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_sum") for c in MOBILITY_CATEGORIES],
    )
    first, last = mobility.agg(F.min("date"), F.max("date")).first()
    n_days = (last - first).days + 1 if first else 0
    every = spark.createDataFrame([(c, name) for c in MOBILITY_CATEGORIES for name in names], "category string, response_measure string")
    place = F.create_map(F.lit(""), F.lit(-1), *[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))])
    placed = (
        join_within(days, periods, ("country_region", "country"), "date", "period_start", "period_end", "left")
        .withColumn("day", F.datediff("date", F.lit(first)))
        .withColumn("measures", F.coalesce(F.transform("measures", lambda m: place[m]), F.array().cast("array<int>")))
        .drop("country", "date", "period_start", "period_end")
    )
    parts = (
        placed.repartition("country_region")
        .sortWithinPartitions("country_region")
        .mapInArrow(lambda batches: country_sums(batches, n_days, len(names)), NORMAL_ROWS)
    )

    # A few rows at a time, so that no task needs the sums of all others.
    sums = parts.groupBy("category", F.floor(F.col("place") / 16)).applyInArrow(added_rows, NORMAL_ROWS)
    effects = sums.groupBy("category").applyInArrow(
        lambda rows: solved_effects(rows, n_days, names),
        "category string, response_measure string, effect double, n_in_force bigint",
    )
    return every.join(effects, ["category", "response_measure"], "left").fillna(0, ["n_in_force"])


def measure_effects_on_mobility(
    spark: SparkSession, data_dir: str, open_end: str | dt.date = DEFAULT_OPEN_END
) -> DataFrame:
    """How much each response measure by itself moved national mobility, with country and day effects set
    apart. An effect is null where the observations don't determine it."""
    # One name per kind of measure.
    measures = read_response_measures(spark, data_dir).select("response_measure").distinct()
    names = sorted(row[0] for row in measures.collect())
    national = typed_mobility(read_mobility_reports(spark, data_dir).where(at_national_level()))
    return measure_effects(national, policy_periods(spark, data_dir, open_end), names)


# The jobs of this module that run as ``(spark, data_dir)``.
JOBS = ("policy_periods", "resolve_measure_countries", "measure_effects_on_mobility")
