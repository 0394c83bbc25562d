"""Command line: run one job over a data folder and write its result.

    python -m epipanel second_wave /data/2020 --out /warehouse/results/second_wave
    python -m epipanel second_wave /data/2020 --param days=8 --param threshold=100
    python -m epipanel locations_above_on_date /data/2020 --param continents=Africa,Europe
    python -m epipanel --list

Jobs that maintain tables (ingestion, merges, streams) write those tables themselves; ``--out``
then receives a copy of the returned table. ``--out`` never replaces an existing path. Without it
the first rows are printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipanel import streaming
from epipanel.plans import audits, cases, comparisons, controls, country_days, curves, forecasts, histories, ingest, mandates, mobility, outbreaks, policies

# Session settings the jobs are written for: adaptive execution (partition coalescing, skew-join
# splitting, runtime broadcast from measured sizes) and UTC calendar days.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}

Job = Callable[[SparkSession, str], DataFrame]


def _jobs() -> dict[str, Job]:
    modules = [cases, outbreaks, mandates, mobility, audits, ingest, policies, histories, forecasts, country_days, comparisons, controls, curves]
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    for name in streaming.__all__:
        if name.startswith("stream_"):
            found[name] = getattr(streaming, name)
    return found


def parse_param(text: str) -> tuple[str, object]:
    """``name=value`` with the value read as an int, a float, a boolean or else text. Several values
    separated by commas make a list, and so does one value with a comma after it."""
    name, sep, raw = text.partition("=")
    if not sep or not name:
        raise ValueError(f"expected NAME=VALUE, got {text!r}")
    if "," in raw:
        return name, [parse_param(f"{name}={value}")[1] for value in raw.split(",") if value]
    if raw.lower() in ("true", "false"):
        return name, raw.lower() == "true"
    for kind in (int, float):
        try:
            return name, kind(raw)
        except ValueError:
            pass
    return name, raw


def build_session(app_name: str = "epipanel") -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epipanel", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet; the path must not exist yet")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="keyword argument of the job (numbers are parsed, true/false become booleans)",
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    params = dict(parse_param(p) for p in args.param)
    spark = build_session(f"epipanel-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
