"""Run one named job from the command line.

    PYTHONPATH=. spark-submit acqlens/__main__.py marketing_performance_daily /data/marketing --out /data/out/report
    python -m acqlens --list

The input folder holds one ``<table>.parquet`` per input table.  Without
``--out`` the first rows are shown; with it the result is written as
parquet to a new folder.  ``--set`` gives a job's own parameters, dates as
YYYY-MM-DD and times as YYYY-MM-DDTHH:MM:SS+00:00:

    python -m acqlens refresh_mart_incremental /data/marketing --set start=2026-05-11 --set end=2026-05-17

Session settings come from spark-submit or the environment, as for any Spark
application; spark.acqlens.reportTimezone sets the report time zone of batch
jobs.  With spark.acqlens.accountMap, the path of the account lookup's CSV file,
batch jobs read the input folder as a landing zone of CSV and JSON loads.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from datetime import date, datetime

from acqlens import queries


def jobs() -> dict[str, object]:
    """Every named job: public functions of ``acqlens.queries`` taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_") or name in ("pipeline", "session_settings", "input_feeds"):
            continue
        out[name] = fn
    return out


def parameters(job, given: list[str]) -> dict[str, object]:
    """The ``name=value`` texts as keyword arguments of the job, typed like its defaults."""
    known = {n: p.default for n, p in inspect.signature(job).parameters.items() if p.default is not inspect.Parameter.empty}
    out = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; known: {', '.join(known) or 'none'}")
        kind = type(known[name])
        out[name] = kind.fromisoformat(value) if kind in (date, datetime) else int(value) if kind is int else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="acqlens", description="Run a marketing-acquisition job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder with one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return 0
    if not args.job or not args.input:
        parser.error("job and input are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        given = parameters(available[args.job], args.set)
    except ValueError as e:
        parser.error(str(e))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"acqlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.input, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
