"""Command line: run a job over a folder of tables and store its result.

    python -m vigil list
    spark-submit --py-files vigil.zip vigil/__main__.py run <job> <tables_dir> <output_dir>

``<job>`` is ``module.function`` under ``vigil.plans`` (for example
``checks.run_check_suite`` or ``landing.landed_order_uniqueness``). The
result is written as Parquet to ``<output_dir>``, a new folder. Jobs that judge
data by a clock use the current time unless ``--as-of`` gives another.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from datetime import datetime

from vigil.session import UTC, now_utc

MODULES = ("approx", "checks", "declared", "definitions", "history", "landing", "publishing", "shared", "streams")
# Helpers with a job's signature that read or expose tables rather than compute a result.
NOT_JOBS = {"landed_stream", "expose_tables"}


def jobs() -> dict:
    """Every job: functions of ``(spark, tables_dir, ...)`` in the plan modules."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"vigil.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            is_job = (
                fn.__module__ == module.__name__
                and not fname.startswith(("_", "read_"))
                and fname not in NOT_JOBS
                and list(sig.parameters)[:2] == ["spark", "tables_dir"]
                and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            )
            if is_job:
                found[f"{name}.{fname}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vigil", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--as-of", help="clock of the job, ISO 8601, UTC if it names no zone (default: now)")
    run.add_argument("--history", help="results history that the job appends to")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name}: {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'vigil list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vigil {args.job}").getOrCreate()
    job = available[args.job]
    known, options = inspect.signature(job).parameters, {}
    if "as_of" in known:
        clock = datetime.fromisoformat(args.as_of) if args.as_of else now_utc()
        options["as_of"] = clock if clock.tzinfo else clock.replace(tzinfo=UTC)
    elif args.as_of:
        parser.error(f"{args.job} has no clock")
    if args.history and "history_path" not in known:
        parser.error(f"{args.job} writes no history")
    if args.history:
        options["history_path"] = args.history
    job(spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
