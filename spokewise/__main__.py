"""Command line: run the warehouse refresh, the stored reports or any job.

    python -m spokewise refresh --feeds <csv feed folder> --warehouse <root> [--as-of 2025-07-01]
    python -m spokewise reports --warehouse <root> [--as-of 2025-07-01]
    python -m spokewise run <job> --feeds <parquet feed folder> [--output <folder>]
    python -m spokewise list

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files spokewise.zip spokewise/__main__.py refresh ...``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spokewise.plans import jobs, loading, reports
from spokewise.settings import resolve_as_of
from spokewise.sources.warehouse import Warehouse


def job_names() -> list[str]:
    """Public functions of ``spokewise.plans.jobs`` taking ``(spark, source_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "source_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokewise", description="Spark sales warehouse jobs")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="load bronze from CSV feeds, then silver, then gold")
    refresh.add_argument("--feeds", required=True, help="folder holding <feed>.csv for the six feeds")
    refresh.add_argument("--warehouse", required=True, help="warehouse root folder")
    refresh.add_argument("--as-of", help="reporting instant (ISO date or timestamp)")
    stored = commands.add_parser("reports", help="run all reports on a loaded warehouse and store them there")
    stored.add_argument("--warehouse", required=True, help="warehouse root folder")
    stored.add_argument("--as-of", help="reporting instant (ISO date or timestamp)")
    run = commands.add_parser("run", help="run one job over Parquet feeds")
    run.add_argument("job", choices=job_names())
    run.add_argument("--feeds", required=True, help="folder holding <feed>.parquet for the six feeds")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    commands.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"spokewise-{args.command}").getOrCreate()
    if args.command == "refresh":
        warehouse = Warehouse(spark, args.warehouse)
        loading.refresh_warehouse(warehouse, args.feeds, resolve_as_of(spark, args.as_of)).show(100, truncate=False)
        loading.load_report(warehouse).where("error IS NOT NULL").show(100, truncate=False)
    elif args.command == "reports":
        reports.store_reports(loading.open_warehouse(spark, args.warehouse), resolve_as_of(spark, args.as_of)).show(100, truncate=False)
    else:
        result = getattr(jobs, args.job)(spark, args.feeds)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
