"""Run one job from the command line.

    python -m tillroll JOB SOURCE_DIR [--out PATH] [--format parquet|csv] [--show N]

``JOB`` names a job of ``tillroll.plans`` or ``tillroll.streaming`` (``--list``
prints them).  Without ``--out`` the first ``--show`` rows are printed; with it
the whole result is written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import (
    listings_jobs,
    order_batches,
    order_inserts,
    shop_checks,
    shop_reports,
    store_reports,
    store_tables,
)
from tillroll.streaming import daily_sales_stream, listings_stream

MODULES = [store_reports, store_tables, shop_reports, shop_checks, order_batches,
           order_inserts, listings_jobs, listings_stream, daily_sales_stream]


def available_jobs() -> dict:
    """Every public function taking ``(spark, source_dir)`` and returning a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if (list(sig.parameters)[:2] == ["spark", "source_dir"]
                    and str(sig.return_annotation) == "DataFrame"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.out and args.format == "csv":
        from tillroll.sources.csv import write_csv

        write_csv(result, args.out)
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
