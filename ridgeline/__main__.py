"""Run one warehouse job from the command line.

    python -m ridgeline <job> <source_dir> [--as-of YYYY-MM-DD] [--warehouse DIR] (--output PATH | --show N)

or, on a cluster, ``spark-submit`` this module with the package on the Python
path. ``<job>`` is any function of :mod:`ridgeline.jobs` (for example
``revenue_by_category``, ``warehouse_refresh`` or ``quality_report``); its
whole result is written as Parquet to ``--output``, or its first N rows are shown.
Loads keep their tables in ``--warehouse``; given as ``<source_dir>``, that folder
answers reports from its stored star.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from ridgeline import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "star"
        and list(inspect.signature(fn).parameters)[:2] in (["spark", "source_dir"], ["spark", "extract_dir"], ["spark", "path"])
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridgeline", description="Run one warehouse job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source_dir", help="folder of the six extracts (Parquet; CSV for the CSV loads; a file for csv_ingest)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run date (default: today)")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse that a load refreshes (default: a new one)")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="write the result here as Parquet (a new path; an existing one is an error)")
    target.add_argument("--show", type=int, metavar="N", help="print the first N rows instead")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    takes = inspect.signature(fn).parameters
    if args.warehouse and "warehouse_dir" not in takes:
        parser.error(f"{args.job} keeps no warehouse; to report on a stored one, give it as source_dir")
    given = {"as_of": args.as_of, "warehouse_dir": args.warehouse}
    kwargs = {name: value for name, value in given.items() if value and name in takes}
    spark = SparkSession.builder.appName(f"ridgeline-{args.job}").getOrCreate()
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
