"""Command line: run one job over a folder of tables and show, store or export its result.

    python -m fieldcheck compliance_by_region /data/tables
    python -m fieldcheck daily_reporting_run /data/tables --location /data/reporting
    python -m fieldcheck overdue_equipment /data/tables --as-of 2026-06-30 --csv /data/out/overdue

Any job of ``fieldcheck.plans.jobs`` can be named; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import jobs
from .session import with_recommended
from .sources.csv import write_csv


def available() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "path"] and name != "load_model"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldcheck", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. compliance_by_region")
    parser.add_argument("path", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", help="reporting date, yyyy-MM-dd")
    parser.add_argument("--location", help="folder for jobs that store tables")
    parser.add_argument("--csv", help="write the result as headed CSV to this new folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.path:
        parser.error("name a job (see --list) and a folder of tables")
    fn = table[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.location and "location" in params:
        kwargs["location"] = args.location
    spark = with_recommended(SparkSession.builder.appName(f"fieldcheck {args.job}")).getOrCreate()
    result = fn(spark, args.path, **kwargs)
    if args.csv:
        write_csv(result, args.csv)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
