"""Command line: list the jobs, or run one over a folder of extracted tables.

    python -m tierline list
    python -m tierline run nation-monthly-sales /data/extracts --show 20
    python -m tierline run reconcile-orders /data/extracts --output /data/reports/reconcile

A run uses the active Spark session (or creates one with the cluster's defaults).  With
``--output`` the result is written as Parquet to a new folder (an existing one is an
error, never overwritten); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierline.plans.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierline", description="Layered warehouse jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the extracted tables, one Parquet file each")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"tierline {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
