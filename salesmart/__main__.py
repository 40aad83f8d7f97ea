"""Run one job from the command line.

    python -m salesmart <job> <landing_folder> [--out PATH] [--show N]
    python -m salesmart refresh <landing_folder> --warehouse PATH

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (replacing what is there). ``refresh`` loads the landed
files (``<landing_folder>/orders/...`` and so on) that the warehouse at PATH has
not loaded yet and rebuilds its tables.
"""

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from salesmart.jobs import analytics, core, history, quality, storage, streams
from salesmart.plans.pipeline import read_landing_root, refresh_warehouse
from salesmart.plans.warehouse import Warehouse

MODULES = (core, analytics, quality, history, storage, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    return None


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        names += [n for n in dir(module) if find_job(n) is not None and n not in names]
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description="Run a salesmart job.")
    parser.add_argument("job", help="job name, or 'list' to list them")
    parser.add_argument("landing", nargs="?", help="folder holding the raw_* landing tables")
    parser.add_argument("--warehouse", help="folder of the warehouse to refresh")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("salesmart").setLevel(logging.INFO)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job == "refresh":
        if not args.landing or not args.warehouse:
            parser.error("refresh needs a landing folder and --warehouse")
        spark = SparkSession.builder.appName("salesmart-refresh").getOrCreate()
        refresh_warehouse(spark, read_landing_root(spark, args.landing), Warehouse(args.warehouse)).show(truncate=False)
        return 0
    job = find_job(args.job)
    if job is None or not args.landing:
        parser.error(f"unknown job or missing landing folder: {args.job}")
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = job(spark, args.landing)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
