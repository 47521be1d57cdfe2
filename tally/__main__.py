"""Runs one job over a folder of stored tables and writes its result.

    python -m tally <job> <tables_dir> <output_dir> [--format parquet|csv|json] [--store DIR]
    python -m tally --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tally.plans import JOBS
from tally.session import configure
from tally.sources.store import CONF_STORE


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--store", help="folder that keeps what loads write, for later loads and queries")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in JOBS:
        parser.print_help()
        return 2
    spark = SparkSession.builder.appName(f"tally-{args.job}").getOrCreate()
    configure(spark)
    if args.store:
        spark.conf.set(CONF_STORE, args.store)
    result = JOBS[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
