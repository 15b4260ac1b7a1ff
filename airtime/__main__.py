"""Run one named job from the command line and write its result as Parquet.

    python -m airtime detect_changes /data/listings /data/out/changes

The session comes from the environment (``spark-submit`` settings, or a local
session when run directly); set ``spark.checkpoint.dir`` for jobs that keep
state.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from airtime import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in job_names():
            print(f"{name:36s} {getattr(jobs, name).__doc__.strip().splitlines()[0]}")
        return
    parser = argparse.ArgumentParser(prog="airtime", description="Run a named listings job (--list shows them all).")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (Parquet, overwritten)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"airtime-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
