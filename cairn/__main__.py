"""Run a batch job from the command line.

    python -m cairn JOB TABLES_DIR [--out DIR] [--master local[8]]
    spark-submit --py-files cairn.zip run_cairn.py JOB TABLES_DIR --out DIR

The job reads ``TABLES_DIR/<table>.parquet``; its result is written as Parquet
to ``--out`` (or, for jobs that write their own outputs, below it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cairn.plans import joblog, records, sessions, transfer

MODULES = (joblog, records, sessions, transfer)


def jobs() -> dict:
    """Every public job function of the plan modules that takes (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cairn", description="Run a cairn batch job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="folder for the result table")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"cairn-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    fn = available[args.job]
    kwargs = {"out_dir": f"{args.out}/work"} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(f"{args.out}/result")
    else:
        result.show(20, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
