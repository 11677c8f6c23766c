"""Run a named job from the command line.

    python -m barlake leaderboard /data/market --show 10
    spark-submit --py-files barlake.zip barlake/__main__.py gold_table /data/market --out /data/out/gold
    python -m barlake date_range_slice /data/market --param ticker=XQTM --param start=2025-09-01

The job reads the input tables under the folder and either writes its result as
Parquet to ``--out`` (replacing what is there) or prints the first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from barlake import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv=None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="barlake", description="Run a barlake job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. ticker=XQTM or n=5 (repeatable)")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = int(value) if value.isdigit() and key == "n" else (None if value == "" else value)
    spark = SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
