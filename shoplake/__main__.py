"""Run one named job from the command line, for ``spark-submit`` or a scheduler.

    python -m shoplake <job> <tables_dir> [--out PATH] [--param key=value ...]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. Streaming jobs are started from Python instead, since they take
a streaming DataFrame.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplake.plans import catalog, erasure, jobs, queries, totals


def available() -> dict:
    found = {}
    for module in (queries, jobs, catalog, totals, erasure):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    """Numbers as numbers; anything else (dates included) as text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    names = available()
    parser = argparse.ArgumentParser(prog="python -m shoplake", description="Run one shop job.")
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shoplake-{args.job}").getOrCreate()
    params = {key: _value(text) for key, text in (p.split("=", 1) for p in args.param)}
    result = names[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
