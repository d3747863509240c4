"""Run one job from the command line (also under ``spark-submit``).

    python -m meterline invoice_run /data/billing --as-of 2025-12-20T12:00:00Z --out /data/out/invoices
    python -m meterline --list

The job's result is written as Parquet to ``--out`` (or counted when no
output is given). Parameters after the tables folder are passed by name:
``--as-of``, ``--month``, ``--tenant-id``, ``--start``, ``--end``,
``--period-start``, ``--period-end``, ``--status``, ``--k``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from meterline.plans import aggregation, billing, ingestion, invoices, reports, streams, tables

MODULES = (ingestion, aggregation, billing, tables, invoices, reports, streams)


def jobs() -> dict:
    """Every public job function: ``(spark, tables_dir, **parameters) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--out", help="write the result here as Parquet")
    for option in ("as-of", "month", "tenant-id", "start", "end", "period-start", "period-end", "status"):
        parser.add_argument(f"--{option}")
    parser.add_argument("--k", type=int)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    for key, value in vars(args).items():
        if key in accepted and value is not None and key not in ("tables_dir",):
            kwargs[key] = value
    spark = SparkSession.builder.appName(f"meterline-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
