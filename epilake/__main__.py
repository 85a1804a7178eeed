"""Run one job from the command line.

    python -m epilake epilake.plans.forecasting:arima_forecast_by_state /data/tables
    python -m epilake plans.series_jobs:national_daily_totals /data/tables --write /out/nat

The job is named as ``module:function`` (the ``epilake.`` prefix may be
left out) and must take ``(spark, folder)``. Without ``--write`` the first
rows are shown; with it the whole result is written as Parquet to a folder
that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib


def _resolve(name: str):
    module, _, func = name.partition(":")
    if not func:
        raise SystemExit("name the job as module:function")
    if not module.startswith("epilake"):
        module = f"epilake.{module}"
    return getattr(importlib.import_module(module), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m epilake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function taking (spark, folder)")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"epilake {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = _resolve(args.job)(spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
