"""Run one job from the command line and write its result as parquet.

    spark-submit --py-files tickline.zip tickline/__main__.py steady_growth_screen s3a://bucket/tables s3a://bucket/out/screen
    python -m tickline hourly_bars /data/tables /data/out/hourly --set spark.sql.shuffle.partitions=64

Jobs are the functions of ``tickline.plans`` that take ``(spark, tables_dir)``;
``--list`` prints their names. Keyword parameters can be passed as
``--param as_of=2024-03-01``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickline.plans import analytics, bars, io, jobs, quality, quotes, repairs, screens, streams, upkeep

_MODULES = (screens, bars, quality, quotes, io, jobs, upkeep, repairs, streams, analytics)


def available_jobs() -> dict:
    """Job name -> function, for every public ``(spark, tables_dir, ...)`` function of the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def job_parameters(job, given: list[str]) -> dict:
    """``name=value`` texts as the job's keyword arguments; where its default is a number, the value becomes one too."""
    known, found = inspect.signature(job).parameters, {}
    for text in given:
        name, _, value = text.partition("=")
        default = known[name].default if name in known else None
        found[name] = type(default)(value) if type(default) in (int, float) else value
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tickline", description="Run a tickline job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--set", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tickline-{args.job}")
    for setting in args.set:
        key, _, value = setting.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **job_parameters(registry[args.job], args.param))
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
