"""Run one job from the command line and save its result.

    spark-submit --py-files debitflow.zip debitflow/__main__.py <job> <data_dir> <output_dir> [--format parquet|csv|json]
    python -m debitflow --list

A job is any public function of the `debitflow.plans` modules taking
(spark, data_dir); its result is written to <output_dir> (replacing it).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

import debitflow.plans as plans_pkg


def available_jobs() -> dict[str, Callable]:
    """Job name -> function, found in the plans modules."""
    jobs: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"{plans_pkg.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="debitflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"debitflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output_dir)
    return 0
