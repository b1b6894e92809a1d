"""Run one job from the command line and write its result.

    python -m creditlake list
    python -m creditlake run clean_loans --data s3a://bucket/loans --out s3a://bucket/clean

Under spark-submit the session takes the cluster's settings. The output path
must not exist yet: results are written with Spark's default error-if-exists
mode, so no earlier data is ever replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from creditlake.plans import cleaning, decisions, features, ingest, messages, monitoring, profiling, reports, sampling
from creditlake.plans import scoring, study, training
from creditlake.streaming import jobs as stream_jobs
from creditlake.streaming import volume

JOB_MODULES = [
    profiling,
    cleaning,
    features,
    sampling,
    ingest,
    messages,
    scoring,
    training,
    study,
    reports,
    monitoring,
    decisions,
    stream_jobs,
    volume,
]


# Readers shared by the jobs rather than jobs of their own.
HELPERS = {"loans", "decoded_events", "scored_labelled", "saved_serving_model"}


def available_jobs() -> dict[str, Callable]:
    """Public functions of the job modules that take (spark, data_dir) and optional settings."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in HELPERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m creditlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output path; must not exist yet")
    run.add_argument("--model", help="path of the saved model that the job saves or applies")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    settings = {"model_path": args.model} if args.model else {}
    if not settings.keys() <= inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} neither saves nor applies a model")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"creditlake-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data, **settings).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
