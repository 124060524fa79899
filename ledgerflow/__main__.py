"""Run one report job from the command line.

    python -m ledgerflow collection_tracker <source folder> --date 2016-08-15
    spark-submit --py-files ledgerflow.zip --conf spark.checkpoint.dir=<shared folder> \
        ledgerflow/__main__.py monthly_plan <source folder> --date 2016-08-15

The job stores its report in the report store under spark.checkpoint.dir and
prints how many rows it produced.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from ledgerflow.plans import jobs

RUNNABLE = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run one report job.")
    parser.add_argument("job", choices=sorted(RUNNABLE))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for every source table")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="report date (as_of or day) of the job")
    args = parser.parse_args(argv)

    job = RUNNABLE[args.job]
    kwargs = {}
    if args.date is not None:
        params = [p for p in inspect.signature(job).parameters if p in ("as_of", "day")]
        if not params:
            parser.error(f"{args.job} takes no date")
        kwargs[params[0]] = args.date
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    rows = job(spark, args.source_dir, **kwargs).count()
    print(f"{args.job}: {rows} rows")


if __name__ == "__main__":
    main()
