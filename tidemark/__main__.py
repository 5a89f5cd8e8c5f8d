"""Run one job from the command line.

    python -m tidemark JOB INPUT_FOLDER [--show N] [--output PATH]

JOB is the name of a job in :mod:`tidemark.plans` (for example
``cdc_silver_customers`` or ``trips_gold_hourly``).  The result is shown, or
written as Parquet to ``--output``.  ``validate_mirror`` ends with status 1
when the mirror drifted from its source.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import cdc, cycle, feed, health, logs, repair, retention, streams, trips

MODULES = (cdc, trips, health, logs, streams, cycle, repair, retention, feed)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder of input tables (<name>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if args.job == "validate_mirror":
        try:
            health.gate(result)
        except health.MirrorDriftError as error:
            print(error, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
