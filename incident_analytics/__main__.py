"""Run one job and write its result as Parquet.

    spark-submit --py-files incident_analytics.zip -m incident_analytics JOB FOLDER OUTPUT
    python -m incident_analytics JOB FOLDER OUTPUT

JOB is the name of a job in ``incident_analytics.plans.stop_jobs`` or
``incident_analytics.plans.line_jobs``; FOLDER holds the tables; OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from incident_analytics.plans import line_jobs, stop_jobs
from incident_analytics.sources.export_text import import_export_files


def jobs() -> dict[str, object]:
    """Public job functions by name."""
    found = {}
    for module in (stop_jobs, line_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="incident_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--text", action="store_true",
                        help="FOLDER holds raw export text files; for jobs over export lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"incident-analytics-{args.job}").getOrCreate()
    folder = import_export_files(spark, args.folder) if args.text else args.folder
    known[args.job](spark, folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
