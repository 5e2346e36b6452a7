"""Command line: run one job over a feed folder.

    python -m tiermart JOB DATA_DIR [--output PATH] [--show N] [--as-of YYYY-MM-DD]
    spark-submit --py-files tiermart.zip tiermart/__main__.py warehouse_refresh s3://bucket/feeds

JOB is any function of ``tiermart.jobs`` (``warehouse_refresh``, ``report_customers``,
``check_primary_key``, ...). With ``--output`` the result is written there as
Parquet (replacing what is there); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from tiermart import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tiermart", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=_job_names(), metavar="JOB", help="one of: " + ", ".join(_job_names()))
    parser.add_argument("data_dir", help="folder holding the six feeds")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="load date (default 2025-01-01)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tiermart-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of is not None and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    result = job(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
