"""Run one job from the command line, for example with spark-submit:

    spark-submit -m vitrine sales_by_category /data/staging --output /data/reports/sales_by_category

Without ``--output`` the result is printed. With ``--published`` reports read the warehouse that
``build_warehouse`` last published from the folder, instead of building it. The staging folder holds the staged exports as
Parquet (``stg_customers.parquet`` and so on).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vitrine import jobs


def available_jobs() -> dict[str, object]:
    """Jobs of :mod:`vitrine.jobs` that take a session and a staging folder, by name."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if callable(fn)
        and not name.startswith("_")
        and name not in {"staging", "warehouse", "published_root", "open_published"}
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, and print or store its result."""
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="vitrine", description="Run a retail warehouse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("staging", help="folder of staged exports (Parquet)")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--published", action="store_true", help="read the published warehouse, don't build one")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    if args.published:
        jobs.open_published(spark, args.staging)
    result = known[args.job](spark, args.staging)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
