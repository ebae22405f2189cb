"""Command line for the batch jobs.

    python -m ledgerlens refresh --data /exports --as-of 2025-01-01 [--strict]
    python -m ledgerlens build   --data /exports --as-of 2025-01-01
    python -m ledgerlens checks  --data /exports
    python -m ledgerlens export  --data /exports --target /shared/exports/2025-01-01
    python -m ledgerlens query   --root /shared/warehouse [--sql "SELECT ..."]

``--data`` is the folder with users.parquet, bank_transactions.parquet,
app_events.parquet and cards.parquet.  ``refresh --strict`` exits with an
error when a data-quality assertion fails, and so does ``checks``.  ``query``
answers from the marts that the last refresh with the same ``--root`` stored.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans import deliveries, jobs
from ledgerlens.plans.models import DEFAULT_AS_OF
from ledgerlens.session import tune


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("command", choices=["refresh", "build", "checks", "export", "query"])
    parser.add_argument("--data")
    parser.add_argument("--root", help="folder of the stored tables; by default below spark.checkpoint.dir")
    parser.add_argument("--sql", default=deliveries.PLAN_OVERVIEW_SQL)
    parser.add_argument("--as-of", default=str(DEFAULT_AS_OF))
    parser.add_argument("--target")
    parser.add_argument("--strict", action="store_true")
    args = parser.parse_args(argv)
    if args.command != "query" and not args.data:
        parser.error("--data is required")

    spark = SparkSession.builder.appName(f"ledgerlens-{args.command}").getOrCreate()
    tune(spark)
    if args.command == "refresh":
        result = jobs.refresh_marts(spark, args.data, args.as_of, fail_on_check_failure=args.strict, root=args.root)
    elif args.command == "query":
        result = jobs.query_stored_marts(spark, args.root, args.sql)
    elif args.command == "build":
        result = jobs.build_marts(spark, args.data, args.as_of)
    elif args.command == "checks":
        result = jobs.run_quality_checks(spark, args.data, args.as_of).persist()
    else:
        result = jobs.export_marts_csv(spark, args.data, args.as_of, args.target)
    result.show(100, truncate=False)
    failed = args.command == "checks" and not result.filter("NOT passed").isEmpty()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
