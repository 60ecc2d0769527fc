"""Run the daily refresh from the command line.

    python -m tackroom --exports s3://bucket/exports --format csv \\
        --categories s3://bucket/ref/category_list.parquet --lake s3://bucket/lake --source csv

or `python -m tackroom ...` with a local Spark. Prints one line per model with its
row count and the gate verdict; the exit code is 0 when the gate passed, else 1.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tackroom.plans.refresh import current_run_time, refresh_lakehouse
from tackroom.sources.exports import load_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tackroom", description="Daily full refresh of the commerce lakehouse.")
    parser.add_argument("--exports", required=True, help="folder holding one export file per entity")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--categories", required=True, help="Parquet table of accepted categories")
    parser.add_argument("--lake", required=True, help="lake root for raw, clean, quarantine and runs")
    parser.add_argument("--source", default="csv", help="source name stamped into _source")
    parser.add_argument("--run-time", help="ISO-8601 run time (default: now, UTC)")
    parser.add_argument("--database", help="catalog database to publish into")
    args = parser.parse_args(argv)

    run_time = datetime.fromisoformat(args.run_time) if args.run_time else current_run_time()
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    spark = SparkSession.builder.appName("tackroom-refresh").getOrCreate()
    exports = load_source(spark, args.format, directory=args.exports)
    categories = spark.read.parquet(args.categories)
    result = refresh_lakehouse(
        spark, exports, categories, args.lake, args.source, run_time, database=args.database
    ).collect()
    for row in result:
        print(f"{row.table_name}\t{row.row_count}\tpassed={row.passed}")
    return 0 if result and result[0].passed else 1


if __name__ == "__main__":
    sys.exit(main())
