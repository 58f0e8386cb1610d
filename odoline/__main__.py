"""Command line: compute the subscription status table for a run date and publish it.

    python -m odoline --data /data/telematics --as-of 2024-01-01 --db telematics

or ``spark-submit odoline/__main__.py ...`` with the package on the path.  Prints the published
table name and its row count.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from odoline.plans.status import subscription_status
from odoline.sources import publish_dated_table, read_snapshots


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="odoline", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding snapshots.parquet")
    parser.add_argument("--as-of", required=True, type=dt.date.fromisoformat, help="run date, yyyy-mm-dd")
    parser.add_argument("--db", default="telematics", help="database of the published table")
    parser.add_argument("--prefix", default="subscription_status", help="table name before the date")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("odoline-status").config("spark.ui.enabled", "false").getOrCreate()
    status = subscription_status(read_snapshots(spark, args.data), args.as_of)
    published = publish_dated_table(status, args.db, args.prefix, args.as_of).first()
    print(f"{published['table_name']}\t{published['row_count']}")


if __name__ == "__main__":
    main()
