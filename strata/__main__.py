"""Command-line entry point for the layer jobs, for use with `spark-submit` or `python -m strata`.

    python -m strata full-refresh /data/landing /data/lake
    python -m strata gold /data/landing /data/lake --table-format delta
    python -m strata incremental-silver /data/landing /data/lake

The session comes from `SparkSession.builder.getOrCreate()`, so cluster settings are those given to
`spark-submit`. Each job prints the row counts of the tables it stored and exits non-zero on
failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import incremental, layers


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description="Run a strata layer job.")
    parser.add_argument("job", choices=["bronze", "silver", "gold", "full-refresh", "incremental-silver"])
    parser.add_argument("feed_dir", help="folder holding the landed feed tables as Parquet")
    parser.add_argument("lake_dir", help="folder holding the bronze, silver and gold tables")
    parser.add_argument("--table-format", default="parquet", help="format of gold products and packages")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    try:
        if args.job == "bronze":
            result = layers.bronze_layer(spark, args.feed_dir, args.lake_dir)
        elif args.job == "silver":
            result = layers.silver_layer(spark, args.lake_dir)
        elif args.job == "gold":
            result = layers.gold_layer(spark, args.lake_dir, args.table_format)
        elif args.job == "full-refresh":
            result = layers.full_refresh(spark, args.feed_dir, args.lake_dir, args.table_format)
        else:
            result = incremental.refresh_silver(spark, args.feed_dir, args.lake_dir)
        for row in result.collect():
            print("\t".join(str(v) for v in row))
    except layers.LayerError as err:
        print(f"strata: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
