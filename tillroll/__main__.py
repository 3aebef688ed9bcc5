"""Run one analysis from the command line and save its result as Parquet.

    python -m tillroll NAME --source DIR --output DIR [--master local[8]]
    python -m tillroll --list
"""

from __future__ import annotations

import argparse
import sys

from tillroll.catalog import ANALYSES


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", nargs="?", help="analysis to run")
    parser.add_argument("--source", help="directory holding <table>.parquet for each table")
    parser.add_argument("--output", help="where to write the result (Parquet); prints a preview when omitted")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted(ANALYSES)))
        return 0
    if args.name not in ANALYSES or not args.source:
        parser.error("give a known analysis name and --source")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tillroll-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = ANALYSES[args.name](spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
