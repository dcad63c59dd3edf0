"""Run a named query from the command line.

    python -m distrilytics QUERY TABLES [--show N] [--out PATH --format parquet|csv] [--master URL]

TABLES is the folder holding the tables as ``<name>.parquet`` or a ``jdbc:``
URL. Without ``--out`` the first N rows are shown. ``python -m distrilytics
--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from distrilytics.plans import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m distrilytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the query names")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--mode", default="overwrite")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    queries = catalog.QUERIES
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables:
        parser.error(f"give a query name (see --list) and the tables location; got {args.query!r}")

    from pyspark.sql import SparkSession
    from distrilytics.sources import files

    builder = SparkSession.builder.appName(f"distrilytics {args.query}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = queries[args.query](spark, args.tables)
    if args.out:
        writer = files.write_parquet if args.format == "parquet" else files.write_csv
        writer(result, args.out, args.mode)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
