"""Command line: ``python -m tripflow <command> ...`` (or through spark-submit).

Commands:

* ``ingest``: load one month of trips, then the zone lookup, and print each
  table's row count.  Without connection settings the tables go to a Spark
  database; with ``--pg-user`` they go to a database over JDBC.
* ``export``: add a month column to a Parquet table and write it as Parquet.
* ``list-files``: print the name and text of each file of a folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripflow.functions.trip_schema import (
    DEFAULT_CHUNKSIZE, DEFAULT_MONTH, DEFAULT_TARGET_TABLE, DEFAULT_YEAR)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripflow", description="Taxi-trip feed loader on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="load one month and the zone lookup")
    ing.add_argument("--feed", required=True, help="folder of yellow_tripdata_YYYY-MM.csv.gz files")
    ing.add_argument("--zones", required=True, help="zone lookup CSV file")
    ing.add_argument("--year", type=int, default=DEFAULT_YEAR)
    ing.add_argument("--month", type=int, default=DEFAULT_MONTH)
    ing.add_argument("--target-table", default=DEFAULT_TARGET_TABLE)
    ing.add_argument("--chunksize", type=int, default=DEFAULT_CHUNKSIZE)
    ing.add_argument("--pg-db", default="ny_taxi", help="database (Spark database or JDBC)")
    ing.add_argument("--pg-user", help="database user; enables the JDBC target")
    ing.add_argument("--pg-pass", help="database password (required with --pg-user)")
    ing.add_argument("--pg-host", default="localhost")
    ing.add_argument("--pg-port", type=int, default=5432)

    exp = sub.add_parser("export", help="add a month column and write Parquet")
    exp.add_argument("--input", required=True, help="Parquet table to read")
    exp.add_argument("--output", required=True, help="Parquet destination (overwritten)")
    exp.add_argument("month", type=int)

    ls = sub.add_parser("list-files", help="name and text of each file of a folder")
    ls.add_argument("folder")
    ls.add_argument("--exclude", action="append", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripflow-{args.command}").getOrCreate()
    if args.command == "ingest":
        from tripflow.plans import loads
        if args.pg_user:
            if args.pg_pass is None:
                raise SystemExit("--pg-pass is required with --pg-user")
            from tripflow.sinks.jdbc import JdbcTarget
            target = JdbcTarget(args.pg_user, args.pg_pass, args.pg_host, args.pg_port, args.pg_db)
            result = loads.run_ingest_to_database(spark, args.feed, args.zones, target, args.year,
                                                  args.month, args.target_table, args.chunksize)
        else:
            result = loads.run_ingest(spark, args.feed, args.zones, args.pg_db, args.year,
                                      args.month, args.target_table, args.chunksize)
        for row in result.collect():
            print(f"{row.table_name}\t{row.n_rows}")
    elif args.command == "export":
        from tripflow.plans.loads import stamp_and_export
        out = stamp_and_export(spark.read.parquet(args.input), args.month, args.output)
        out.show(5)
    elif args.command == "list-files":
        from tripflow.sources.text_files import directory_text_scan
        exclude = tuple(args.exclude) if args.exclude else ("list_files.py",)
        for row in directory_text_scan(spark, args.folder, exclude).orderBy("name").toLocalIterator():
            print(f"  - {row.name}")
            print(f"    Content: {row.content}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
