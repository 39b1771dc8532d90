"""Trip files loaded only if their download matches the published size and checksum."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import normalize_nulls, strict_cast
from tripflow.functions.trip_schema import (
    NEWER_COLUMN_TYPES, TRIP_DECLARED_TYPES, TRIP_FILE_COLUMNS, TRIP_TIMESTAMP_COLUMNS)
from tripflow.session import bounded_broadcast, checkpoint_root, new_work_dir
from tripflow.sinks.tables import write_parquet
from tripflow.sources.tables import read_table

LINES_PER_BATCH = 20_000


def check_downloads(downloads: DataFrame) -> DataFrame:
    """url, file_name, published_at and ``fault``: why a download can't be trusted, or NULL."""
    fault = (F.when(F.col("body").isNull(), "nothing came")
             .when(F.col("n_bytes").isNull() | F.col("sha256").isNull(), "no published size or checksum")
             .when(F.octet_length("body") != F.col("n_bytes"), "another size")
             .when(F.sha2("body", 256) != F.lower("sha256"), "another checksum"))
    return downloads.select("url", "file_name", "published_at", fault.alias("fault"))


def trip_lines(files: DataFrame) -> DataFrame:
    """file_name, index and the trip columns, as text, of CSV files given as file_name and body.

    Columns are bound by the header's names, in any order; a column that a file
    lacks is NULL, and one that isn't a trip column is left out.  Blank lines
    don't count.  A line with more fields than the header is an error.
    """
    columns = ["file_name", "index", *TRIP_FILE_COLUMNS]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for name, body in zip(batch["file_name"], batch["body"]):
                lines = (line for line in csv.reader(io.StringIO(body.removeprefix("﻿"), newline="")) if line)
                header = next(lines, [])
                rows = []
                for index, line in enumerate(lines):
                    if len(line) > len(header):
                        raise ValueError(f"{name}: line {index} has more fields than the header")
                    rows.append({"file_name": name, "index": index} | dict(zip(header, line)))
                    if len(rows) == LINES_PER_BATCH:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    return files.select("file_name", "body").mapInPandas(
        parse, "file_name string, index bigint, " + ", ".join(f"{c} string" for c in TRIP_FILE_COLUMNS))


def load_verified_files(downloads: DataFrame, dest: str) -> DataFrame:
    """Load the downloads that match their listing, and set the others aside.

    ``downloads`` has url, file_name, published_at, n_bytes, sha256 and the text
    served (body).  A file published more than once is loaded from its last good
    download (ties: larger url).  Trips go to ``dest``/trips, with file_name and
    the line's index; downloads that aren't good go to ``dest``/quarantine, with
    their fault.  A second run writes the same tables.  Returns the trips.

    Downloads are checked where they are read; only their names are shuffled.
    """
    spark = downloads.sparkSession
    checkpoint_root(spark)
    checked = check_downloads(downloads).checkpoint()
    wanted = (checked.where(F.col("fault").isNull()).groupBy("file_name")
              .agg(F.max(F.struct("published_at", "url")).alias("last")).select("last.url"))
    text = normalize_nulls(trip_lines(downloads.join(bounded_broadcast(wanted), "url", "left_semi")), TRIP_FILE_COLUMNS)
    types = TRIP_DECLARED_TYPES | NEWER_COLUMN_TYPES | dict.fromkeys(TRIP_TIMESTAMP_COLUMNS, "timestamp_ntz")
    typed = text.select("file_name", "index", *[strict_cast(c, c, types[c]).alias(c) for c in TRIP_FILE_COLUMNS])
    faulty = downloads.join(bounded_broadcast(checked.where(F.col("fault").isNotNull()).select("url", "fault")), "url")
    write_parquet(faulty, f"{dest}/quarantine")
    write_parquet(typed, f"{dest}/trips")
    return spark.read.parquet(f"{dest}/trips")


def load_verified_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the daily files table into a new work folder."""
    return load_verified_files(read_table(spark, tables_dir, "daily_files"), new_work_dir(spark, "verified"))
