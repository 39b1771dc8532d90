"""Load jobs: monthly trip files and the zone lookup into tables and data sets.

A month is loaded as one Spark plan: scan the gzip CSV (one task per file),
number its lines in file order, convert by declared type, and write.  A
multi-month load (backfill, refresh) loads several months at a time, each on its
own: its partition is replaced as a whole, and only then is the month recorded as
loaded.  The loader's ``chunksize`` never changes the rows; it
sets the chunk numbering of load reports and the JDBC batch size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import (
    file_month, integer_value, null_if_token, with_constant)
from tripflow.functions.trip_schema import (
    DEFAULT_CHUNKSIZE, DEFAULT_MONTH, DEFAULT_TARGET_TABLE, DEFAULT_YEAR, NEWER_COLUMN_TYPES,
    TRIP_DECLARED_TYPES, TRIP_FILE_COLUMNS, TRIP_TIMESTAMP_COLUMNS, ZONE_TABLE, check_month,
    monthly_file_path)
from tripflow.operators.profile import (
    chunk_counts_from_index, chunk_counts_from_total, ddl_preview)
from tripflow.operators.row_index import add_row_index
from tripflow.session import new_work_dir
from tripflow.sinks.jdbc import JdbcTarget, replace_jdbc_table
from tripflow.sinks.tables import (
    append_table, create_empty_table, create_table_as, put_in_place, replace_table, stage_table, write_parquet)
from tripflow.sources.csv_files import (
    EXTRA_COL, NUMBER_TEXT, csv_header, read_csv_inferred, read_csv_text, read_csv_typed)

MONTH_FILE_GLOB = "yellow_tripdata_*-*.csv.gz"
# Each append costs a job, so a chunked load makes no more of them, however many chunks it has.
MAX_APPENDS = 64


def _check_chunksize(chunksize: int) -> int:
    if not isinstance(chunksize, int) or chunksize < 1:
        raise ValueError(f"chunksize must be a positive integer, got {chunksize!r}")
    return chunksize


def month_frame(spark: SparkSession, feed_dir: str, year: int, month: int,
                spread: bool | None = None) -> DataFrame:
    """Typed trips of one monthly file with its file-order ``index`` first."""
    return read_csv_typed(spark, monthly_file_path(feed_dir, year, check_month(month)),
                          spread=spread)


def months_frame(spark: SparkSession, paths: Sequence[str], spread: bool | None = None) -> DataFrame:
    """Typed trips of several monthly files, each with file_month and its own index.

    Every column of a trip file is there and has the same type whatever the files
    hold, NULL where a file lacks it, so that months loaded apart fit together.
    """
    df = read_csv_typed(spark, list(paths), file_name_col="_file", extra_types=NEWER_COLUMN_TYPES,
                        spread=spread)
    types = TRIP_DECLARED_TYPES | NEWER_COLUMN_TYPES
    trip_columns = [F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in TRIP_FILE_COLUMNS]
    others = [c for c in df.columns if c not in ("_file", "index", *TRIP_FILE_COLUMNS)]
    return df.select(file_month("_file").alias("file_month"), "index", *trip_columns, *others)


# ------------------------------------------------------------- one month
def ingest_month(spark: SparkSession, feed_dir: str, year: int = DEFAULT_YEAR,
                 month: int = DEFAULT_MONTH, target_table: str = DEFAULT_TARGET_TABLE,
                 chunksize: int = DEFAULT_CHUNKSIZE) -> DataFrame:
    """Replace ``target_table`` with one month's typed trips and return it read back.

    The file is chosen from the year and zero-padded month; a month outside
    1..12 or a missing file is an error.  An unreadable value fails the load
    before the old table is dropped.
    """
    _check_chunksize(chunksize)
    return replace_table(month_frame(spark, feed_dir, year, month), target_table)


def create_month_table(spark: SparkSession, feed_dir: str, year: int, month: int,
                       table: str) -> DataFrame:
    """Create and fill ``table`` from one month's typed trips; error if it exists."""
    return create_table_as(month_frame(spark, feed_dir, year, month), table)


def append_months(spark: SparkSession, feed_dir: str, months: Iterable[tuple[int, int]],
                  table: str) -> DataFrame:
    """Append each listed (year, month) file to ``table`` by column name, in list order.

    The table is created by the first append if absent; rows already there
    stay, with NULL in columns that only later files have; a month listed twice is
    appended twice.  All files are read and appended in one job.
    """
    frames = [months_frame(spark, [monthly_file_path(feed_dir, y, check_month(m))]).drop("file_month")
              for y, m in months]
    if not frames:
        raise ValueError("no months to append")
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    return append_table(union, table, add_columns=True)


def ingest_lookup(spark: SparkSession, zone_file: str, table: str = ZONE_TABLE) -> DataFrame:
    """Replace ``table`` with the zone lookup CSV, types inferred, null tokens NULL, no index."""
    return replace_table(read_csv_inferred(spark, zone_file), table)


def run_ingest(spark: SparkSession, feed_dir: str, zone_file: str, database: str = "ny_taxi",
               year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
               target_table: str = DEFAULT_TARGET_TABLE,
               chunksize: int = DEFAULT_CHUNKSIZE) -> DataFrame:
    """Load one month, then the zone lookup, into ``database``; report row counts.

    If the month load fails the zone load does not run.  Returns
    ``(table_name, n_rows)`` for both tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    trips = ingest_month(spark, feed_dir, year, month, f"{database}.{target_table}", chunksize)
    zones = ingest_lookup(spark, zone_file, f"{database}.{ZONE_TABLE}")
    return trips.agg(F.lit(target_table).alias("table_name"), F.count(F.lit(1)).alias("n_rows")
                     ).unionByName(zones.agg(F.lit(ZONE_TABLE).alias("table_name"),
                                             F.count(F.lit(1)).alias("n_rows")))


def notebook_chunked_load(spark: SparkSession, feed_dir: str, year: int, month: int,
                          target_table: str = DEFAULT_TARGET_TABLE,
                          chunksize: int = DEFAULT_CHUNKSIZE) -> DataFrame:
    """Load a month as the exploratory notebook does and report rows per chunk.

    The month is converted once and set aside.  The empty target is created from its
    schema, then the chunks (consecutive runs of ``chunksize`` lines) are appended in
    order, ``index`` continuing across them.  Up to ``MAX_APPENDS`` chunks have an
    append each; of more chunks, each append adds the next few, whole and in order.
    :func:`ingest_month` loads the same rows in one write.
    """
    _check_chunksize(chunksize)
    typed = month_frame(spark, feed_dir, year, month)
    n_chunks = -(-typed.count() // chunksize)
    chunks_each = max(1, -(-n_chunks // MAX_APPENDS))
    staged = new_work_dir(spark, "chunks") + "/rows"
    typed = typed.withColumn("_append", F.floor(F.col("index") / (chunksize * chunks_each)))
    write_parquet(typed, staged, partition_by=["_append"])
    chunks = spark.read.schema(typed.schema).parquet(staged)
    loaded = create_empty_table(chunks.drop("_append"), target_table)
    for i in range(-(-n_chunks // chunks_each)):
        loaded = append_table(chunks.where(F.col("_append") == i).drop("_append").sortWithinPartitions("index"), target_table)
    return chunk_counts_from_index(loaded, chunksize)


def chunk_counts(spark: SparkSession, feed_dir: str, year: int, month: int,
                 chunksize: int = DEFAULT_CHUNKSIZE) -> DataFrame:
    """Rows per chunk of one monthly file, from a count of its data lines (nothing loaded)."""
    _check_chunksize(chunksize)
    path = monthly_file_path(feed_dir, year, check_month(month))
    return chunk_counts_from_total(spark, read_csv_text(spark, path).count(), chunksize)


def table_ddl_preview(spark: SparkSession, feed_dir: str, year: int, month: int) -> DataFrame:
    """CREATE TABLE columns the loader would issue for a month's typed frame (no index)."""
    return ddl_preview(month_frame(spark, feed_dir, year, month, spread=False))


def load_month_to_database(spark: SparkSession, feed_dir: str, target: JdbcTarget,
                           year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                           target_table: str = DEFAULT_TARGET_TABLE,
                           chunksize: int = DEFAULT_CHUNKSIZE) -> DataFrame:
    """Replace a database table with one month's typed trips (index first), read back.

    ``chunksize`` is the insert batch size.  See :mod:`tripflow.sinks.jdbc`.
    """
    _check_chunksize(chunksize)
    return replace_jdbc_table(month_frame(spark, feed_dir, year, month), target, target_table,
                              batchsize=chunksize)


def run_ingest_to_database(spark: SparkSession, feed_dir: str, zone_file: str, target: JdbcTarget,
                           year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                           target_table: str = DEFAULT_TARGET_TABLE,
                           chunksize: int = DEFAULT_CHUNKSIZE) -> DataFrame:
    """The loader command against a database: month, then zones; row counts per table.

    If the month load fails the zone load does not run.
    """
    trips = load_month_to_database(spark, feed_dir, target, year, month, target_table, chunksize)
    zones = replace_jdbc_table(read_csv_inferred(spark, zone_file), target, ZONE_TABLE,
                               batchsize=chunksize, key="LocationID")
    return trips.agg(F.lit(target_table).alias("table_name"), F.count(F.lit(1)).alias("n_rows")
                     ).unionByName(zones.agg(F.lit(ZONE_TABLE).alias("table_name"),
                                             F.count(F.lit(1)).alias("n_rows")))


# ----------------------------------------------------- many months
def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Inclusive list of (year, month) from ``first`` to ``last``."""
    (y, m), (ly, lm) = first, last
    check_month(m)
    check_month(lm)
    out = []
    while (y, m) <= (ly, lm):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def load_month_files(spark: SparkSession, files: Sequence[tuple[str, str]], dest: str,
                     months_at_once: int = 8, on_loaded: Callable[[str], None] | None = None,
                     change: Callable[[str, DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions of the given (file_month, path) files in the Parquet data set ``dest``.

    All files must exist, which is checked before anything is written.  A month's
    old rows stay until its new ones are complete; a file without lines empties its
    month.  ``on_loaded`` is called with each month after its commit, one at a time,
    and ``change`` may alter a month's rows.
    """
    if not files:
        return
    # Listing a missing file is an error.
    spark.read.format("binaryFile").load([path for _, path in files])
    one_at_a_time = Lock()

    def load(file: tuple[str, str]) -> None:
        month, path = file
        rows = months_frame(spark, [path])
        if change is not None:
            rows = change(month, rows)
        written = Observation()
        write_parquet(rows.observe(written, F.count(F.lit(1)).alias("n_rows")), dest,
                      partition_by=["file_month"], only_new_partitions=True)
        if not written.get.get("n_rows"):
            write_parquet(rows.drop("file_month"), f"{dest}/file_month={month}")
        if on_loaded is not None:
            with one_at_a_time:
                on_loaded(month)

    with ThreadPoolExecutor(max_workers=min(months_at_once, len(files))) as pool:
        list(pool.map(load, files))


def write_months(spark: SparkSession, feed_dir: str, months: Sequence[tuple[int, int]], dest: str,
                 months_at_once: int = 8, on_loaded: Callable[[str], None] | None = None) -> None:
    """Replace exactly the given months' partitions of the Parquet data set ``dest``."""
    files = [(f"{y:04d}-{m:02d}", monthly_file_path(feed_dir, y, m)) for y, m in months]
    load_month_files(spark, files, dest, months_at_once, on_loaded)


def read_month_partitioned(spark: SparkSession, dest: str) -> DataFrame:
    """A file_month-partitioned trips data set with file_month and index first."""
    df = spark.read.option("mergeSchema", "true").parquet(dest)
    lead = ["file_month", "index"]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def backfill_months(spark: SparkSession, feed_dir: str, first: tuple[int, int],
                    last: tuple[int, int], dest: str) -> DataFrame:
    """Load a range of months into a file_month-partitioned data set; other months stay."""
    write_months(spark, feed_dir, month_range(first, last), dest)
    return read_month_partitioned(spark, dest)


def convert_feed_to_parquet(spark: SparkSession, feed_dir: str, dest: str) -> DataFrame:
    """Convert every monthly file of a feed folder into one data set partitioned by month.

    A second run overwrites the whole data set.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", MONTH_FILE_GLOB)
               .load(feed_dir).select("path"))
    paths = sorted(r.path for r in listing.collect())
    if not paths:
        raise ValueError(f"no monthly files in {feed_dir}")
    write_parquet(months_frame(spark, paths), dest, partition_by=["file_month"])
    return read_month_partitioned(spark, dest)


def _read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _add_to_log(spark: SparkSession, log_path: str, schema: str, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(log_path)


def resume_backfill(spark: SparkSession, feed_dir: str, first: tuple[int, int],
                    last: tuple[int, int], dest: str, log_path: str,
                    months_at_once: int = 8) -> DataFrame:
    """Backfill that can be stopped and restarted with the same parameters.

    Months already recorded in the completion log are skipped.  Each other month
    is recorded as soon as its partition is committed, so a restart replaces a
    half-written month whole.  Returns each month of the range with the rows that
    the data set holds for it, 0 for a month whose file has no lines.
    """
    months = month_range(first, last)
    keys = [f"{y:04d}-{m:02d}" for y, m in months]
    log_schema = "file_month string, committed_at timestamp"
    done = {r.file_month for r in _read_log(spark, log_path, log_schema)
            .where(F.col("file_month").isin(keys)).select("file_month").distinct().collect()}
    write_months(spark, feed_dir, [ym for ym, k in zip(months, keys) if k not in done], dest, months_at_once,
                 lambda month: _add_to_log(spark, log_path, log_schema, (month, dt.datetime.now())))
    held = read_month_partitioned(spark, dest).groupBy("file_month").agg(F.count(F.lit(1)).alias("n_rows"))
    return (spark.createDataFrame([(k,) for k in keys], "file_month string").join(held, "file_month", "left")
            .na.fill(0, ["n_rows"]))


def available_months(spark: SparkSession, feed_dir: str) -> DataFrame:
    """file_month of every monthly file present in a feed folder (listing only)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", MONTH_FILE_GLOB)
            .load(feed_dir).select(file_month(F.regexp_extract("path", r"([^/]*)$", 1))
                                   .alias("file_month")).distinct())


def refresh_plan(manifest: DataFrame, files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Action per listed month: missing_file, load, reload or skip.

    The latest listing of a month is its greatest published_at (ties: larger
    url); ``files`` holds the months with a file; ``load_log`` holds
    (file_month, published_at) of earlier loads.
    """
    latest = manifest.groupBy(
        F.format_string("%04d-%02d", "year", "month").alias("file_month")
    ).agg(F.max(F.struct(F.col("published_at").cast("timestamp_ntz").alias("p"), "url")).alias("l"))
    latest = latest.select("file_month", F.col("l.p").alias("latest_published_at"))
    logged = load_log.groupBy("file_month").agg(
        F.max(F.col("published_at").cast("timestamp_ntz")).alias("_loaded_at"))
    have = files.select(F.col("file_month").alias("_have")).distinct()
    j = latest.join(have, latest["file_month"] == have["_have"], "left").join(
        logged, "file_month", "left")
    action = (F.when(F.col("_have").isNull(), "missing_file")
              .when(F.col("_loaded_at").isNull(), "load")
              .when(F.col("_loaded_at") < F.col("latest_published_at"), "reload")
              .otherwise("skip"))
    return j.select("file_month", "latest_published_at", action.alias("action"))


def refresh_republished_months(spark: SparkSession, manifest: DataFrame, feed_dir: str,
                               dest: str, log_path: str) -> DataFrame:
    """Load new months and reload republished ones; returns each listed month's action.

    The plan is computed against the load log first; each month to (re)load is
    then written, and logged once it is committed.
    """
    log_schema = "file_month string, published_at timestamp_ntz"
    plan = refresh_plan(manifest, available_months(spark, feed_dir),
                        _read_log(spark, log_path, log_schema)).checkpoint(eager=True)
    published = {r.file_month: r.latest_published_at for r in
                 plan.where(F.col("action").isin("load", "reload")).orderBy("file_month").collect()}
    write_months(spark, feed_dir, [(int(m[:4]), int(m[5:])) for m in published], dest,
                 on_loaded=lambda month: _add_to_log(spark, log_path, log_schema, (month, published[month])))
    return plan


# -------------------------------------------------- scheduled requests
def plan_load_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Status of each load request: run, superseded or rejected (with a reason)."""
    r = requests.select(
        "request_id", "requested_at", "year", "month",
        F.coalesce("target_table", F.lit(DEFAULT_TARGET_TABLE)).alias("target_table"),
        F.coalesce("chunksize", F.lit(DEFAULT_CHUNKSIZE)).cast("bigint").alias("chunksize"),
        F.format_string("%04d-%02d", "year", "month").alias("_fm"))
    have = files.select(F.col("file_month").alias("_have")).distinct()
    r = r.join(have, r["_fm"] == have["_have"], "left")
    reason = (F.when(~F.col("month").between(1, 12), "bad_month")
              .when(F.col("chunksize") < 1, "bad_chunksize")
              .when(F.col("_have").isNull(), "no_file"))
    r = r.withColumn("reason", reason)
    latest = Window.partitionBy("target_table", "year", "month", F.col("reason").isNull()).orderBy(
        F.desc("requested_at"), F.desc("request_id"))
    status = (F.when(F.col("reason").isNotNull(), "rejected")
              .when(F.row_number().over(latest) == 1, "run").otherwise("superseded"))
    return r.select("request_id", status.alias("status"), "reason", "target_table", "chunksize",
                    "requested_at", "year", "month")


def run_load_requests(spark: SparkSession, requests: DataFrame, feed_dir: str,
                      database: str | None = None, runs_at_once: int = 8) -> DataFrame:
    """Run scheduled load requests and return one status row per request.

    Runs replace their tables in requested_at order, as ingest_month does, so each
    target ends holding the month of its last run.  Every run is executed, also if a
    later one replaces its table, so that a bad file is noticed.  Several runs prepare
    their rows at a time, and runs of the same month share one reading of its file.
    """
    plan = plan_load_requests(requests, available_months(spark, feed_dir)).checkpoint(eager=True)
    runs = [((int(r.year), int(r.month)), f"{database}.{r.target_table}" if database else r.target_table)
            for r in plan.where(F.col("status") == "run").orderBy("requested_at", "request_id").collect()]
    with ThreadPoolExecutor(max_workers=runs_at_once) as pool:
        # Months are read before any run is prepared, so no run waits for a month that has no thread.
        months = {month: pool.submit(month_frame, spark, feed_dir, *month) for month in dict(runs)}
        staged = [pool.submit(lambda month, table: stage_table(months[month].result(), table), *run) for run in runs]
        try:
            for done, (_, table) in enumerate(runs):
                put_in_place(spark, staged[done].result(), table)
        except Exception:
            for rest in staged[done + 1:]:
                if not rest.cancel() and rest.exception() is None:
                    spark.sql(f"DROP TABLE {rest.result()}")
            raise
    return plan.select("request_id", "status", "reason", "target_table", "chunksize")


# ---------------------------------------------------------- validation
_INTEGER_TYPES = {c for c, t in TRIP_DECLARED_TYPES.items() if t == "bigint"}
_DOUBLE_TYPES = {c for c, t in TRIP_DECLARED_TYPES.items() if t == "double"}
_TS_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def validate_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Every field of a trip file that cannot be read as its declared type.

    One row per bad field: line_index (0-based data line), column_name and
    raw_value.  A line with more fields than the header gives column
    ``_extra`` with the surplus text.  Nothing is written.
    """
    header = csv_header(spark, path)
    text = read_csv_text(spark, path, header=header, with_position=True,
                         corrupt_col="_corrupt_record")
    text = add_row_index(text, "line_index")
    checks = []
    for c in header:
        raw = F.col(c)
        v = null_if_token(raw)
        if c in _INTEGER_TYPES:
            bad = v.isNotNull() & integer_value(v).isNull()
        elif c in _DOUBLE_TYPES:
            bad = v.isNotNull() & (~v.rlike(NUMBER_TEXT) | v.try_cast("double").isNull())
        elif c in TRIP_TIMESTAMP_COLUMNS:
            bad = v.isNotNull() & (~v.rlike(_TS_TEXT) | v.try_cast("timestamp_ntz").isNull())
        else:
            continue
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), raw.alias("raw_value"))))
    surplus_pattern = r'^(?:(?:"(?:[^"]|"")*"|[^,"]*),){%d}(.*)$' % len(header)
    surplus = F.when(F.col("_corrupt_record").isNull(), F.col(EXTRA_COL)).otherwise(
        F.regexp_extract(F.col("_corrupt_record"), surplus_pattern, 1))
    checks.append(F.when(F.col(EXTRA_COL).isNotNull(), F.struct(
        F.lit("_extra").alias("column_name"), surplus.alias("raw_value"))))
    found = text.select("line_index", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("b"))
    return found.select("line_index", "b.column_name", "b.raw_value")


# ------------------------------------------------------------- export
def stamp_and_export(df: DataFrame, month: int, dest: str) -> DataFrame:
    """Add a bigint ``month`` column and overwrite the Parquet destination with it."""
    check_month(month)
    write_parquet(with_constant(df, "month", month), dest)
    return df.sparkSession.read.parquet(dest)


