"""Data-quality checks of the trips feed.

Monthly trip files arrive dirty: repeated lines, pickups outside the file's
month, impossible durations, refunds, totals that do not add up, unknown
zone ids, flag values in odd case or with blanks, and columns that older
files lack.  Each check is one aggregation over the trips (or a join with a
small aggregate), combined map-side before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import cents, file_month, month_start
from tripflow.functions.trip_schema import TRIP_AMOUNT_PARTS, TRIP_FILE_COLUMNS
from tripflow.session import bounded_broadcast
from tripflow.sources.tables import read_table
from tripflow.sources.tables import trips as read_trips
from tripflow.sources.tables import zones as read_zones

FM_SQL = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --------------------------------------------------------- bad durations
def bad_duration_trips(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, and trips of zero, negative or over-a-day duration."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(d == p).alias("n_zero"),
        _count_if(d < p).alias("n_negative"),
        _count_if(d > F.timestamp_add("HOUR", F.lit(24), p)).alias("n_over_day"),
    )


BAD_DURATION_TRIPS_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS n_zero,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS n_negative,
       count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) AS n_over_day
FROM trip_records GROUP BY 1
"""


def bad_duration_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_duration_trips(read_trips(spark, tables_dir))


# -------------------------------------------------------- late pickups
def late_pickup_rows(trips: DataFrame, far_days: int = 31) -> DataFrame:
    """Per monthly file: pickups before or after the file's month, and far outliers."""
    start = month_start(file_month("source_file"))
    end = F.timestamp_add("MONTH", F.lit(1), start)
    p = F.col("tpep_pickup_datetime")
    t = trips.select("source_file", p, start.alias("_start"), end.alias("_end"))
    s, e = F.col("_start"), F.col("_end")
    return t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(p < s).alias("n_before"),
        _count_if(p >= e).alias("n_after"),
        _count_if((p < F.timestamp_add("DAY", F.lit(-far_days), s))
                  | (p > F.timestamp_add("DAY", F.lit(far_days), e))).alias("n_far"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
    )


LATE_PICKUP_ROWS_SQL = f"""
WITH t AS (SELECT source_file, tpep_pickup_datetime AS p,
                  CAST({FM_SQL} || '-01' AS TIMESTAMP) AS s,
                  CAST({FM_SQL} || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS e
           FROM trip_records)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE p < s) AS n_before,
       count(*) FILTER (WHERE p >= e) AS n_after,
       count(*) FILTER (WHERE p < s - INTERVAL 31 DAY OR p > e + INTERVAL 31 DAY) AS n_far,
       min(p) AS min_pickup, max(p) AS max_pickup
FROM t GROUP BY 1
"""


def late_pickup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_pickup_rows(read_trips(spark, tables_dir))


# ---------------------------------------------------- null profile, drift
def _profiled_columns(trips: DataFrame) -> list[str]:
    return [c for c in trips.columns if c not in ("line_id", "source_file")]


def column_null_profile(trips: DataFrame) -> DataFrame:
    """Per monthly file and column: rows, NULLs (NaN is not NULL) and their fraction.

    One grouped pass counts the NULLs of every column at once; the wide
    result (one row per file) is then unpivoted to one row per column.
    """
    cols = _profiled_columns(trips)
    wide = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[_count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(["source_file", "n_rows"], cols, "column_name", "n_null")
    return long.select("source_file", "column_name", "n_rows", "n_null",
                       (F.col("n_null") / F.col("n_rows")).alias("null_fraction"))


def column_null_profile_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT source_file, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_fraction "
        f"FROM trip_records GROUP BY 1" for c in columns]
    return "\nUNION ALL\n".join(parts)


# The null profile over the trip columns (every column of the trips table but
# line_id and source_file).
COLUMN_NULL_PROFILE_SQL = column_null_profile_sql(list(TRIP_FILE_COLUMNS))


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(read_trips(spark, tables_dir))


def file_schema_drift(trips: DataFrame) -> DataFrame:
    """(file, column) pairs where the column is NULL on every row of the file."""
    return column_null_profile(trips).where(F.col("n_null") == F.col("n_rows")).select(
        "source_file", "column_name")


def file_schema_drift_sql(columns: list[str]) -> str:
    return ("SELECT source_file, column_name FROM (" + column_null_profile_sql(columns)
            + ") WHERE n_null = n_rows")


FILE_SCHEMA_DRIFT_SQL = file_schema_drift_sql(list(TRIP_FILE_COLUMNS))


def file_schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_schema_drift(read_trips(spark, tables_dir))


# ------------------------------------------------------- flag values
def flag_value_check(trips: DataFrame) -> DataFrame:
    """Tally raw store-and-forward flags with their normalized form and validity."""
    counts = trips.groupBy(F.col("store_and_fwd_flag").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    norm = F.upper(F.trim(F.col("raw_value")))
    return counts.select("raw_value", "n_rows", norm.alias("normalized"),
                         F.coalesce(norm.isin("Y", "N"), F.lit(False)).alias("valid"))


FLAG_VALUE_CHECK_SQL = """
SELECT store_and_fwd_flag AS raw_value, count(*) AS n_rows,
       upper(trim(store_and_fwd_flag)) AS normalized,
       coalesce(upper(trim(store_and_fwd_flag)) IN ('Y', 'N'), false) AS valid
FROM trip_records GROUP BY 1
"""


def flag_value_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_value_check(read_trips(spark, tables_dir))


# ------------------------------------------------------- orphan zones
def orphan_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup or dropoff id that the zone lookup does not know."""
    roles = trips.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
    )).alias("r")).select("r.role", "r.location_id").where(F.col("location_id").isNotNull())
    counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("n_trips"))
    known = zones.select(F.col("LocationID").alias("location_id"))
    return counts.join(bounded_broadcast(known), "location_id", "left_anti").select(
        "role", "location_id", "n_trips")


ORPHAN_ZONE_TRIPS_SQL = """
SELECT role, location_id, count(*) AS n_trips FROM (
  SELECT 'pickup' AS role, PULocationID AS location_id FROM trip_records
  UNION ALL
  SELECT 'dropoff' AS role, DOLocationID AS location_id FROM trip_records)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM zone_lookup)
GROUP BY 1, 2
"""


def orphan_zone_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_zone_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# ---------------------------------------------------- negative amounts
def negative_amount_trips(trips: DataFrame) -> DataFrame:
    """Refunds and disputes: rows with a negative total per file and payment type."""
    return trips.where(F.col("total_amount") < 0).groupBy("source_file", "payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(cents("total_amount")).cast("bigint").alias("total_cents"))


NEGATIVE_AMOUNT_TRIPS_SQL = """
SELECT source_file, payment_type, count(*) AS n_rows,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trip_records WHERE total_amount < 0 GROUP BY 1, 2
"""


def negative_amount_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_amount_trips(read_trips(spark, tables_dir))


# ---------------------------------------------------- total mismatches
def parts_cents(trips: DataFrame) -> F.Column:
    """Sum of the cents of a trip's amount parts, a missing part counting 0."""
    parts = None
    for c in TRIP_AMOUNT_PARTS:
        term = F.coalesce(cents(c), F.lit(0).cast("bigint")) if c in trips.columns else F.lit(0)
        parts = term if parts is None else parts + term
    return parts.cast("bigint")


def total_mismatch_trips(trips: DataFrame) -> DataFrame:
    """Rows whose total (in cents) differs from the sum of its parts, or has no total."""
    t = trips.select("line_id", cents("total_amount").alias("total_cents"),
                     parts_cents(trips).alias("parts_cents"))
    return t.where(F.col("total_cents").isNull() | (F.col("total_cents") != F.col("parts_cents"))
                   ).withColumn("diff_cents", F.col("total_cents") - F.col("parts_cents"))


TOTAL_MISMATCH_TRIPS_SQL = "SELECT * FROM (SELECT line_id, total_cents, parts_cents, total_cents - parts_cents AS diff_cents FROM (SELECT line_id, CAST(round(total_amount * 100) AS BIGINT) AS total_cents, CAST(" + " + ".join(
    f"coalesce(CAST(round({c} * 100) AS BIGINT), 0)" for c in TRIP_AMOUNT_PARTS
) + " AS BIGINT) AS parts_cents FROM trip_records)) WHERE total_cents IS NULL OR total_cents <> parts_cents"


def total_mismatch_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_mismatch_trips(read_trips(spark, tables_dir))


# ------------------------------------------------ manifest reconciliation
def manifest_reconciliation(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Months listed and loaded ('ok'), listed without rows ('empty') or unlisted."""
    listed = manifest.groupBy(
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("file_month")
    ).agg(F.count(F.lit(1)).alias("n_listings"),
          F.max("published_at").cast("timestamp_ntz").alias("latest_published_at"))
    loaded = trips.groupBy(file_month("source_file").alias("file_month")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    j = listed.join(loaded, "file_month", "full_outer")
    return j.select(
        "file_month",
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
        "latest_published_at",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("n_listings").isNull(), "unlisted")
         .when(F.col("n_rows").isNull(), "empty").otherwise("ok").alias("status"))


MANIFEST_RECONCILIATION_SQL = f"""
WITH l AS (SELECT printf('%04d-%02d', year, month) AS file_month, count(*) AS n_listings,
                  max(published_at) AS latest_published_at FROM feed_manifest GROUP BY 1),
     r AS (SELECT {FM_SQL} AS file_month, count(*) AS n_rows FROM trip_records GROUP BY 1)
SELECT coalesce(l.file_month, r.file_month) AS file_month,
       coalesce(l.n_listings, 0) AS n_listings, l.latest_published_at,
       coalesce(r.n_rows, 0) AS n_rows,
       CASE WHEN l.file_month IS NULL THEN 'unlisted' WHEN r.file_month IS NULL THEN 'empty'
            ELSE 'ok' END AS status
FROM l FULL OUTER JOIN r ON l.file_month = r.file_month
"""


def manifest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_reconciliation(read_table(spark, tables_dir, "feed_manifest"),
                                   read_trips(spark, tables_dir))


# ------------------------------------------------- quality by provider
def vendor_data_quality(trips: DataFrame) -> DataFrame:
    """Per file month and provider: rows and the shares of unrecorded rows (payment
    type 0), repeated lines (copies beyond the first), pickups outside the file's
    month and totals that differ from their parts.

    All four properties depend only on a row's values, so one grouping by the
    whole row (line id aside) yields every figure: one scan, one shuffle
    after map-side combining (large groups of copies collapse before it),
    then a small aggregate per provider and month.
    """
    keys = [c for c in trips.columns if c != "line_id"]
    rows = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    fm = file_month("source_file")
    start = month_start(fm)
    p = F.col("tpep_pickup_datetime")
    outside = (p < start) | (p >= F.timestamp_add("MONTH", F.lit(1), start))
    mismatch = cents("total_amount").isNull() | (cents("total_amount") != parts_cents(trips))
    c = F.col("_copies")
    per = rows.groupBy(fm.alias("file_month"), "VendorID").agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col("payment_type") == 0, c).otherwise(0)).alias("n_unrecorded"),
        F.sum(c - 1).alias("n_repeats"),
        F.sum(F.when(outside, c).otherwise(0)).alias("n_outside"),
        F.sum(F.when(mismatch, c).otherwise(0)).alias("n_mismatch"))
    n = F.col("n_rows")
    return per.select(
        "file_month", "VendorID", n.cast("bigint").alias("n_rows"),
        (F.col("n_unrecorded") / n).alias("unrecorded_share"),
        (F.col("n_repeats") / n).alias("repeat_share"),
        (F.col("n_outside") / n).alias("outside_month_share"),
        (F.col("n_mismatch") / n).alias("mismatch_share"))


VENDOR_DATA_QUALITY_SQL = f"""
WITH t AS (SELECT *, {FM_SQL} AS fm, CAST({FM_SQL} || '-01' AS TIMESTAMP) AS s,
                  CAST(round(total_amount * 100) AS BIGINT) AS tc,
                  CAST(""" + " + ".join(
    f"coalesce(CAST(round({c} * 100) AS BIGINT), 0)" for c in TRIP_AMOUNT_PARTS) + f""" AS BIGINT) AS pc
           FROM trip_records),
     b AS (SELECT fm, VendorID, count(*) AS n_rows,
                  count(*) FILTER (WHERE payment_type = 0) AS n_unrecorded,
                  count(*) FILTER (WHERE tpep_pickup_datetime < s
                                   OR tpep_pickup_datetime >= s + INTERVAL 1 MONTH) AS n_outside,
                  count(*) FILTER (WHERE tc IS NULL OR tc <> pc) AS n_mismatch
           FROM t GROUP BY 1, 2),
     c AS (SELECT {FM_SQL} AS fm, VendorID, sum(n - 1) AS n_repeats FROM (
             SELECT source_file, VendorID, count(*) AS n FROM trip_records
             GROUP BY source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                      passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
                      DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
                      tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
                      airport_fee) GROUP BY 1, 2)
SELECT b.fm AS file_month, b.VendorID, n_rows, n_unrecorded / n_rows AS unrecorded_share,
       coalesce(n_repeats, 0) / n_rows AS repeat_share, n_outside / n_rows AS outside_month_share,
       n_mismatch / n_rows AS mismatch_share
FROM b LEFT JOIN c ON b.fm = c.fm AND b.VendorID IS NOT DISTINCT FROM c.VendorID
"""


def vendor_data_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_data_quality(read_trips(spark, tables_dir))


# ------------------------------------------------------- drift of values
CODED_COLUMNS = ("VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag",
                 "PULocationID", "DOLocationID", "payment_type")


def monthly_value_drift(trips: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """How far each coded column's mix of values moved from one monthly file to the next.

    Per file_month and column_name: distance (half the summed difference of the
    values' shares, from 0 for the same mix to 1 for no common value), n_new and
    n_gone, the values that came and went.  NULL is a value like any other.  A month
    has rows only if the month just before has a file too.  All columns are counted
    in one pass, combined on each task before the shuffle.
    """
    ym = F.split(file_month("source_file"), "-")
    month = (F.try_element_at(ym, F.lit(1)).try_cast("int") * 12 + F.try_element_at(ym, F.lit(2)).try_cast("int")).alias("month")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (trips.select(month, F.inline(values)).where(F.col("month").isNotNull())
              .groupBy("month", "column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    rows = counts.groupBy("month", "column_name").agg(F.sum("n").alias("n_rows"))
    shares = counts.join(rows, ["month", "column_name"]).withColumn("share", F.col("n") / F.col("n_rows"))
    # Each count is seen twice: in its own month, and as the month before of the next.
    sides = shares.select("column_name", "value", F.inline(F.array(
        F.struct(F.col("month"), F.col("share").alias("here"), F.lit(0.0).alias("before")),
        F.struct((F.col("month") + 1).alias("month"), F.lit(0.0).alias("here"), F.col("share").alias("before")))))
    here, before = F.col("here"), F.col("before")
    pairs = sides.groupBy("month", "column_name", "value").agg(F.sum("here").alias("here"), F.sum("before").alias("before"))
    year, number = F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1
    return (pairs.groupBy("month", "column_name")
            .agg((F.sum(F.abs(here - before)) / 2).alias("distance"), F.count_if(before == 0).alias("n_new"),
                 F.count_if(here == 0).alias("n_gone"), F.max("here").alias("has_rows"), F.max("before").alias("had_rows"))
            .where((F.col("has_rows") > 0) & (F.col("had_rows") > 0))
            .select(F.format_string("%04d-%02d", year, number).alias("file_month"), "column_name",
                    "distance", "n_new", "n_gone"))


_CODED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT m, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v, count(*) AS n FROM t GROUP BY ALL" for c in CODED_COLUMNS)

MONTHLY_VALUE_DRIFT_SQL = f"""
WITH t AS (SELECT *, CAST({FM_SQL} || '-01' AS DATE) AS m FROM trip_records),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY m, column_name) AS share FROM ({_CODED_COUNTS_SQL})),
months AS (SELECT DISTINCT m, column_name FROM s),
vals AS (SELECT DISTINCT column_name, v FROM s),
p AS (SELECT a.m, a.column_name, h.share AS here, g.share AS before
      FROM months a JOIN months b ON b.column_name = a.column_name AND b.m + INTERVAL 1 MONTH = a.m
      JOIN vals ON vals.column_name = a.column_name
      LEFT JOIN s h ON h.m = a.m AND h.column_name = a.column_name AND h.v IS NOT DISTINCT FROM vals.v
      LEFT JOIN s g ON g.m = b.m AND g.column_name = a.column_name AND g.v IS NOT DISTINCT FROM vals.v)
SELECT strftime(m, '%Y-%m') AS file_month, column_name,
       sum(abs(coalesce(here, 0) - coalesce(before, 0))) / 2 AS distance,
       count(*) FILTER (WHERE here IS NOT NULL AND before IS NULL) AS n_new,
       count(*) FILTER (WHERE here IS NULL AND before IS NOT NULL) AS n_gone
FROM p GROUP BY ALL
"""


def monthly_value_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_value_drift(read_trips(spark, tables_dir))
