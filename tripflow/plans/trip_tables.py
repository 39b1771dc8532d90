"""Jobs that write derived trip tables: repeats removed, zone names attached.

Both write their result to a Parquet data set and return it read back, so
later jobs start from the materialized table instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import file_month, normalize_nulls, with_constant
from tripflow.operators.lookup import attach_zone
from tripflow.operators.profile import head_rows, profile_table
from tripflow.operators.repeats import count_differences, drop_repeats, mark_repeats, repeat_groups
from tripflow.sinks.tables import write_parquet
from tripflow.session import bounded_broadcast, new_work_dir
from tripflow.sources.tables import trips as read_trips
from tripflow.sources.tables import zones as read_zones
from tripflow.plans.loads import stamp_and_export

TRIP_KEY_SQL = ("source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, "
                "passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, "
                "DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                "improvement_surcharge, total_amount, congestion_surcharge, airport_fee")


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Groups of repeated trip lines: file, first and last line id, copies."""
    return repeat_groups(trips, "line_id", keep=("source_file",))


DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT source_file, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS n_copies
FROM trip_records GROUP BY {TRIP_KEY_SQL} HAVING count(*) >= 2
"""


def duplicate_trip_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_trip_groups(read_trips(spark, tables_dir))


def dedup_trips(trips: DataFrame, dest: str) -> DataFrame:
    """Write trips without repeated lines (first line of each group kept) and read back."""
    write_parquet(drop_repeats(trips, "line_id"), dest)
    return trips.sparkSession.read.parquet(dest)


DEDUP_TRIPS_SQL = f"""
SELECT min(line_id) AS line_id, {TRIP_KEY_SQL} FROM trip_records GROUP BY {TRIP_KEY_SQL}
"""


def dedup_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_trips(read_trips(spark, tables_dir), new_work_dir(spark, "dedup") + "/trips")


def enrich_trips_with_zones(trips: DataFrame, zones: DataFrame, dest: str) -> DataFrame:
    """Write trips with pickup and dropoff borough and zone names attached; read back."""
    t = attach_zone(trips, zones, "PULocationID", [("Borough", "pu_borough"), ("Zone", "pu_zone")])
    t = attach_zone(t, zones, "DOLocationID", [("Borough", "do_borough"), ("Zone", "do_zone")])
    write_parquet(t, dest)
    return trips.sparkSession.read.parquet(dest)


ENRICH_TRIPS_WITH_ZONES_SQL = """
SELECT t.*,
       CASE WHEN p.Borough = 'N/A' THEN NULL ELSE p.Borough END AS pu_borough,
       CASE WHEN p.Zone = 'N/A' THEN NULL ELSE p.Zone END AS pu_zone,
       CASE WHEN d.Borough = 'N/A' THEN NULL ELSE d.Borough END AS do_borough,
       CASE WHEN d.Zone = 'N/A' THEN NULL ELSE d.Zone END AS do_zone
FROM trip_records t
LEFT JOIN zone_lookup p ON t.PULocationID = p.LocationID
LEFT JOIN zone_lookup d ON t.DOLocationID = d.LocationID
"""


def enrich_trips_with_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_trips_with_zones(read_trips(spark, tables_dir), read_zones(spark, tables_dir),
                                   new_work_dir(spark, "enriched") + "/trips")


# ------------------------------------------------ clean and quarantined trips
CHECKS = ("is_repeat", "outside_month", "not_forward", "unlisted_zone")


def check_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``trips`` with a true or false column for each of ``CHECKS``.

    is_repeat: an earlier line is equal in all else.  outside_month: picked up
    before or after the month in the file's name; false if it names none.
    not_forward: the dropoff isn't later than the pickup, or either is missing.
    unlisted_zone: the pickup or dropoff zone is missing or not in ``zones``.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    month = F.try_to_date(F.concat(file_month("source_file"), F.lit("-01")))
    outside = (F.to_date(pickup) < month) | (F.to_date(pickup) >= F.add_months(month, 1))
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("_zone")).where(F.col("_zone").isNotNull()).distinct())
    checked = mark_repeats(trips, "line_id")
    for side, name in (("PULocationID", "_pickup_listed"), ("DOLocationID", "_dropoff_listed")):
        checked = checked.join(ids.withColumnRenamed("_zone", name), F.col(side) == F.col(name), "left")
    unlisted = F.col("_pickup_listed").isNull() | F.col("_dropoff_listed").isNull()
    return checked.select(*trips.columns, "is_repeat", F.coalesce(outside, F.lit(False)).alias("outside_month"),
                          (~F.coalesce(dropoff > pickup, F.lit(False))).alias("not_forward"), unlisted.alias("unlisted_zone"))


def clean_trips(trips: DataFrame, zones: DataFrame, dest: str) -> DataFrame:
    """Write trips without fault to ``dest``/clean and all others, with their checks, to ``dest``/quarantine.

    Each line is in exactly one of the two.  Returns line_id and the checks of
    every line, read back from both.
    """
    checked = check_trips(trips, zones)
    faulty = F.greatest(*CHECKS)
    write_parquet(checked.where(~faulty).drop(*CHECKS), f"{dest}/clean")
    write_parquet(checked.where(faulty), f"{dest}/quarantine")
    read = trips.sparkSession.read
    clean = read.parquet(f"{dest}/clean").select("line_id", *[F.lit(False).alias(c) for c in CHECKS])
    return clean.unionByName(read.parquet(f"{dest}/quarantine").select("line_id", *CHECKS))


CLEAN_TRIPS_SQL = f"""
WITH t AS (SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS TIMESTAMP) AS m,
                  row_number() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY line_id) > 1 AS is_repeat FROM trip_records)
SELECT line_id, is_repeat,
       tpep_pickup_datetime < m OR tpep_pickup_datetime >= m + INTERVAL 1 MONTH AS outside_month,
       tpep_dropoff_datetime <= tpep_pickup_datetime AS not_forward,
       PULocationID NOT IN (SELECT LocationID FROM zone_lookup)
       OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup) AS unlisted_zone
FROM t
"""


def clean_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir), new_work_dir(spark, "checked"))


# ------------------------------------------------------------ load audit
def audit_loaded_trips(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct trip lines that the feed and the loaded table hold a different number of times.

    Each has its columns, n_feed and n_loaded: a missing line has n_loaded 0, a
    line loaded twice more than n_feed, and an altered line comes in both forms.
    """
    return count_differences(feed, loaded, "n_feed", "n_loaded")


HEAD_FILE = "yellow_tripdata_2024-01.csv.gz"


def head_of_file(trips: DataFrame, source_file: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of one monthly file, in file order."""
    return head_rows(trips.where(F.col("source_file") == source_file), n, "line_id")


def head_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return head_of_file(read_trips(spark, tables_dir), HEAD_FILE, 5)


HEAD_ROWS_SQL = f"SELECT * FROM trip_records WHERE source_file = '{HEAD_FILE}' ORDER BY line_id LIMIT 5"


def profile_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_table(read_trips(spark, tables_dir))


PROFILE_TABLE_SQL = """
SELECT CAST(ordinal AS BIGINT) AS ordinal, column_name, data_type,
       (SELECT count(*) FROM trip_records) AS n_rows, CAST(21 AS BIGINT) AS n_columns
FROM (VALUES (1, 'line_id', 'bigint'), (2, 'source_file', 'string'), (3, 'VendorID', 'bigint'),
  (4, 'tpep_pickup_datetime', 'timestamp_ntz'), (5, 'tpep_dropoff_datetime', 'timestamp_ntz'),
  (6, 'passenger_count', 'bigint'), (7, 'trip_distance', 'double'), (8, 'RatecodeID', 'bigint'),
  (9, 'store_and_fwd_flag', 'string'), (10, 'PULocationID', 'bigint'), (11, 'DOLocationID', 'bigint'),
  (12, 'payment_type', 'bigint'), (13, 'fare_amount', 'double'), (14, 'extra', 'double'),
  (15, 'mta_tax', 'double'), (16, 'tip_amount', 'double'), (17, 'tolls_amount', 'double'),
  (18, 'improvement_surcharge', 'double'), (19, 'total_amount', 'double'),
  (20, 'congestion_surcharge', 'double'), (21, 'airport_fee', 'double'))
  AS t(ordinal, column_name, data_type)
"""


# ------------------------------------------------- column conversions on tables
def zone_lookup_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with every missing-value token turned into NULL."""
    return normalize_nulls(read_zones(spark, tables_dir))


_NULL_TOKEN_LIST_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                        "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
                        "'nan', 'null'")

ZONE_LOOKUP_NULLS_SQL = f"""
SELECT LocationID,
       CASE WHEN Borough IN ({_NULL_TOKEN_LIST_SQL}) THEN NULL ELSE Borough END AS Borough,
       CASE WHEN Zone IN ({_NULL_TOKEN_LIST_SQL}) THEN NULL ELSE Zone END AS Zone,
       CASE WHEN service_zone IN ({_NULL_TOKEN_LIST_SQL}) THEN NULL ELSE service_zone END AS service_zone
FROM zone_lookup
"""


def trips_with_month_job(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Every trip with a constant bigint ``month`` column."""
    return with_constant(read_trips(spark, tables_dir), "month", month)


TRIPS_WITH_MONTH_SQL = "SELECT *, CAST(1 AS BIGINT) AS month FROM trip_records"


def stamp_and_export_job(spark: SparkSession, tables_dir: str, month: int = 12) -> DataFrame:
    """Trips stamped with ``month`` and written as Parquet to a new work folder, read back."""
    dest = new_work_dir(spark, "export") + "/output.parquet"
    return stamp_and_export(read_trips(spark, tables_dir), month, dest)


TRIPS_STAMPED_WITH_MONTH_SQL = "SELECT *, CAST(12 AS BIGINT) AS month FROM trip_records"
