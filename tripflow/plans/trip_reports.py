"""Business reports over the trips table.

Every report is one aggregation plan: trips are scanned once with only the
columns the report needs (Parquet column pruning), pre-aggregated on each
task before any shuffle, and joined with the zone lookup by broadcast.  Keys
such as the airport pickup zone that hold a large share of rows are thus
merged map-side and never concentrate raw rows in one task.

Each report has a pure function over DataFrames and a ``*_job`` variant that
reads the tables from a folder.  Where a report's result can be stated in
plain SQL, the SQL sits beside it as a constant; the tests run it in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import cents, file_month, normalize_nulls, seconds_between
from tripflow.operators.lookup import attach_zone, pickup_borough
from tripflow.sources.tables import trips as read_trips
from tripflow.sources.tables import zones as read_zones
from tripflow.session import bounded_broadcast


def _pickup_date() -> F.Column:
    return F.to_date("tpep_pickup_datetime").alias("pickup_date")


def _fm() -> F.Column:
    return file_month("source_file").alias("file_month")


# ---------------------------------------------------------------- daily counts
def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips, passengers, revenue (cents) and distance per pickup calendar date."""
    return trips.groupBy(_pickup_date()).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("n_passengers"),
        F.sum(cents("total_amount")).cast("bigint").alias("total_cents"),
        F.sum("trip_distance").alias("distance"),
    )


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       count(*) AS n_trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS n_passengers,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents,
       sum(trip_distance) AS distance
FROM trip_records GROUP BY 1
"""


def daily_trip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_counts(read_trips(spark, tables_dir))


# ----------------------------------------------------------- hourly profile
def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Pickups per ISO day of week (1 = Monday) and hour, with their share of all trips."""
    total = trips.count()
    counts = trips.groupBy(
        (F.weekday("tpep_pickup_datetime") + 1).cast("bigint").alias("day_of_week"),
        F.hour("tpep_pickup_datetime").cast("bigint").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"))
    return counts.withColumn("share", F.col("n_trips") / F.lit(float(total)))


HOURLY_DEMAND_PROFILE_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS BIGINT) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour,
       count(*) AS n_trips,
       count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY 1, 2
"""


def hourly_demand_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_demand_profile(read_trips(spark, tables_dir))


# ------------------------------------------------------ passenger count mix
def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per recorded passenger count (NULL its own row) and their share."""
    total = trips.count()
    return trips.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("n_trips")
    ).withColumn("share", F.col("n_trips") / F.lit(float(total)))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS n_trips,
       count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY 1
"""


def passenger_count_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_count_distribution(read_trips(spark, tables_dir))


# -------------------------------------------------------------- payment mix
def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Share of each payment type among a file month's trips."""
    counts = trips.groupBy(_fm(), "payment_type").agg(F.count(F.lit(1)).alias("n_trips"))
    month = Window.partitionBy("file_month")
    return counts.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(month))


PAYMENT_MIX_BY_MONTH_SQL = """
SELECT file_month, payment_type, n_trips,
       n_trips / sum(n_trips) OVER (PARTITION BY file_month) AS share
FROM (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month,
             payment_type, count(*) AS n_trips
      FROM trip_records GROUP BY 1, 2)
"""


def payment_mix_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_by_month(read_trips(spark, tables_dir))


# ------------------------------------------------------------ vendor summary
def vendor_month_summary(trips: DataFrame) -> DataFrame:
    """Per file month and provider: trips, mean distance, summed total in cents."""
    return trips.groupBy(_fm(), "VendorID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum(cents("total_amount")).cast("bigint").alias("total_cents"),
    )


VENDOR_MONTH_SUMMARY_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, VendorID,
       count(*) AS n_trips, avg(trip_distance) AS avg_distance,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trip_records GROUP BY 1, 2
"""


def vendor_month_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_month_summary(read_trips(spark, tables_dir))


# ------------------------------------------------------ revenue by borough
def revenue_by_borough_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare, tip and total cents per file month and pickup borough."""
    t = pickup_borough(trips.select("source_file", "PULocationID", "fare_amount",
                                    "tip_amount", "total_amount"), zones)
    return t.groupBy(_fm(), "pu_borough").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(cents("fare_amount")).cast("bigint").alias("fare_cents"),
        F.sum(cents("tip_amount")).cast("bigint").alias("tip_cents"),
        F.sum(cents("total_amount")).cast("bigint").alias("total_cents"),
    )


REVENUE_BY_BOROUGH_MONTH_SQL = """
SELECT regexp_extract(t.source_file, '(\\d{4}-\\d{2})', 1) AS file_month,
       CASE WHEN z.Borough = 'N/A' THEN NULL ELSE z.Borough END AS pu_borough,
       count(*) AS n_trips,
       CAST(sum(CAST(round(t.fare_amount * 100) AS BIGINT)) AS BIGINT) AS fare_cents,
       CAST(sum(CAST(round(t.tip_amount * 100) AS BIGINT)) AS BIGINT) AS tip_cents,
       CAST(sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trip_records t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def revenue_by_borough_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_borough_month(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# ------------------------------------------------------- airport share
def airport_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of each file month's trips picked up in airport zones."""
    airports = zones.where(F.col("service_zone") == "Airport").select(
        F.col("LocationID").alias("_airport_id")).distinct()
    t = trips.select("source_file", "PULocationID").join(
        bounded_broadcast(airports), F.col("PULocationID") == F.col("_airport_id"), "left")
    return t.groupBy(_fm()).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("_airport_id").alias("n_airport"),
    ).withColumn("share", F.col("n_airport") / F.col("n_trips"))


AIRPORT_TRIP_SHARE_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month,
       count(*) AS n_trips,
       count(*) FILTER (WHERE PULocationID IN
             (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airport')) AS n_airport,
       n_airport / n_trips AS share
FROM trip_records GROUP BY 1
"""


def airport_trip_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_trip_share(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# ------------------------------------------------------- borough flows
def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and dropoff boroughs per file month."""
    t = trips.select("source_file", "PULocationID", "DOLocationID")
    t = attach_zone(t, zones, "PULocationID", [("Borough", "pu_borough")])
    t = attach_zone(t, zones, "DOLocationID", [("Borough", "do_borough")])
    return t.groupBy(_fm(), "pu_borough", "do_borough").agg(F.count(F.lit(1)).alias("n_trips"))


BOROUGH_FLOW_MATRIX_SQL = """
SELECT regexp_extract(t.source_file, '(\\d{4}-\\d{2})', 1) AS file_month,
       CASE WHEN p.Borough = 'N/A' THEN NULL ELSE p.Borough END AS pu_borough,
       CASE WHEN d.Borough = 'N/A' THEN NULL ELSE d.Borough END AS do_borough,
       count(*) AS n_trips
FROM trip_records t
LEFT JOIN zone_lookup p ON t.PULocationID = p.LocationID
LEFT JOIN zone_lookup d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2, 3
"""


def borough_flow_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_flow_matrix(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# -------------------------------------------------- durations by borough
def duration_seconds() -> F.Column:
    return seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")


def trip_duration_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean, smallest and largest trip duration in seconds per pickup borough."""
    t = pickup_borough(trips.select("PULocationID", "tpep_pickup_datetime",
                                    "tpep_dropoff_datetime"), zones)
    d = duration_seconds()
    return t.groupBy("pu_borough").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(d).alias("avg_duration_s"),
        F.min(d).cast("bigint").alias("min_duration_s"),
        F.max(d).cast("bigint").alias("max_duration_s"),
    )


TRIP_DURATION_BY_BOROUGH_SQL = """
SELECT CASE WHEN z.Borough = 'N/A' THEN NULL ELSE z.Borough END AS pu_borough,
       count(*) AS n_trips,
       avg(epoch(t.tpep_dropoff_datetime) - epoch(t.tpep_pickup_datetime)) AS avg_duration_s,
       CAST(min(epoch(t.tpep_dropoff_datetime) - epoch(t.tpep_pickup_datetime)) AS BIGINT) AS min_duration_s,
       CAST(max(epoch(t.tpep_dropoff_datetime) - epoch(t.tpep_pickup_datetime)) AS BIGINT) AS max_duration_s
FROM trip_records t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY 1
"""


def trip_duration_by_borough_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_by_borough(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# --------------------------------------------------------- tip rate
def tip_rate_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Tip cents over fare cents of card trips with a positive fare, per pickup zone."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return card.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(cents("tip_amount")).cast("bigint").alias("tip_cents"),
        F.sum(cents("fare_amount")).cast("bigint").alias("fare_cents"),
    ).withColumn("tip_rate", F.try_divide(F.col("tip_cents").cast("double"), F.col("fare_cents")))


TIP_RATE_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, count(*) AS n_trips,
       CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS BIGINT) AS tip_cents,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS BIGINT) AS fare_cents,
       CASE WHEN fare_cents <> 0 THEN CAST(tip_cents AS DOUBLE) / fare_cents END AS tip_rate
FROM trip_records WHERE payment_type = 1 AND fare_amount > 0
GROUP BY 1
"""


def tip_rate_by_pickup_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rate_by_pickup_zone(read_trips(spark, tables_dir))


# ------------------------------------------------------------- top pairs
def zone_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per (PULocationID, DOLocationID), combined map-side before the shuffle."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n_trips"))


def top_zone_pairs(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent zone pairs, ties broken by ascending ids, ranked 1..k."""
    order = [F.desc("n_trips"), F.asc("PULocationID"), F.asc("DOLocationID")]
    top = zone_pair_counts(trips).orderBy(*order).limit(k)
    # The ranking window sees only the k rows kept by the distributed top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "PULocationID", "DOLocationID", "n_trips")


TOP_ZONE_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, PULocationID, DOLocationID) AS BIGINT) AS rank,
       PULocationID, DOLocationID, n_trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS n_trips FROM trip_records GROUP BY 1, 2)
QUALIFY rank <= 10
"""


def top_zone_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_zone_pairs(read_trips(spark, tables_dir))


# ------------------------------------------------------ zone daily rank
def zone_daily_rank(trips: DataFrame, max_rank: int = 3) -> DataFrame:
    """Pickup zones ranked by trips within each date (ties share a rank), top ranks kept."""
    counts = trips.groupBy(_pickup_date(), "PULocationID").agg(F.count(F.lit(1)).alias("n_trips"))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("n_trips"))
    return counts.withColumn("rank", F.rank().over(w).cast("bigint")).where(F.col("rank") <= max_rank)


ZONE_DAILY_RANK_SQL = """
SELECT * FROM (
  SELECT pickup_date, PULocationID, n_trips,
         CAST(rank() OVER (PARTITION BY pickup_date ORDER BY n_trips DESC) AS BIGINT) AS rank
  FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS n_trips
        FROM trip_records GROUP BY 1, 2))
WHERE rank <= 3
"""


def zone_daily_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_daily_rank(read_trips(spark, tables_dir))


# ------------------------------------------------ busiest hour per zone
def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """Each pickup zone's busiest hour of day (ties: smallest hour) and its trips."""
    per_hour = trips.groupBy(
        "PULocationID", F.hour("tpep_pickup_datetime").cast("bigint").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    best = per_hour.groupBy("PULocationID").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("zone_trips"))
    return best.select("PULocationID", (-F.col("best.neg_hour")).alias("hour"),
                       F.col("best.n").alias("n_trips"), "zone_trips")


BUSIEST_HOUR_PER_ZONE_SQL = """
SELECT PULocationID, hour, n AS n_trips, zone_trips FROM (
  SELECT PULocationID, hour, n, sum(n) OVER (PARTITION BY PULocationID) AS zone_trips,
         row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, hour) AS rn
  FROM (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour, count(*) AS n
        FROM trip_records GROUP BY 1, 2))
WHERE rn = 1
"""


def busiest_hour_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_hour_per_zone(read_trips(spark, tables_dir))


# ------------------------------------------------ longest trip per month
def longest_trip_per_month(trips: DataFrame) -> DataFrame:
    """All rows tied for each file's greatest trip distance.

    The per-file maximum is a small aggregate (one row per file).  It is
    broadcast after a check of its size, so the trips are not shuffled.
    """
    t = trips.select("source_file", "line_id", "trip_distance", "PULocationID", "DOLocationID")
    longest = t.groupBy("source_file").agg(F.max("trip_distance").alias("_max"))
    return t.join(bounded_broadcast(longest), "source_file").where(
        F.col("trip_distance") == F.col("_max")).drop("_max")


LONGEST_TRIP_PER_MONTH_SQL = """
SELECT t.source_file, t.line_id, t.trip_distance, t.PULocationID, t.DOLocationID
FROM trip_records t
JOIN (SELECT source_file, max(trip_distance) AS m FROM trip_records GROUP BY 1) x
  ON t.source_file = x.source_file AND t.trip_distance = x.m
"""


def longest_trip_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_per_month(read_trips(spark, tables_dir))


# ----------------------------------------------- month over month growth
def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_fm()).agg(F.count(F.lit(1)).alias("n_trips"))


def month_over_month_growth(trips: DataFrame) -> DataFrame:
    """Each file month's trips against the previous calendar month's.

    Every month's count is sent to itself (as current) and to the next
    calendar month (as previous), then summed per month: one scan, no join.
    """
    m = monthly_trip_counts(trips)
    nxt = F.date_format(F.add_months(F.to_date(F.concat("file_month", F.lit("-01"))), 1), "yyyy-MM")
    roles = m.select(F.explode(F.array(
        F.struct(F.col("file_month").alias("m"), F.col("n_trips").alias("cur"),
                 F.lit(None).cast("bigint").alias("prev")),
        F.struct(nxt.alias("m"), F.lit(None).cast("bigint").alias("cur"),
                 F.col("n_trips").alias("prev")))).alias("r")).select("r.*")
    both = roles.groupBy(F.col("m").alias("file_month")).agg(
        F.max("cur").alias("n_trips"), F.max("prev").alias("prev_n_trips"))
    return both.where(F.col("n_trips").isNotNull()).select(
        "file_month", "n_trips", "prev_n_trips",
        ((F.col("n_trips") - F.col("prev_n_trips")) / F.col("prev_n_trips")).alias("growth"))


MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS n_trips
           FROM trip_records GROUP BY 1)
SELECT a.file_month, a.n_trips, b.n_trips AS prev_n_trips,
       (a.n_trips - b.n_trips) / b.n_trips AS growth
FROM m a LEFT JOIN m b
  ON b.file_month = strftime(CAST(a.file_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def month_over_month_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_over_month_growth(read_trips(spark, tables_dir))


# -------------------------------------------------------- rolling 7 days
def rolling_7day_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Each pickup date's trips and the total over the trailing ``days`` calendar days.

    Each daily count is fanned out to the ``days`` dates whose window
    contains it (offset 0 being the date itself) and summed there: one scan,
    a distributed aggregation with no global ordering, and gaps between
    dates count as zero.  Dates reached only by fan-out are dropped.
    """
    daily = trips.groupBy(_pickup_date()).agg(F.count(F.lit(1)).alias("_n"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "pickup_date", "_n"
    ).select(F.date_add("pickup_date", F.col("_k")).alias("pickup_date"), "_k", "_n")
    windows = spread.groupBy("pickup_date").agg(
        F.max(F.when(F.col("_k") == 0, F.col("_n"))).alias("n_trips"),
        F.sum("_n").cast("bigint").alias("trips_7d"))
    return windows.where(F.col("n_trips").isNotNull())


ROLLING_7DAY_TRIPS_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips
           FROM trip_records GROUP BY 1)
SELECT a.pickup_date, a.n_trips,
       (SELECT CAST(sum(b.n_trips) AS BIGINT) FROM d b
         WHERE b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date) AS trips_7d
FROM d a
"""


def rolling_7day_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_trips(read_trips(spark, tables_dir))


# ------------------------------------------------- validation of a load
def query_loaded_tables(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate a load: per pickup borough, trips, trips with a provider, total cents.

    Zones are taken as the zone loader stores them (every null token NULL);
    trips whose pickup id is not in the lookup are left out (inner join).
    """
    z = normalize_nulls(zones.select(F.col("LocationID").cast("bigint").alias("LocationID"),
                                     "Borough"))
    t = trips.select("PULocationID", "VendorID", "total_amount").join(
        bounded_broadcast(z), F.col("PULocationID") == F.col("LocationID"))
    return t.groupBy(F.col("Borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("VendorID").alias("n_with_vendor"),
        F.sum(cents("total_amount")).cast("bigint").alias("total_cents"),
    )


QUERY_LOADED_TABLES_SQL = """
SELECT CASE WHEN z.Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                               'n/a', 'nan', 'null') THEN NULL ELSE z.Borough END AS borough,
       count(*) AS n_trips, count(t.VendorID) AS n_with_vendor,
       CAST(sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trip_records t JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY 1
"""


def query_loaded_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_loaded_tables(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# Validation of loaded catalog tables in Spark SQL; {trips} and {zones} are table names.
LOADED_TABLES_VALIDATION_SQL = """
SELECT z.Borough AS borough, count(*) AS n_trips, count(t.VendorID) AS n_with_vendor,
       CAST(sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM {trips} t JOIN {zones} z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""


def validate_loaded_tables(spark: SparkSession, trips_table: str = "yellow_taxi_data",
                           zones_table: str = "taxi_zones") -> DataFrame:
    """Run the load validation in Spark SQL against tables the loaders wrote.

    The zone table already holds NULL for missing text (the zone loader
    converts null tokens), so the query needs no token handling.
    """
    return spark.sql(LOADED_TABLES_VALIDATION_SQL.format(trips=trips_table, zones=zones_table))
