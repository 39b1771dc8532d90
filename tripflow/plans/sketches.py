"""Approximate and sketch-based summaries of the trips.

* distinct zone pairs per month: HyperLogLog++ (``approx_count_distinct``),
  whose per-task registers merge in the shuffle;
* fare quantiles per pickup borough: ``percentile_approx`` (a mergeable
  quantile summary per task, a few KB per group however hot the group);
* heavy-hitter zone pairs: pair counts combined map-side.  The pair domain is
  bounded by the zone ids, so the combined counts are exact and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import file_month, seconds_between
from tripflow.operators.lookup import pickup_borough
from tripflow.plans.trip_reports import zone_pair_counts
from tripflow.sources.tables import trips as read_trips
from tripflow.sources.tables import zones as read_zones

# Relative standard deviation of the distinct-count sketch (about 1% error).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_zone_pairs(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per file month: exact trips and an estimate of distinct (pickup, dropoff) pairs."""
    pair = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                  F.struct("PULocationID", "DOLocationID"))
    return trips.groupBy(file_month("source_file").alias("file_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("approx_pairs"))


def approx_distinct_zone_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_zone_pairs(read_trips(spark, tables_dir))


def approx_fare_quantiles(trips: DataFrame, zones: DataFrame,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup borough (values that occur)."""
    t = pickup_borough(trips.select("PULocationID", "fare_amount"), zones)
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("pu_borough").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q")).select(
        "pu_borough", "n_trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_fare_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fare_quantiles(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def heavy_hitter_zone_pairs(trips: DataFrame, support: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``support`` of all trips, with their trip counts."""
    total = trips.count()
    return zone_pair_counts(trips).where(F.col("n_trips") >= F.lit(support * total)).select(
        "PULocationID", "DOLocationID", F.col("n_trips").alias("approx_trips"))


def heavy_hitter_zone_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_zone_pairs(read_trips(spark, tables_dir))


# Speed quantiles are read per zone and hour (thousands of groups): a smaller
# summary per group (rank error about 0.1%) keeps partial aggregates small.
SPEED_QUANTILE_ACCURACY = 1_000


def zone_speed_profile(trips: DataFrame, accuracy: int = SPEED_QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile speed (mph) per pickup zone and hour of day.

    Speed is trip_distance over the metered time, for trips with positive
    distance and duration (``n_timed``); ``n_trips`` counts all rows.  Slow
    zones and hours show congestion; absurd speeds show broken meters.
    """
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    timed = (secs > 0) & (F.col("trip_distance") > 0)
    mph = F.when(timed, F.col("trip_distance") / (secs / F.lit(3600.0)))
    q = F.percentile_approx(mph, [0.5, 0.9], accuracy)
    return trips.groupBy(
        "PULocationID", F.hour("tpep_pickup_datetime").cast("bigint").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.count(mph).alias("n_timed"), q.alias("q")).select(
        "PULocationID", "hour", "n_trips", "n_timed",
        F.col("q")[0].alias("median_mph"), F.col("q")[1].alias("p90_mph"))


def zone_speed_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_speed_profile(read_trips(spark, tables_dir))
