"""Where and when taxis are needed: trips under way at once, and the next pickup after a dropoff.

Both read trips as events in time.  Time is cut into slots that are solved on
their own, and what reaches from one slot into others is carried over in small
tables, so neither a long history nor a busy zone ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import epoch_micros
from tripflow.session import bounded_broadcast, checkpoint_root
from tripflow.sources.tables import trips as read_trips


# ------------------------------------------------------- trips under way
def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date, the largest number of trips under way at once and the first instant with it.

    A trip is under way from its pickup up to, not including, its dropoff; one
    that doesn't end after its pickup never is.  Trips count on every date they
    touch.  Starts and ends are summed per instant before anything is shuffled;
    within a date they are added up in order, on top of the trips that earlier
    dates leave open.
    """
    checkpoint_root(trips.sparkSession)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    changes = (trips.where(dropoff > pickup)
               .select(F.inline(F.array(F.struct(pickup.alias("instant"), F.lit(1).alias("change")),
                                        F.struct(dropoff.alias("instant"), F.lit(-1).alias("change")))))
               .groupBy("instant").agg(F.sum("change").alias("change")).checkpoint())
    # Every date gets a midnight, so that trips count that start before it.
    date = F.to_date("instant")
    dates = changes.agg(F.min(date).alias("first"), F.max(date).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("date"))
    midnights = dates.select(F.col("date").cast("timestamp_ntz").alias("instant"), F.lit(0).cast("bigint").alias("change"))
    events = changes.unionByName(midnights).withColumn("service_date", date)
    # One row per date of the calendar, so a single task can order them.
    earlier = Window.orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
    open_before = (events.groupBy("service_date").agg(F.sum("change").alias("change"))
                   .select("service_date", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("open_before")))
    so_far = F.sum("change").over(Window.partitionBy("service_date").orderBy("instant"))
    counted = events.withColumn("so_far", so_far).join(bounded_broadcast(open_before), "service_date")
    under_way = F.col("open_before") + F.col("so_far")
    return (counted.withColumn("n", under_way).groupBy("service_date")
            .agg(F.max("n").alias("peak_trips"),
                 F.min_by("instant", F.struct(-F.col("n"), "instant")).alias("peak_start"))
            .where(F.col("peak_trips") > 0))


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM trip_records
           WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
e AS (SELECT p AS i, 1 AS c FROM t UNION ALL SELECT d, -1 FROM t UNION ALL
      SELECT unnest(generate_series(date_trunc('day', min(p)), max(d), INTERVAL 1 DAY)), 0 FROM t),
r AS (SELECT DISTINCT i, sum(c) OVER (ORDER BY i RANGE UNBOUNDED PRECEDING) AS n FROM e)
SELECT CAST(i AS DATE) AS service_date, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(i, (-n, i)) AS peak_start
FROM r GROUP BY 1 HAVING max(n) > 0
"""


def peak_trips_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_trips_under_way(read_trips(spark, tables_dir))


# ------------------------------------------- next pickup after a dropoff
SLOT_MICROS = 3_600_000_000


def next_pickup_after_dropoff(trips: DataFrame, slot_micros: int = SLOT_MICROS) -> DataFrame:
    """Per trip, the next pickup in the zone where it ended and the whole seconds until then.

    The next pickup is the earliest at or after the dropoff (ties: smallest
    line_id) of any other trip; NULL if there is none.  Zones are cut into slots
    of time.  Each slot also gets the first two pickups after it: two, as the
    first may be the trip's own.
    """
    zone_event = lambda zone, time, is_pickup: F.struct(
        F.col(zone).alias("zone"), epoch_micros(time).alias("at"), F.lit(is_pickup).alias("is_pickup"))
    events = trips.select("line_id", F.inline(F.array(
        zone_event("PULocationID", "tpep_pickup_datetime", True),
        zone_event("DOLocationID", "tpep_dropoff_datetime", False)))).withColumn("slot", F.floor(F.col("at") / slot_micros))
    pickups = events.where(F.col("is_pickup") & F.col("zone").isNotNull() & F.col("at").isNotNull())
    dropoffs = events.where(~F.col("is_pickup"))

    nth = F.row_number().over(Window.partitionBy("zone", "slot").orderBy("at", "line_id"))
    heads = (pickups.withColumn("nth", nth).where(F.col("nth") <= 2).groupBy("zone", "slot")
             .agg(F.sort_array(F.collect_list(F.struct("at", "line_id"))).alias("own")))
    slots = (heads.unionByName(dropoffs.select("zone", "slot").distinct(), allowMissingColumns=True)
             .groupBy("zone", "slot").agg(F.first("own", ignorenulls=True).alias("own")))
    later = Window.partitionBy("zone").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    after = F.last(F.get("own", F.lit(0)), ignorenulls=True).over(later)
    two = F.when(F.size("own") == 2, F.col("own")).when(F.size("own") == 1, F.array_append("own", F.col("after")))
    carried = (slots.withColumn("after", after).withColumn("two", two)
               .withColumn("next_two", F.last("two", ignorenulls=True).over(later))
               .select("zone", "slot", F.inline("next_two"))
               .where(F.col("at").isNotNull()).withColumn("is_pickup", F.lit(True)))

    # From late to early, pickups before dropoffs of the same instant: the last pickup seen is the next one.
    seen = (Window.partitionBy("zone", "slot").orderBy(F.desc("at"), F.desc("is_pickup"), F.desc("line_id"))
            .rowsBetween(Window.unboundedPreceding, -1))
    pickup = F.struct("line_id", "at")
    following = F.last(F.when(F.col("is_pickup"), pickup), ignorenulls=True).over(seen)
    found = F.last(F.when(F.col("is_pickup"), F.struct("line_id", "at", "following")), ignorenulls=True).over(seen)
    own = F.col("found.line_id") == F.col("line_id")
    wanted = (pickups.unionByName(carried).unionByName(dropoffs).withColumn("following", following)
              .withColumn("found", found).where(~F.col("is_pickup")))
    next_one = F.when(F.col("at").isNull(), None).when(own, F.col("found.following")).otherwise(
        F.struct(F.col("found.line_id"), F.col("found.at")))
    return wanted.withColumn("next", next_one).select(
        "line_id", F.col("next.line_id").alias("next_line_id"),
        F.floor((F.col("next.at") - F.col("at")) / 1_000_000).alias("wait_s"))


NEXT_PICKUP_AFTER_DROPOFF_SQL = """
WITH c AS (SELECT t.line_id, arg_min(p.line_id, (p.tpep_pickup_datetime, p.line_id)) AS next_line_id,
                  min(p.tpep_pickup_datetime) - any_value(t.tpep_dropoff_datetime) AS wait
           FROM trip_records t JOIN trip_records p ON p.PULocationID = t.DOLocationID
                AND p.tpep_pickup_datetime >= t.tpep_dropoff_datetime AND p.line_id <> t.line_id
           GROUP BY t.line_id)
SELECT line_id, next_line_id, CAST(floor(epoch(wait)) AS BIGINT) AS wait_s FROM trip_records LEFT JOIN c USING (line_id)
"""


def next_pickup_after_dropoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_pickup_after_dropoff(read_trips(spark, tables_dir))
