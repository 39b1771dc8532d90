"""The zone flow graph: zones are nodes, trips are edges from pickup to dropoff zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import epoch_micros
from tripflow.operators.graph import connected_components, least_cost_routes, pagerank, weighted_edges
from tripflow.session import bounded_broadcast
from tripflow.sources.tables import trips as read_trips
from tripflow.sources.tables import zones as read_zones


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones over trip-weighted pickup->dropoff edges (self-loops kept)."""
    ranks = pagerank(weighted_edges(trips, "PULocationID", "DOLocationID"), damping)
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_flow_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_flow_rank(read_trips(spark, tables_dir))


def zone_connected_components(trips: DataFrame) -> DataFrame:
    """Each zone with the smallest zone id of its connected component."""
    edges = weighted_edges(trips, "PULocationID", "DOLocationID")
    labels = connected_components(edges)
    return labels.select(F.col("node").alias("location_id"), F.col("label").alias("component_id"))


def zone_connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_connected_components(read_trips(spark, tables_dir))


# Boroughs of the zone lookup that stand for no place.
NO_PLACE = ("Unknown", "N/A")


def fastest_zone_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The fastest way from each zone to each other zone, also by way of other zones.

    The median duration of the trips between two places is the time of their
    link; trips within a zone, from or to no place, or without a later dropoff
    don't count.  Returns from_zone, to_zone, route_s (least time of any chain of
    links), n_links (the fewest links that take this time) and direct_s (time of
    the pair's own link, NULL if no trip took it).
    """
    places = bounded_broadcast(zones.where(~F.col("Borough").isin(*NO_PLACE)).select(
        F.col("LocationID").alias("place")).distinct())
    micros = epoch_micros("tpep_dropoff_datetime") - epoch_micros("tpep_pickup_datetime")
    pair = [F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")]
    # Medians of whole microseconds are halves, so twice the median is whole and sums are exact.
    links = (trips.where((F.col("PULocationID") != F.col("DOLocationID")) & (micros > 0))
             .join(places, F.col("PULocationID") == F.col("place"), "left_semi")
             .join(places, F.col("DOLocationID") == F.col("place"), "left_semi")
             .groupBy(*pair).agg((2 * F.median(micros)).cast("bigint").alias("cost")))
    seconds = lambda cost: F.col(cost) / F.lit(2_000_000)
    return least_cost_routes(links).select(
        F.col("src").alias("from_zone"), F.col("dst").alias("to_zone"), seconds("cost").alias("route_s"),
        "n_links", seconds("direct_cost").alias("direct_s"))


def fastest_zone_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastest_zone_routes(read_trips(spark, tables_dir), read_zones(spark, tables_dir))
