"""Loads straight from the addresses of a release listing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trip_schema import ZONE_TABLE
from tripflow.plans.loads import ingest_lookup, load_month_files, read_month_partitioned
from tripflow.session import new_work_dir
from tripflow.sinks.tables import write_parquet
from tripflow.sources.remote import fetch_remote_files


def latest_listings(manifest: DataFrame) -> DataFrame:
    """file_month, url and file_name of each month's last published listing (ties: larger url)."""
    month = F.format_string("%04d-%02d", "year", "month").alias("file_month")
    return manifest.groupBy(month).agg(
        F.max_by(F.struct("url", "file_name"), F.struct("published_at", "url")).alias("l")).select("file_month", "l.*")


def load_from_release(spark: SparkSession, manifest: DataFrame, zone_url: str, dest: str,
                      zone_table: str = ZONE_TABLE, mirror: Mapping[str, str] | None = None,
                      download_dir: str | None = None) -> DataFrame:
    """Download and load every listed month of trips, and the zone lookup.

    Each month comes from its last published address only.  All addresses are
    fetched once, on the executors, to ``download_dir`` (by default a new folder in
    the shared work folder), and only complete files are loaded: trips into the
    Parquet data set ``dest``/trips, each month replaced as a whole, and zones into
    ``zone_table``.  ``dest``/downloads tells for each address whether it had a file
    (url, file_name, ok, n_bytes, path).  An address without one stops nothing; what
    an earlier run loaded for it stays.  Returns the trips with file_month, url,
    index and the typed columns.
    """
    listings = latest_listings(manifest)
    zone_name = zone_url.rstrip("/").rpartition("/")[2]
    wanted = listings.select("url", "file_name").unionByName(
        spark.createDataFrame([(zone_url, zone_name)], "url string, file_name string"))
    fetched = fetch_remote_files(wanted, download_dir or new_work_dir(spark, "downloads"), mirror)
    write_parquet(fetched, f"{dest}/downloads")

    paths = {r.url: r.path for r in fetched.where("ok").select("url", "path").collect()}
    found = {r.file_month: r.url for r in listings.select("file_month", "url").collect() if r.url in paths}
    load_month_files(spark, [(month, paths[url]) for month, url in sorted(found.items())], f"{dest}/trips",
                     change=lambda month, rows: rows.withColumn("url", F.lit(found[month])))
    if zone_url in paths:
        ingest_lookup(spark, paths[zone_url], zone_table)
    trips = read_month_partitioned(spark, f"{dest}/trips")
    lead = ["file_month", "url", "index"]
    return trips.select(*lead, *[c for c in trips.columns if c not in lead])


def addresses_without_file(spark: SparkSession, dest: str) -> DataFrame:
    """url and file_name of the addresses that the last load to ``dest`` found no file at."""
    return spark.read.parquet(f"{dest}/downloads").where(~F.col("ok")).select("url", "file_name")
