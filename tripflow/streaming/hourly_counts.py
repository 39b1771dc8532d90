"""Running pickup counts per zone and hour from trips arriving as a stream.

A streaming aggregation in update mode keeps the counts in the state store
(one entry per hour and zone, so state is bounded by the calendar and the
zone ids, not by the number of trips).  No watermark is set: late and
out-of-order trips, even years off, are counted.  Each micro-batch appends
the counts it changed to the sink under its batch id; replaying a batch
overwrites its own folder.  The current result is, per key, the count of the
latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import hour_start
from tripflow.streaming.common import ANY_FILE_AGE, read_if_exists, run_available


def hourly_zone_counts(stream: DataFrame) -> DataFrame:
    """Streaming plan: trips per (pickup hour, pickup zone)."""
    return stream.groupBy(
        hour_start("tpep_pickup_datetime").alias("window_start"),
        "PULocationID",
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def _write_updates(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
    return write


def run_hourly_zone_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                           sink_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every trip file now in ``source_dir`` and stop; resumable from the checkpoint."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_zone_counts(reader.parquet(source_dir))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_write_updates(sink_dir)),
                  checkpoint_dir)


def current_hourly_zone_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The counts as of the last committed batch."""
    updates = read_if_exists(spark, sink_dir)
    if updates is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, PULocationID bigint, n_trips bigint")
    return updates.groupBy("window_start", "PULocationID").agg(
        F.max_by("n_trips", "batch_id").alias("n_trips"))


def compact_hourly_zone_counts(spark: SparkSession, sink_dir: str, dest: str) -> DataFrame:
    """Write the current counts as a Parquet table (overwriting ``dest``) and read it back.

    Readers of the compacted table scan one row per (hour, zone) instead of
    every update a batch has written.
    """
    current = current_hourly_zone_counts(spark, sink_dir)
    current.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)
