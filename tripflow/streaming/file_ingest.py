"""Ingest monthly trip files continuously as they land in a folder.

The landing folder is read as a stream of file names (the binary-file
source lists files without reading their bytes); every micro-batch loads its
files with the batch loader in one job into a file_month-partitioned Parquet
data set, replacing just those months' partitions, so each file's rows
appear together.  The stream's checkpoint records which files each batch
took; a log of loaded names, written after each batch commits, also stops a
file that lands again under a processed name.  Replaying a batch reloads the
same months into the same partitions: nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.loads import MONTH_FILE_GLOB, months_frame, read_month_partitioned
from tripflow.sinks.tables import write_parquet
from tripflow.streaming.common import ANY_FILE_AGE, read_if_exists, run_available


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _load_batch(dest: str, log_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"))
        done = read_if_exists(spark, log_dir)
        if done is not None:
            files = files.join(done.where(F.col("batch_id") < batch_id).select("name"), "name",
                               "left_anti")
        todo = sorted((r.name, r.path) for r in files.collect())
        if not todo:
            return
        write_parquet(months_frame(spark, [p for _, p in todo]), dest,
                      partition_by=["file_month"], only_new_partitions=True)
        (spark.createDataFrame([(n,) for n, _ in todo], "name string").coalesce(1)
         .write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}"))
    return process


def run_file_ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str, dest: str,
                    log_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Load every monthly file now in ``landing_dir`` that was not loaded before, then stop."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", MONTH_FILE_GLOB)
              .option("maxFileAge", ANY_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir).select("path")
    run_available(files.writeStream.foreachBatch(_load_batch(dest, log_dir)), checkpoint_dir)


def ingested_trips(spark: SparkSession, dest: str) -> DataFrame:
    return read_month_partitioned(spark, dest)
