"""Drop repeated trip lines from trips arriving as a stream, in line-id order.

A streaming aggregation keyed by the whole row (every column but the line
id; NULL equals NULL) keeps, in the state store, each distinct row's first
and last line id.  In update mode every micro-batch emits the rows it
touched.  Because trips arrive in line-id order, a row is new in batch k
exactly when its first line id is larger than every line id of earlier
batches; a tiny log keeps the largest line id of each batch.  New rows are
written under their batch id, so replaying a batch after a failure
overwrites exactly its own output and a restart never emits a row twice.

Work per batch grows with the batch, not with the history.  The state holds
one entry per distinct row.  A new stream keeps it in RocksDB, which holds most of it
on disk; a checkpoint that was started with another state store goes on with that one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.streaming.common import ANY_FILE_AGE, read_if_exists, run_available, session_settings

LAST_COL = "_last_line"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the state's rows would cost a read before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def first_lines(stream: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Streaming plan: each distinct row with its first and last line id so far."""
    keys = [c for c in stream.columns if c != id_col]
    return stream.groupBy(*keys).agg(F.min(id_col).alias(id_col), F.max(id_col).alias(LAST_COL))


def _emit_new(sink_dir: str, log_dir: str, columns: Sequence[str], id_col: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = read_if_exists(spark, log_dir)
        seen_up_to = None
        if log is not None:
            seen_up_to = log.where(F.col("batch_id") < batch_id).agg(F.max("high")).first()[0]
        written = Observation()
        batch = batch.observe(written, F.max(LAST_COL).alias("high"))
        new = batch if seen_up_to is None else batch.where(F.col(id_col) > F.lit(seen_up_to))
        new.select(*columns).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
        high = written.get.get("high")
        spark.createDataFrame([(high if high is not None else seen_up_to,)], "high bigint").write.mode(
            "overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return process


def run_stream_dedup(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                     id_col: str = "line_id", max_files_per_trigger: int | None = 1,
                     log_dir: str | None = None) -> None:
    """Process every trip file now in ``source_dir`` (oldest first) and stop."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    log = log_dir or f"{checkpoint_dir.rstrip('/')}_batches"
    with session_settings(spark, STATE_STORE):
        run_available(first_lines(stream, id_col).writeStream.outputMode("update").foreachBatch(
            _emit_new(sink_dir, log, schema.fieldNames(), id_col)), checkpoint_dir)


def kept_rows(spark: SparkSession, sink_dir: str, columns: Sequence[str]) -> DataFrame:
    """The rows passed on so far, in the source's column order."""
    kept = read_if_exists(spark, sink_dir)
    if kept is None:
        raise ValueError(f"nothing written to {sink_dir} yet")
    return kept.select(*columns)
