"""Unbroken streaks of pickups per zone from trips arriving as a stream.

A streak is a run of pickups of one zone in which each comes at most an hour
after the one before.  Rows may arrive in any order and however late: a late
pickup can start a streak, lengthen one or join two.  The state of a zone is the
list of its streaks so far.  They lie more than an hour apart, so a zone never
has more of them than its history has hours, whatever the number of trips.

Tasks first shrink what they read to pieces of streaks, so a busy zone sends a
few pieces instead of its trips to the task that holds its state.  Each batch
writes only the streaks it changed, and a mark for those that were absorbed;
replaying a batch overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.functions.columns import epoch_micros
from tripflow.streaming.common import ANY_FILE_AGE, read_if_exists, run_available

MAX_GAP_MICROS = 3_600_000_000
PIECES = "PULocationID bigint, first bigint, last bigint, n bigint"
CHANGES = f"{PIECES}, absorbed boolean"


def join_streaks(pieces: np.ndarray, max_gap: int) -> np.ndarray:
    """Pieces of one zone, as rows of first, last and number of pickups, joined to its streaks in time order."""
    if not len(pieces):
        return pieces
    pieces = pieces[np.argsort(pieces[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pieces[:, 1])
    starts = np.flatnonzero(np.r_[True, pieces[1:, 0] - reach[:-1] > max_gap])
    return np.column_stack([pieces[starts, 0], np.maximum.reduceat(pieces[:, 1], starts),
                            np.add.reduceat(pieces[:, 2], starts)])


def streak_changes(stream: DataFrame, max_gap: int = MAX_GAP_MICROS) -> DataFrame:
    """Streaming plan: the streaks that a batch changed, and those it absorbed into others.

    Pickups without a zone or time belong to no streak.
    """
    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.sort_values(["PULocationID", "at"])
            zone, at = batch["PULocationID"].to_numpy(), batch["at"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (zone[1:] != zone[:-1]) | (at[1:] - at[:-1] > max_gap)])
            ends = np.r_[starts[1:], len(at)]
            yield pd.DataFrame({"PULocationID": zone[starts], "first": at[starts], "last": at[ends - 1], "n": ends - starts})

    def as_rows(zone: int, streaks: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"PULocationID": zone, "first": streaks[:, 0], "last": streaks[:, 1], "n": streaks[:, 2]})

    def update(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = np.frombuffer(state.get[0], np.int64).reshape(-1, 3) if state.exists else np.empty((0, 3), np.int64)
        streaks = old
        for batch in batches:
            streaks = join_streaks(np.concatenate([streaks, batch[["first", "last", "n"]].to_numpy()]), max_gap)
        state.update((streaks.tobytes(),))
        known = set(map(tuple, old.tolist()))
        changed = np.array([tuple(s) not in known for s in streaks.tolist()], bool)
        gone = old[~np.isin(old[:, 0], streaks[:, 0])]
        yield pd.concat([as_rows(key[0], streaks[changed]).assign(absorbed=False),
                         as_rows(key[0], gone).assign(absorbed=True)])

    pickups = stream.select("PULocationID", epoch_micros("tpep_pickup_datetime").alias("at")).dropna()
    return pickups.mapInPandas(shrink, PIECES).groupBy("PULocationID").applyInPandasWithState(
        update, CHANGES, "streaks binary", "update", GroupStateTimeout.NoTimeout)


def run_pickup_streaks(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every trip file now in ``source_dir`` and stop; resumable from the checkpoint."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = streak_changes(reader.parquet(source_dir))
    run_available(changes.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)


def _timestamp(micros: str) -> Column:
    epoch, none = F.lit("1970-01-01").cast("timestamp_ntz"), F.lit(0)
    return epoch + F.make_dt_interval(none, none, none, (F.col(micros) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))


def current_pickup_streaks(spark: SparkSession, sink_dir: str) -> DataFrame:
    """PULocationID, first_pickup, last_pickup and n_trips of each streak, as of the last committed batch."""
    changes = read_if_exists(spark, sink_dir)
    if changes is None:
        changes = spark.createDataFrame([], f"{CHANGES}, batch_id int")
    latest = changes.groupBy("PULocationID", "first").agg(F.max_by(F.struct("last", "n", "absorbed"), "batch_id").alias("s"))
    return latest.where(~F.col("s.absorbed")).select("PULocationID", _timestamp("first").alias("first_pickup"),
                                                     _timestamp("s.last").alias("last_pickup"), F.col("s.n").alias("n_trips"))


PICKUP_STREAKS_SQL = """
WITH p AS (SELECT PULocationID, tpep_pickup_datetime AS t,
                  coalesce(t - lag(t) OVER z > INTERVAL 1 HOUR, true) AS starts
           FROM trip_records WINDOW z AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)),
s AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY PULocationID ORDER BY t) AS nth FROM p)
SELECT PULocationID, min(t) AS first_pickup, max(t) AS last_pickup, count(*) AS n_trips FROM s GROUP BY PULocationID, nth
"""
