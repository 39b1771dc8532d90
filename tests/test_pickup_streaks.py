"""Pickup streaks of a stream against streaks of the whole table."""

from __future__ import annotations

import os

from tests.conftest import assert_same_rows, duck
from tripflow.streaming.pickup_streaks import PICKUP_STREAKS_SQL, current_pickup_streaks, run_pickup_streaks


def test_late_rows_join_streaks_across_restarts(spark, small_dir, tmp_path):
    landing, sink = f"{tmp_path}/landing", f"{tmp_path}/sink"
    assert current_pickup_streaks(spark, sink).count() == 0
    trips = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    # Every third line first, so that later files fill gaps between pickups.
    for part in range(3):
        trips.where(f"line_id % 3 = {part}").coalesce(2).write.mode("append").parquet(landing)
        run_pickup_streaks(spark, landing, f"{tmp_path}/checkpoint", sink, max_files_per_trigger=1)
        con = duck(small_dir)
        sql = PICKUP_STREAKS_SQL.replace("FROM trip_records", f"FROM trip_records WHERE line_id % 3 <= {part}")
        assert_same_rows(current_pickup_streaks(spark, sink), con.execute(sql).fetchall())
    assert len(os.listdir(sink)) >= 3


def test_streaks_at_the_limit(spark, tmp_path):
    rows = [(1, "2024-01-31 23:30:00"), (1, "2024-02-01 00:30:00"), (1, "2024-02-01 01:30:00.000001"),
            (1, "2024-02-01 01:30:00.000001"), (None, "2024-02-01 01:00:00"), (2, None), (2, "1969-12-31 23:59:59.5")]
    trips = spark.createDataFrame(rows, "PULocationID long, t string").selectExpr(
        "PULocationID", "CAST(t AS timestamp_ntz) AS tpep_pickup_datetime")
    trips.write.parquet(f"{tmp_path}/landing")
    run_pickup_streaks(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/sink")
    got = {(r[0], str(r[1]), str(r[2]), r[3]) for r in current_pickup_streaks(spark, f"{tmp_path}/sink").collect()}
    assert got == {(1, "2024-01-31 23:30:00", "2024-02-01 00:30:00", 2),
                   (1, "2024-02-01 01:30:00.000001", "2024-02-01 01:30:00.000001", 2),
                   (2, "1969-12-31 23:59:59.500000", "1969-12-31 23:59:59.500000", 1)}


def test_batches_shrink_to_pieces_of_several_zones(spark, tmp_path):
    """Zones are interleaved and unsorted, and a pickup far before another zone's last one starts no streak of its own."""
    trips = spark.range(3000).selectExpr(
        "id % 3 AS PULocationID", "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(0, 0, (id * 7) % 3000) AS tpep_pickup_datetime")
    trips.write.parquet(f"{tmp_path}/landing")
    run_pickup_streaks(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/sink")
    got = {(r.PULocationID, r.n_trips) for r in current_pickup_streaks(spark, f"{tmp_path}/sink").collect()}
    assert got == {(0, 1000), (1, 1000), (2, 1000)}
