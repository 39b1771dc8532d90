"""Streaming jobs with restarts, repeat handling, profiles and models."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tests.helpers import TRIP_HEADER, trip_line, write_csv
from tripflow.functions.trip_schema import monthly_file_name
from tripflow.operators.profile import head_rows, profile_table
from tripflow.operators.repeats import drop_repeats, repeat_groups
from tripflow.plans import models
from tripflow.plans.trip_tables import DEDUP_TRIPS_SQL, dedup_trips_job
from tripflow.streaming.dedup import kept_rows, run_stream_dedup
from tripflow.streaming.file_ingest import ingested_trips, run_file_ingest
from tripflow.streaming.hourly_counts import current_hourly_zone_counts, run_hourly_zone_counts


def _slices(spark, df, folder, k, start=0):
    os.makedirs(folder, exist_ok=True)
    parts = df.orderBy("line_id").collect()
    step = (len(parts) + k - 1) // k
    for i in range(k):
        chunk = parts[i * step:(i + 1) * step]
        if not chunk:
            continue
        tmp = tempfile.mkdtemp(prefix="tripflow-slice-") + "/s"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        path = f"{folder}/slice-{start + i:04d}.parquet"
        os.replace(os.path.join(tmp, part), path)
        t = 1_700_000_000 + 60 * (start + i)
        os.utime(path, (t, t))


def _trips(spark):
    ts = dt.datetime(2024, 1, 1, 8, 0)
    rows = []
    for i in range(40):
        base = (i, "f1.csv.gz" if i < 25 else "f2.csv.gz", 1 + i % 3, ts + dt.timedelta(minutes=17 * (i % 9)),
                None if i % 5 == 0 else " N")
        rows.append(base)
        if i % 4 == 0:
            rows.append((100 + i,) + base[1:])
    rows.append((999, "f1.csv.gz", 2, dt.datetime(2002, 5, 5, 1, 0), "y"))
    return spark.createDataFrame(rows, "line_id bigint, source_file string, PULocationID bigint, "
                                       "tpep_pickup_datetime timestamp_ntz, flag string")


def test_streams_read_files_much_older_than_earlier_ones(spark):
    work = tempfile.mkdtemp(prefix="tripflow-old-")
    trips = _trips(spark)
    src = f"{work}/in"
    _slices(spark, trips.where("line_id < 20"), src, 1)
    seen = {f.path for f in os.scandir(src)}

    def run():
        run_hourly_zone_counts(spark, src, f"{work}/ck", f"{work}/sink")
        run_stream_dedup(spark, src, f"{work}/ck2", f"{work}/sink2")
    run()
    _slices(spark, trips.where("line_id >= 20"), src, 1, start=1)
    for f in os.scandir(src):
        if f.path not in seen:
            os.utime(f.path, (1_000_000_000, 1_000_000_000))
    run()
    assert current_hourly_zone_counts(spark, f"{work}/sink").agg(F.sum("n_trips")).first()[0] == trips.count()
    kept = kept_rows(spark, f"{work}/sink2", trips.columns)
    assert kept.count() == trips.drop("line_id").distinct().count()


def test_stream_hourly_counts_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="tripflow-sh-")
    trips = _trips(spark)
    src = f"{work}/in"
    _slices(spark, trips.where("line_id < 20"), src, 2)
    run_hourly_zone_counts(spark, src, f"{work}/ck", f"{work}/sink", max_files_per_trigger=1)
    _slices(spark, trips.where("line_id >= 20"), src, 3, start=2)
    run_hourly_zone_counts(spark, src, f"{work}/ck", f"{work}/sink", max_files_per_trigger=1)
    exp = trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz"),
                        "PULocationID").count().collect()
    assert_same_rows(current_hourly_zone_counts(spark, f"{work}/sink"), [tuple(r) for r in exp])
    from tripflow.streaming.hourly_counts import compact_hourly_zone_counts
    compact = compact_hourly_zone_counts(spark, f"{work}/sink", f"{work}/compact")
    assert_same_rows(compact.select("window_start", "PULocationID", "n_trips"), [tuple(r) for r in exp])


def test_stream_dedup_equals_batch_dedup_after_restart(spark):
    work = tempfile.mkdtemp(prefix="tripflow-sd-")
    trips = _trips(spark)
    src = f"{work}/in"
    _slices(spark, trips.where("line_id < 110"), src, 3)
    run_stream_dedup(spark, src, f"{work}/ck", f"{work}/sink")
    run_stream_dedup(spark, src, f"{work}/ck", f"{work}/sink")
    _slices(spark, trips.where("line_id >= 110"), src, 2, start=3)
    run_stream_dedup(spark, src, f"{work}/ck", f"{work}/sink")
    got = kept_rows(spark, f"{work}/sink", trips.columns)
    assert_same_rows(got, [tuple(r) for r in drop_repeats(trips).collect()])


def test_stream_dedup_keeps_its_state_on_disk(spark):
    work = tempfile.mkdtemp(prefix="tripflow-ss-")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    _slices(spark, _trips(spark), f"{work}/in", 1)
    run_stream_dedup(spark, f"{work}/in", f"{work}/ck", f"{work}/sink")
    with open(f"{work}/ck/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(setting) == before


def test_file_stream_loads_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="tripflow-sf-")
    land = f"{work}/landing"
    sizes = {1: 4, 2: 6, 3: 3}
    for m, n in sizes.items():
        header = TRIP_HEADER + (["airport_fee"] if m > 1 else [])
        write_csv(f"{work}/src/{monthly_file_name(2024, m)}", header,
                  [trip_line(i, airport_fee="0.5") for i in range(n)])
    os.makedirs(land)
    for m in (1, 2):
        os.link(f"{work}/src/{monthly_file_name(2024, m)}", f"{land}/{monthly_file_name(2024, m)}")
    run_file_ingest(spark, land, f"{work}/ck", f"{work}/trips", f"{work}/log", max_files_per_trigger=1)
    os.link(f"{work}/src/{monthly_file_name(2024, 3)}", f"{land}/{monthly_file_name(2024, 3)}")
    os.utime(f"{land}/{monthly_file_name(2024, 1)}")
    run_file_ingest(spark, land, f"{work}/ck", f"{work}/trips", f"{work}/log")
    out = ingested_trips(spark, f"{work}/trips")
    counts = {r.file_month: (r.n, r.hi) for r in out.groupBy("file_month").agg(
        F.count("*").alias("n"), F.max("index").alias("hi")).collect()}
    assert counts == {f"2024-{m:02d}": (n, n - 1) for m, n in sizes.items()}
    assert out.columns[:2] == ["file_month", "index"] and "airport_fee" in out.columns


def test_repeat_groups_and_drop_repeats(spark):
    trips = _trips(spark)
    by_key = {}
    for r in trips.collect():
        by_key.setdefault(tuple(r)[1:], []).append(r.line_id)
    exp_groups = {(r[1][0], min(ids), max(ids), len(ids)) for r in
                  [(k, k) for k in by_key] for ids in [by_key[r[0]]] if len(ids) > 1}
    got = {(r.source_file, r.first_line_id, r.last_line_id, r.n_copies)
           for r in repeat_groups(trips).collect()}
    assert got == exp_groups
    kept = {tuple(r) for r in drop_repeats(trips).collect()}
    assert kept == {(min(ids),) + k for k, ids in by_key.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dedup_job_matches_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(dedup_trips_job(spark, tables), duck(tables).execute(DEDUP_TRIPS_SQL).fetchall())


def test_profile_and_head(spark):
    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b")], "line_id bigint, s string")
    prof = [tuple(r) for r in profile_table(df).orderBy("ordinal").collect()]
    assert prof == [(1, "line_id", "bigint", 3, 2), (2, "s", "string", 3, 2)]
    assert [r.line_id for r in head_rows(df, 2).collect()] == [1, 2]
    zero = head_rows(df, 0)
    assert zero.count() == 0 and zero.columns == ["line_id", "s"]


def test_models_train_and_score_held_out_month(spark, small_dir):
    tip = {r.split: r for r in models.tip_propensity_model_job(spark, small_dir).collect()}
    assert tip["test"].n_rows > 0 and 0.0 <= tip["test"].auc <= 1.0
    dur = {r.split: r for r in models.trip_duration_model_job(spark, small_dir).collect()}
    assert dur["test"].rmse_s < dur["test"].baseline_rmse_s


def test_regression_scores_come_from_one_pass(spark):
    scored = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 1.0), ("b", 5.0, 5.0)], "part string, label double, prediction double")
    scores = models.regression_scores(scored, F.col("part"))
    assert tuple(scores["a"])[1:] == (2, 2.5, 1.5, 2.0, 1.0)
    assert tuple(scores["b"])[1:] == (1, 0.0, 0.0, 5.0, 0.0)


def test_demand_forecast_backtest_beats_zero(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.01")
    trips = spark.read.parquet(f"{tables}/trip_records.parquet")
    fc = models.demand_forecast(trips, through_month="2024-11")
    assert fc.select("forecast_month").distinct().collect()[0][0] == "2024-12"
    predicted = fc.groupBy("PULocationID").agg(F.sum("expected_month").alias("p"))
    actual = (trips.where("source_file = 'yellow_tripdata_2024-12.csv.gz'")
              .where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2024-12")
              .groupBy("PULocationID").agg(F.count("*").cast("double").alias("a")))
    joined = predicted.join(actual, "PULocationID", "full_outer").na.fill(0.0, ["p", "a"])
    err = joined.agg(F.avg(F.abs(F.col("p") - F.col("a")))).first()[0]
    zero = joined.agg(F.avg(F.abs(F.col("a")))).first()[0]
    assert err < 0.5 * zero


def test_replayed_file_batch_changes_nothing(spark):
    from tripflow.streaming.file_ingest import _load_batch
    work = tempfile.mkdtemp(prefix="tripflow-replay-")
    paths = []
    for m, n in ((1, 5), (2, 3)):
        paths.append(write_csv(f"{work}/src/{monthly_file_name(2024, m)}", TRIP_HEADER,
                               [trip_line(i) for i in range(n)]))
    batch = spark.createDataFrame([(p,) for p in paths], "path string")
    load = _load_batch(f"{work}/trips", f"{work}/log")
    load(batch, 0)
    first = sorted(tuple(r) for r in ingested_trips(spark, f"{work}/trips").collect())
    load(batch, 0)
    assert sorted(tuple(r) for r in ingested_trips(spark, f"{work}/trips").collect()) == first
    load(batch, 1)
    assert sorted(tuple(r) for r in ingested_trips(spark, f"{work}/trips").collect()) == first
    assert len(first) == 8
