"""Clean and quarantined trips, load audits and value drift, on the tables and on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck
from tripflow.operators.repeats import count_differences, drop_repeats, repeat_groups
from tripflow.plans import quality_checks as qc, trip_tables as tt

SCHEMA = ("line_id long, source_file string, PULocationID long, DOLocationID long, "
          "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables_match_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    for job, sql in ((tt.clean_trips_job, tt.CLEAN_TRIPS_SQL),
                     (qc.monthly_value_drift_job, qc.MONTHLY_VALUE_DRIFT_SQL)):
        assert_same_rows(job(spark, tables), duck(tables).execute(sql).fetchall())


def test_lines_go_to_one_of_two_tables(spark, tmp_path):
    at = lambda text: text and dt.datetime.fromisoformat(f"2024-{text}")
    file = "yellow_tripdata_2024-01.csv.gz"
    rows = [(1, file, 1, 2, at("01-01T00:00"), at("01-01T00:01"), "N"),
            (2, file, 1, 2, at("01-01T00:00"), at("01-01T00:01"), " N"),     # other text, no repeat
            (5, file, 1, 2, at("01-01T00:00"), at("01-01T00:01"), None),
            (4, file, 1, 2, at("01-01T00:00"), at("01-01T00:01"), None),     # the first of its repeats
            (6, file, 1, 2, at("01-31T23:59:59"), at("02-01T00:00"), "N"),
            (7, file, 1, 2, at("02-01T00:00"), at("02-01T00:00"), "N"),
            (8, "other.csv", None, 9, None, at("02-01T00:00"), "N")]
    zones = spark.createDataFrame([(1,), (2,), (2,), (None,)], "LocationID long")
    trips = spark.createDataFrame(rows, SCHEMA)
    got = tt.clean_trips(trips, zones, str(tmp_path))
    none = (False,) * 4
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        1: none, 2: none, 4: none, 6: none, 5: (True, False, False, False),
        7: (False, True, True, False), 8: (False, False, True, True)}
    clean = spark.read.parquet(f"{tmp_path}/clean")
    assert clean.columns == trips.columns
    assert sorted(r.line_id for r in clean.collect()) == [1, 2, 4, 6]
    assert sorted(r.line_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()) == [5, 7, 8]
    assert tt.clean_trips(trips.limit(0), zones, f"{tmp_path}/none").count() == 0


def test_differences_of_two_tables(spark):
    feed = spark.createDataFrame([(1, "N"), (1, "N"), (2, None), (3, "N")], "a long, b string")
    loaded = spark.createDataFrame([("N", 1), (None, 2), (" N", 3), (None, None)], "b string, a long")
    want = {(1, "N", 2, 1), (3, "N", 1, 0), (3, " N", 0, 1), (None, None, 0, 1)}
    assert set(map(tuple, tt.audit_loaded_trips(feed, loaded).collect())) == want
    swapped = count_differences(loaded, feed, "x", "y").select("a", "b", "y", "x").collect()
    assert set(map(tuple, swapped)) == want
    assert tt.audit_loaded_trips(feed, feed).count() == 0
    with pytest.raises(ValueError):
        tt.audit_loaded_trips(feed, loaded.drop("b"))


def test_drift_between_neighbouring_months(spark):
    months = {"2023-12": ["a", "a", None, "b"], "2024-01": ["a", "c"], "2024-03": ["z"], "2024-04": ["y"], "2024-05": ["y", "y"]}
    rows = [(f"yellow_tripdata_{m}.csv.gz", v) for m, values in months.items() for v in values] + [("other.csv", "a")]
    trips = spark.createDataFrame(rows, "source_file string, flag string")
    assert sorted(map(tuple, qc.monthly_value_drift(trips, ["flag"]).collect())) == [
        ("2024-01", "flag", 0.5, 1, 2), ("2024-04", "flag", 1.0, 1, 1), ("2024-05", "flag", 0.0, 0, 0)]
    assert qc.monthly_value_drift(trips.limit(0), ["flag"]).count() == 0


def test_only_differing_lines_are_shuffled_whole(spark, monkeypatch):
    feed = spark.createDataFrame([("x", None), (None, "x"), ("y", "y"), ("y", "y")], "a string, b string")
    loaded = spark.createDataFrame([("x", None), ("x", None), ("y", "y"), ("y", "y")], "a string, b string")
    want = {("x", None, 1, 2), (None, "x", 1, 0)}
    found = count_differences(feed, loaded, "m", "n")
    assert set(map(tuple, found.collect())) == want
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr("tripflow.operators.repeats.MAX_HASHES", 1)
    assert set(map(tuple, count_differences(feed, loaded, "m", "n").collect())) == want


def test_only_repeated_lines_are_shuffled_whole(spark, monkeypatch):
    rows = [(1, "x", None), (2, None, "x"), (3, "x", None), (4, "y", "y"), (5, None, None), (6, None, None)]
    df = spark.createDataFrame(rows, "line_id long, a string, b string")
    for limit in (10, 0):
        monkeypatch.setattr("tripflow.operators.repeats.MAX_HASHES", limit)
        groups, kept = repeat_groups(df, keep=("a", "b")), drop_repeats(df)
        assert set(map(tuple, groups.collect())) == {("x", None, 1, 3, 2), (None, None, 5, 6, 2)}
        assert sorted(map(tuple, kept.collect())) == [rows[0], rows[1], rows[3], rows[4]]
        assert all(("LeftSemi" in x._jdf.queryExecution().optimizedPlan().toString()) == (limit > 0) for x in (groups, kept))
