"""Months loaded at different times into one table."""

from __future__ import annotations

import uuid

import pytest

from tests.helpers import TRIP_HEADER, trip_line, write_csv
from tripflow.functions.trip_schema import TRIP_FILE_COLUMNS, monthly_file_name
from tripflow.plans import loads


def month_file(feed, month, fees=None, n=3):
    """A month with ``n`` lines, and an airport fee column if there are fees."""
    header = TRIP_HEADER + (["airport_fee"] if fees else [])
    rows = [trip_line(i, airport_fee=fees[i % len(fees)] if fees else "") for i in range(n)]
    return write_csv(f"{feed}/{monthly_file_name(*month)}", header, rows)


def test_types_and_columns_stay_the_same(spark, tmp_path):
    feed, dest = str(tmp_path / "feed"), str(tmp_path / "trips")
    month_file(feed, (2023, 11))
    out = loads.backfill_months(spark, feed, (2023, 11), (2023, 11), dest)
    assert out.columns == ["file_month", "index", *TRIP_FILE_COLUMNS]
    month_file(feed, (2023, 12), ["1", "2"])
    month_file(feed, (2024, 1), ["1.25"])
    loads.backfill_months(spark, feed, (2023, 12), (2023, 12), dest)
    out = loads.backfill_months(spark, feed, (2024, 1), (2024, 1), dest)
    assert sorted((r.file_month, r.airport_fee) for r in out.where("index = 0").collect()) == [
        ("2023-11", None), ("2023-12", 1.0), ("2024-01", 1.25)]


def test_file_without_lines_empties_its_month(spark, tmp_path):
    feed, dest, log = (str(tmp_path / x) for x in ("feed", "trips", "log"))
    month_file(feed, (2024, 1))
    month_file(feed, (2024, 2))
    loads.backfill_months(spark, feed, (2024, 1), (2024, 2), dest)
    month_file(feed, (2024, 1), n=0)
    out = loads.backfill_months(spark, feed, (2024, 1), (2024, 1), dest)
    assert [r.file_month for r in out.select("file_month").distinct().collect()] == ["2024-02"]
    counts = loads.resume_backfill(spark, feed, (2024, 1), (2024, 2), dest, log)
    assert sorted(map(tuple, counts.collect())) == [("2024-01", 0), ("2024-02", 3)]


def test_months_before_a_failure_are_recorded(spark, tmp_path):
    feed, dest, log = (str(tmp_path / x) for x in ("feed", "trips", "log"))
    month_file(feed, (2024, 1))
    write_csv(f"{feed}/{monthly_file_name(2024, 2)}", TRIP_HEADER, [trip_line(0, fare_amount="cheap")])
    with pytest.raises(Exception, match="fare_amount"):
        loads.resume_backfill(spark, feed, (2024, 1), (2024, 2), dest, log, months_at_once=1)
    assert [r.file_month for r in spark.read.parquet(log).collect()] == ["2024-01"]
    month_file(feed, (2024, 2), n=5)
    counts = loads.resume_backfill(spark, feed, (2024, 1), (2024, 2), dest, log)
    assert sorted(map(tuple, counts.collect())) == [("2024-01", 3), ("2024-02", 5)]
    assert sorted(r.file_month for r in spark.read.parquet(log).collect()) == ["2024-01", "2024-02"]


def test_later_months_bring_new_columns(spark, tmp_path):
    feed = str(tmp_path / "feed")
    month_file(feed, (2023, 12))
    month_file(feed, (2024, 1), ["1.25"])
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    loads.create_month_table(spark, feed, 2023, 12, f"{db}.trips")
    out = loads.append_months(spark, feed, [(2024, 1)], f"{db}.trips")
    assert sorted((r.airport_fee or 0, r["index"]) for r in out.collect()) == [
        (0, 0), (0, 1), (0, 2), (1.25, 0), (1.25, 1), (1.25, 2)]
