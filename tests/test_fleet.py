"""Trips under way at once and next pickups, on the tables and on hand-made trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same_rows, duck
from tripflow.plans import fleet

SCHEMA = ("line_id long, PULocationID long, DOLocationID long, "
          "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


def at(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables_match_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    for job, sql in ((fleet.peak_trips_under_way_job, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
                     (fleet.next_pickup_after_dropoff_job, fleet.NEXT_PICKUP_AFTER_DROPOFF_SQL)):
        assert_same_rows(job(spark, tables), duck(tables).execute(sql).fetchall())


def test_peaks_of_hand_made_trips(spark):
    times = [("01-01 10:00:00", "01-01 11:00:00"), ("01-01 11:00:00", "01-01 12:00:00"),  # meet, don't overlap
             ("01-01 23:00:00", "01-04 00:00:00"),                                        # over two whole dates
             ("01-03 08:00:00", "01-03 08:00:01"), ("01-03 08:00:00", "01-03 08:00:01"),  # repeated
             ("01-05 09:00:00", "01-05 09:00:00"), ("01-06 09:00:00", "01-05 09:00:00"),  # never under way
             ("01-08 00:00:00", "01-08 00:00:00.5")]
    trips = spark.createDataFrame([(i, 1, 1, at(p), at(d)) for i, (p, d) in enumerate(times)], SCHEMA)
    got = {r.service_date.day: (r.peak_trips, r.peak_start) for r in fleet.peak_trips_under_way(trips).collect()}
    assert got == {1: (1, at("01-01 10:00:00")), 2: (1, at("01-02 00:00:00")), 3: (3, at("01-03 08:00:00")),
                   8: (1, at("01-08 00:00:00"))}


def test_next_pickup_equals_a_search_of_all_trips(spark):
    rnd = random.Random(5)
    for span in (5, 100_000):
        rows = []
        for i in range(250):
            p = at("03-01 00:00:00") + dt.timedelta(seconds=rnd.randrange(span) / rnd.choice([1, 2]))
            rows.append((i, rnd.choice([1, 1, 2, 3]), rnd.choice([1, 1, 2, 4]), p,
                         p + dt.timedelta(seconds=rnd.choice([-span, -1, 0, 0.5, 600]))))
        want = set()
        for i, _, zone, _, end in rows:
            after = [(p, j) for j, z, _, p, _ in rows if z == zone and p >= end and j != i]
            wait = int((min(after)[0] - end).total_seconds()) if after else None
            want.add((i, min(after)[1] if after else None, wait))
        trips = spark.createDataFrame(rows, SCHEMA)
        for slot in (fleet.SLOT_MICROS, 2_000_000):
            assert set(map(tuple, fleet.next_pickup_after_dropoff(trips, slot).collect())) == want


def test_no_trips(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fleet.peak_trips_under_way(none).count() == 0
    assert fleet.next_pickup_after_dropoff(none).count() == 0
