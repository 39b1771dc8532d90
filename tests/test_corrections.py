"""Corrected trips and their summary, compared with changes applied one by one."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from tripflow.plans import corrections

TRIPS = "line_id long, tpep_pickup_datetime timestamp_ntz, PULocationID long, total_amount double"
CHANGES = f"change_no long, action string, {TRIPS}"


def trip(rnd, line):
    return (line, dt.datetime(2024, 1, rnd.randrange(1, 4), 12), rnd.choice([1, 2, None]), rnd.choice([None, 1.005, -2.5, 10.0]))


def feed_of(rnd, first, last):
    found = [(n, rnd.choice(["put", "put", "delete"]), *trip(rnd, rnd.randrange(60))) for n in range(first, last)]
    feed = found + rnd.sample(found, 10)
    rnd.shuffle(feed)
    return feed


def applied(trips, feed):
    lines = {t[0]: t for t in trips}
    for _, action, *row in sorted(feed, key=lambda c: c[0]):
        lines.pop(row[0], None)
        if action == "put":
            lines[row[0]] = tuple(row)
    return list(lines.values())


@pytest.fixture
def table(spark):
    return f"corrected_{uuid.uuid4().hex[:8]}"


def test_trips_and_summary_follow_the_feed(spark, table):
    rnd = random.Random(6)
    rows = [trip(rnd, i) for i in range(40)]
    trips = spark.createDataFrame(rows, TRIPS)
    trips.write.saveAsTable(f"{table}_trips")
    corrections.count_zone_days(trips, table)
    feeds = [feed_of(rnd, 0, 50), feed_of(rnd, 50, 90)]
    current = rows
    for feed in (feeds[0], feeds[0], feeds[1], feeds[1]):
        current = applied(current, feed)
        changes = spark.createDataFrame(feed, CHANGES)
        got = corrections.apply_trip_corrections(f"{table}_trips", changes).collect()
        assert sorted(map(tuple, got), key=str) == sorted(current, key=str)
        summary = corrections.refresh_zone_days(table, trips, changes).collect()
        fresh = corrections.count_zone_days(spark.createDataFrame(current, TRIPS), f"{table}_fresh").collect()
        assert sorted(map(tuple, summary), key=str) == sorted(map(tuple, fresh), key=str)


def test_failed_run_keeps_the_tables(spark, table):
    rows = [(1, dt.datetime(2024, 1, 1), 5, 2.0)]
    trips = spark.createDataFrame(rows, TRIPS)
    trips.write.saveAsTable(f"{table}_trips")
    corrections.count_zone_days(trips, table)
    # A made-up change whose amount can't be read.
    bad = spark.createDataFrame([(1, "put", 1, dt.datetime(2024, 1, 2), 5, "x")], CHANGES.replace("double", "string"))
    bad = bad.selectExpr("* EXCEPT (total_amount)", "CAST(total_amount AS double) AS total_amount")
    for job in (lambda: corrections.apply_trip_corrections(f"{table}_trips", bad),
                lambda: corrections.refresh_zone_days(table, trips, bad)):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            job()
    assert [tuple(r) for r in spark.table(f"{table}_trips").collect()] == rows
    assert [tuple(r) for r in corrections.zone_days(spark.table(table)).collect()] == [(dt.date(2024, 1, 1), 5, 1, 200)]
