"""Fastest routes between zones, compared with a plain search over all ways."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from tripflow.plans import zone_graph

TRIPS = "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
ZONES = "LocationID long, Borough string, Zone string, service_zone string"
START = dt.datetime(2024, 5, 1)


def test_equals_a_search_over_all_ways(spark):
    rnd = random.Random(4)
    places = range(1, 15)
    rows = []
    for _ in range(70):
        a, b = rnd.choice([*places, 50, 60]), rnd.choice([*places, 50, 60, 70])
        rows += [(a, b, START, START + dt.timedelta(seconds=rnd.choice([-5, 0, 10, 10, 20, 30, 30.5, 200])))] * rnd.choice([1, 2])
    zones = [(i, "Queens", "z", "s") for i in places] + [(50, "Unknown", "z", "s"), (60, "N/A", "z", "s")]
    times: dict = {}
    for a, b, p, d in rows:
        if a in places and b in places and a != b and d > p:
            times.setdefault((a, b), []).append((d - p).total_seconds())
    direct = {pair: median(t) for pair, t in times.items()}
    best = {pair: (t, 1) for pair, t in direct.items()}
    for via in places:
        for a in places:
            for b in places:
                if a != b and (a, via) in best and (via, b) in best:
                    longer = tuple(map(sum, zip(best[a, via], best[via, b])))
                    best[a, b] = min(best.get((a, b), longer), longer)
    got = zone_graph.fastest_zone_routes(spark.createDataFrame(rows, TRIPS), spark.createDataFrame(zones, ZONES)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*k, *v, direct.get(k)) for k, v in best.items()), key=str)
    assert max(r.n_links for r in got) > 3


def test_no_trips(spark):
    assert zone_graph.fastest_zone_routes(spark.createDataFrame([], TRIPS), spark.createDataFrame([], ZONES)).count() == 0
