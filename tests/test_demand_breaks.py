"""Runs of steady demand, compared with a trial of all cuts."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from tripflow.plans import demand_breaks

SCHEMA = "source_file string, PULocationID long, tpep_pickup_datetime timestamp_ntz"


def best_runs(per_day: dict[dt.date, int], days: list[dt.date]) -> list[tuple]:
    mondays = [i for i, d in enumerate(days) if i and d.weekday() == 0]
    found = []
    for size in range(len(mondays) + 1):
        for cuts in combinations(mondays, size):
            edges = [0, *cuts, len(days)]
            runs = [(days[a], days[b - 1], sum(per_day.get(d, 0) for d in days[a:b]), b - a)
                    for a, b in zip(edges, edges[1:])]
            score = sum(n * math.log(n / d) for _, _, n, d in runs if n) - size * math.log(len(days))
            found.append((-round(score, 7), size, cuts, runs))
    return [(a, b, n, n / d) for a, b, n, d in min(found)[3]]


def test_equals_a_trial_of_all_cuts(spark):
    rnd = random.Random(8)
    first = dt.date(2024, 2, 1)
    days = [first + dt.timedelta(days=i) for i in range(60)]
    rows, want = [], {}
    for zone in range(1, 9):
        per_day: dict[dt.date, int] = {}
        levels = [rnd.choice([0, 0, 1, 4, 9]) for _ in range(9)] if zone < 8 else [3] * 9
        for i, day in enumerate(days):
            n = levels[i // 7] + (rnd.randrange(2) if zone < 7 else 0)
            per_day[day] = n
            rows += [("yellow_tripdata_2024-0%d.csv.gz" % rnd.choice([2, 3]), zone, dt.datetime.combine(day, dt.time(23, 59)))] * n
        want[zone] = best_runs(per_day, days)
    outside = dt.datetime(2024, 4, 1)
    rows += [("yellow_tripdata_2024-02.csv.gz", 1, outside), ("yellow_tripdata_2024-03.csv.gz", 99, outside),
             ("yellow_tripdata_2024-03.csv.gz", None, dt.datetime(2024, 3, 1))]
    got: dict[int, list] = {}
    for r in sorted(demand_breaks.zone_demand_breaks(spark.createDataFrame(rows, SCHEMA)).collect()):
        got.setdefault(r[0], []).append(tuple(r)[1:])
    assert got == {zone: runs for zone, runs in want.items() if any(n for _, _, n, _ in runs)}
    assert len(got[8]) == 1 and max(map(len, got.values())) > 2


def test_no_trips(spark):
    assert demand_breaks.zone_demand_breaks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, small_dir):
    runs = demand_breaks.zone_demand_breaks_job(spark, small_dir).collect()
    zones = {r.PULocationID for r in runs}
    covered = sum((r.last_day - r.first_day).days + 1 for r in runs)
    assert zones and covered == 731 * len(zones)
