"""Dates on which a pickup zone's daily demand moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import file_month
from tripflow.sources.tables import trips as read_trips

# Scores this close count as equal: they differ only by rounding.
SAME_SCORE = 1e-9


def steady_runs(trips: np.ndarray, days: np.ndarray, cost: float) -> list[int]:
    """First positions of the runs that explain the counts best.

    ``trips`` and ``days`` hold the trips and days of each piece that can't be
    cut.  A run with N trips on d days scores N ln(N / d), and each cut costs
    ``cost``.  Ties: fewest cuts, then the earlier cut where they first differ.
    """
    n = len(trips)
    best, cuts, following = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    for first in range(n - 1, -1, -1):
        total, length = np.cumsum(trips[first:]), np.cumsum(days[first:])
        score = total * np.log(np.maximum(total, 1) / length) + best[first + 1:] - cost
        score[-1] += cost
        top = score.max()
        near = np.flatnonzero(score >= top - SAME_SCORE * max(1.0, abs(top)))
        chosen = near[np.argmin(cuts[first + 1:][near])]
        best[first], cuts[first], following[first] = score[chosen], cuts[first + 1 + chosen] + 1, first + 1 + chosen
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def zone_demand_breaks(trips: DataFrame) -> DataFrame:
    """Each pickup zone's days cut into runs of steady demand.

    Days run over all months that ``source_file`` names.  Trips picked up on other
    days, or without a zone, are left out.  A run starts on the first day or on a
    Monday.  Returns PULocationID, first_day, last_day, n_trips and trips_per_day.

    Trips are counted per zone and week before anything is shuffled, so a zone's
    task gets one row for each week, however many trips it has.
    """
    month = F.try_to_date(F.concat(file_month("source_file"), F.lit("-01")))
    first, last = trips.select(month.alias("m")).agg(F.min("m"), F.last_day(F.max("m"))).first()
    columns = "PULocationID bigint, first_day date, last_day date, n_trips bigint, trips_per_day double"
    if first is None:
        return trips.sparkSession.createDataFrame([], columns)
    mondays = pd.date_range(first, last, freq="W-MON")
    starts = pd.DatetimeIndex([first]).union(mondays)
    after = starts[1:].append(pd.DatetimeIndex([last]) + pd.Timedelta(days=1))
    days = (after - starts).days.to_numpy()
    n_days = int(days.sum())

    day = F.to_date("tpep_pickup_datetime")
    # Weeks are numbered by their Monday, from that of the first day on.
    week = F.floor((F.datediff(day, F.lit(first)) + first.weekday()) / 7).cast("int")
    weekly = (trips.where(day.between(F.lit(first), F.lit(last)) & F.col("PULocationID").isNotNull())
              .groupBy("PULocationID", week.alias("week")).agg(F.count(F.lit(1)).alias("n")))

    def runs(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(days), np.int64)
        counts[zone["week"]] = zone["n"]
        at = np.array(steady_runs(counts, days, math.log(n_days)))
        n, length = np.add.reduceat(counts, at), np.add.reduceat(days, at)
        return pd.DataFrame({
            "PULocationID": zone["PULocationID"].iloc[0], "first_day": starts[at].date,
            "last_day": (after[np.append(at[1:], len(days)) - 1] - pd.Timedelta(days=1)).date, "n_trips": n, "trips_per_day": n / length})

    return weekly.groupBy("PULocationID").applyInPandas(runs, columns)


def zone_demand_breaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_demand_breaks(read_trips(spark, tables_dir))
