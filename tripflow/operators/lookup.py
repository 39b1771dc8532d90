"""Zone lookup joins.

The zone lookup is a dimension of a few hundred rows; trips are the fact
table.  Joins broadcast the lookup after checking its row count, so the trip
scan is never shuffled for them and a hot pickup zone cannot skew a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import null_if_token
from tripflow.session import bounded_broadcast

# The zone lookup marks a missing borough or service zone with this text.
ZONE_MISSING_TEXT = ("N/A",)


def zone_names(zones: DataFrame, tokens: Iterable[str] = ZONE_MISSING_TEXT) -> DataFrame:
    """LocationID, Borough, Zone and service_zone with the missing-value text as NULL."""
    toks = list(tokens)
    return zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        null_if_token("Borough", toks).alias("Borough"),
        null_if_token("Zone", toks).alias("Zone"),
        null_if_token("service_zone", toks).alias("service_zone"),
    )


def attach_zone(trips: DataFrame, zones: DataFrame, id_col: str,
                columns: Sequence[tuple[str, str]],
                tokens: Iterable[str] = ZONE_MISSING_TEXT) -> DataFrame:
    """Left-join lookup columns onto trips by ``id_col``.

    ``columns`` maps lookup columns to output names, e.g.
    ``[("Borough", "pu_borough")]``.  Trips whose id is missing from the
    lookup keep their row with NULLs.
    """
    key = f"_tf_zone_{id_col}"
    side = zone_names(zones, tokens).select(
        F.col("LocationID").alias(key), *[F.col(src).alias(dst) for src, dst in columns])
    return trips.join(bounded_broadcast(side), trips[id_col] == side[key], "left").drop(key)


def pickup_borough(trips: DataFrame, zones: DataFrame, out: str = "pu_borough") -> DataFrame:
    return attach_zone(trips, zones, "PULocationID", [("Borough", out)])
