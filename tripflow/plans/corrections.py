"""Corrected trip lines: a loaded trips table, and a summary of it, brought up to date.

A feed of changes has line_id, change_no, action ('put' or 'delete') and the
trip columns.  Of a line's changes only that with the greatest change_no
counts, so neither the feed's order nor repeated changes make a difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import cents
from tripflow.session import bounded_broadcast, checkpoint_root
from tripflow.sinks.tables import replace_table


def last_changes(changes: DataFrame) -> DataFrame:
    """Each line's change with the greatest change_no."""
    checkpoint_root(changes.sparkSession)
    return (changes.groupBy("line_id").agg(F.max_by(F.struct(*changes.columns), "change_no").alias("c"))
            .select("c.*").checkpoint())


def apply_trip_corrections(table: str, changes: DataFrame) -> DataFrame:
    """Apply a feed of changes to the trips table ``table`` and return the table.

    'delete' removes the line, if it is there.  'put' gives the line exactly the
    change's values, NULLs included, and adds it if absent.  Other lines stay.
    The new table is written in full before it takes the old one's name, so a
    failed run leaves the old table.  Only the lines changed are compared with
    the table, which isn't shuffled for a feed of bounded size.
    """
    trips = changes.sparkSession.table(table)
    last = last_changes(changes)
    others = trips.join(bounded_broadcast(last.select("line_id")), "line_id", "left_anti").select(*trips.columns)
    return replace_table(others.unionByName(last.where("action = 'put'").select(*trips.columns)), table)


# ------------------------------------------------------- trips by day and zone
FIGURES = ("pickup_date", "PULocationID", "n_trips", "total_cents")


def _figures(counts: Column) -> list[Column]:
    """What a trip line adds to the summary; nothing unless ``counts``."""
    return [F.when(counts, F.to_date("tpep_pickup_datetime")).alias("pickup_date"),
            F.when(counts, F.col("PULocationID")).alias("PULocationID"),
            counts.cast("bigint").alias("n_trips"),
            F.when(counts, F.coalesce(cents("total_amount"), F.lit(0))).otherwise(0).alias("total_cents")]


def _summed(figures: DataFrame) -> DataFrame:
    return (figures.groupBy("pickup_date", "PULocationID")
            .agg(F.sum("n_trips").alias("n_trips"), F.sum("total_cents").alias("total_cents")).where("n_trips <> 0"))


def count_zone_days(trips: DataFrame, table: str) -> DataFrame:
    """Count trips and cents per pickup date and zone into the new summary ``table``.

    The table also has room for the lines that ``refresh_zone_days`` changes:
    rows with a line_id are such lines, those without are the summary.
    """
    figures = _summed(trips.select(*_figures(F.lit(True))))
    replace_table(figures.withColumns({"line_id": F.lit(None).cast("bigint"), "change_no": F.lit(None).cast("bigint")}), table)
    return zone_days(trips.sparkSession.table(table))


def zone_days(stored: DataFrame) -> DataFrame:
    """pickup_date, PULocationID, n_trips and total_cents of a stored summary."""
    return stored.where(F.col("line_id").isNull()).select(*FIGURES)


def refresh_zone_days(table: str, trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring the summary ``table`` up to date with a feed of changes and return the summary.

    ``trips`` is the trips table that the summary was counted from.  What a changed
    line added before is taken out and what it adds now is put in, without counting
    other lines.  The table keeps each changed line's last change and figures, and
    gets them and the summary in one replacement.  So a change that was applied is
    never applied again, and a run that fails leaves all as it was.
    """
    stored = changes.sparkSession.table(table)
    applied = stored.where(F.col("line_id").isNotNull())
    newer = last_changes(changes).join(
        applied.select("line_id", F.col("change_no").alias("applied_no")), "line_id", "left").where(
            F.col("applied_no").isNull() | (F.col("change_no") > F.col("applied_no"))).checkpoint()
    now = newer.select("line_id", "change_no", *_figures(F.col("action") == "put"))
    ids = newer.select("line_id")
    first_changed = bounded_broadcast(newer.where(F.col("applied_no").isNull()).select("line_id"))
    before = (trips.join(first_changed, "line_id", "left_semi").select(*_figures(F.lit(True)))
              .unionByName(applied.join(ids, "line_id", "left_semi").select(*FIGURES)))
    taken_out = before.withColumns({c: -F.col(c) for c in ("n_trips", "total_cents")})
    summary = _summed(zone_days(stored).unionByName(now.select(*FIGURES)).unionByName(taken_out))
    lines = applied.join(ids, "line_id", "left_anti").unionByName(now)
    return zone_days(replace_table(summary.unionByName(lines, allowMissingColumns=True), table))
