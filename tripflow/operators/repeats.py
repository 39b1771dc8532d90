"""Repeated lines: rows equal in every column but their line id.

The operators group by the full row (NULL equals NULL, text compared
exactly), but only rows whose hash comes more than once.  A partial
aggregation on every task comes first, so a row copied
many times - even a third of the table - collapses map-side into one
partial record before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, checkpoint_root

# Hashes of repeated or differing rows that are sent to every task, 8 bytes each; of more, all rows are shuffled.
MAX_HASHES = 4_000_000


def _key_columns(df: DataFrame, id_col: str) -> list[str]:
    return [c for c in df.columns if c != id_col]


def _row_hashes(columns: Sequence[Column]) -> tuple[Column, Column]:
    """Two 64-bit hashes of a row; hashes pass over NULL, so they are told where it is."""
    whole = [*columns, *[c.isNull() for c in columns]]
    return F.xxhash64(*whole), F.xxhash64(F.lit(1), *whole)


def _repeated_hashes(df: DataFrame, keys: Sequence[str]) -> tuple[Column, DataFrame | None]:
    """The hash of a row, and those hashes that several rows have; None if they are too many to broadcast.

    A task that counts hashes needs a third of the memory that whole rows take.
    """
    checkpoint_root(df.sparkSession)
    first, second = _row_hashes([F.col(f"`{k}`") for k in keys])
    repeated = (df.groupBy(first.alias("_hash"), second.alias("_hash_2")).agg(F.count(F.lit(1)).alias("_copies"))
                .where("_copies > 1").select("_hash").distinct().checkpoint())
    return first, F.broadcast(repeated) if repeated.count() <= MAX_HASHES else None


def repeat_groups(df: DataFrame, id_col: str = "line_id",
                  keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row per group of two or more repeats: first and last id and size."""
    keys = _key_columns(df, id_col)
    row_hash, repeated = _repeated_hashes(df, keys)
    if repeated is not None:
        df = df.join(repeated, row_hash == F.col("_hash"), "left_semi")
    groups = df.groupBy(*keys).agg(
        F.min(id_col).alias(f"first_{id_col}"),
        F.max(id_col).alias(f"last_{id_col}"),
        F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select(
        *keep, f"first_{id_col}", f"last_{id_col}", "n_copies")


def drop_repeats(df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Keep, of every group of repeats, the row with the smallest id; columns unchanged."""
    keys = _key_columns(df, id_col)
    row_hash, repeated = _repeated_hashes(df, keys)
    if repeated is None:
        return df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(*df.columns)
    same = row_hash == F.col("_hash")
    kept = df.join(repeated, same, "left_semi").groupBy(*keys).agg(F.min(id_col).alias(id_col))
    return df.join(repeated, same, "left_anti").unionByName(kept)


def mark_repeats(df: DataFrame, id_col: str = "line_id", out: str = "is_repeat") -> DataFrame:
    """Add ``out``: whether some row with a smaller id is equal in every other column.

    Only groups that do have repeats are joined back, so a row copied into a
    third of the table is one row of the smaller side.
    """
    keys = _key_columns(df, id_col)
    first = f"first_{id_col}"
    groups = repeat_groups(df, id_col, keep=keys).drop(f"last_{id_col}", "n_copies")
    groups = bounded_broadcast(groups.checkpoint()).alias("g")
    same = reduce(and_, [F.col(f"t.`{c}`").eqNullSafe(F.col(f"g.`{c}`")) for c in keys])
    return df.alias("t").join(groups, same, "left").select(
        "t.*", F.coalesce(F.col(f"t.`{id_col}`") > F.col(f"g.`{first}`"), F.lit(False)).alias(out))


def count_differences(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Distinct rows that two tables of equal columns hold a different number of times.

    Each comes with how often each table has it, in the columns ``left_name`` and
    ``right_name``.  NULL equals NULL and text is compared exactly.  Rows are first
    counted by a 128-bit hash, so that of rows the tables share only hashes are
    shuffled.  Rows whose hashes differ in number are then counted as they are.
    """
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError(f"the tables have other columns: {sorted(set(left.columns) ^ set(right.columns))}")
    checkpoint_root(left.sparkSession)
    one, none = F.lit(1), F.lit(0)
    both = left.withColumns({left_name: one, right_name: none}).unionByName(
        right.withColumns({left_name: none, right_name: one}))
    columns = [F.col(f"`{c}`") for c in left.columns]
    row_hash, second = _row_hashes(columns)
    uneven = (both.groupBy(row_hash.alias("_hash"), second.alias("_hash_2"))
              .agg(F.sum(F.col(left_name) - F.col(right_name)).alias("_more")).where("_more <> 0")
              .select("_hash").distinct().checkpoint())
    if uneven.count() <= MAX_HASHES:
        both = both.join(F.broadcast(uneven), row_hash == F.col("_hash"), "left_semi")
    return (both.groupBy(*columns)
            .agg(F.sum(left_name).alias(left_name), F.sum(right_name).alias(right_name))
            .where(F.col(left_name) != F.col(right_name)))
