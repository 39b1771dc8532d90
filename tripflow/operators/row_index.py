"""Gap-free, file-order row numbers for rows scanned from files.

``monotonically_increasing_id`` is consecutive inside one scan partition but
jumps between partitions, and a partition may hold several files or a slice
of one large file.  The row number of a line inside its file is therefore
``offset of its split + (id - smallest id of the split)``, where a split is
one (file, block start) slice.  The per-split counts form a table with one
row per split; its running sums give the offsets.  The big scan is never
shuffled or sorted: it meets the split table in a broadcast (or, for an
unusually large number of splits, a shuffle) join.

Spark may cut the same files into other splits each time it scans them, so
rows and counts must come from one scan.  Positioned rows are therefore
written once to the shared work folder, and every later pass reads that copy.

The split-count pass can carry further per-split aggregates (the CSV loader
adds its type-inference counts), so one scan serves both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, new_work_dir

FILE_COL = "_tf_file"
SPLIT_COL = "_tf_split"
ROW_ID_COL = "_tf_rid"


def with_scan_position(scan: DataFrame) -> DataFrame:
    """Attach the file, split start and scan row id to every row.

    Must be applied directly to a file scan, before any filter or shuffle.
    """
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.file_block_start").alias(SPLIT_COL),
        F.monotonically_increasing_id().alias(ROW_ID_COL),
    )


def keep_positions(positioned: DataFrame) -> DataFrame:
    """Write positioned rows to the shared work folder and return that copy.

    Columns are stored under their place, so any column name is allowed.
    """
    stored = positioned.toDF(*[f"c{i}" for i in range(len(positioned.columns))])
    path = new_work_dir(positioned.sparkSession, "positioned") + "/rows"
    stored.write.parquet(path)
    return positioned.sparkSession.read.schema(stored.schema).parquet(path).toDF(*positioned.columns)


def split_table(positioned: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One checkpointed row per split: its offset in its file, first row id, extra aggregates.

    ``positioned`` comes from :func:`keep_positions`.
    """
    splits = positioned.groupBy(FILE_COL, SPLIT_COL).agg(
        F.count(F.lit(1)).alias("_tf_n"), F.min(ROW_ID_COL).alias("_tf_first"), *extra_aggs)
    before = Window.partitionBy(FILE_COL).orderBy(SPLIT_COL).rowsBetween(
        Window.unboundedPreceding, -1)
    return splits.withColumn(
        "_tf_offset", F.coalesce(F.sum("_tf_n").over(before), F.lit(0))
    ).checkpoint(eager=True)


def apply_split_offsets(positioned: DataFrame, splits: DataFrame,
                        index_col: str = "index") -> DataFrame:
    side = splits.select(FILE_COL, SPLIT_COL, "_tf_first", "_tf_offset")
    joined = positioned.join(bounded_broadcast(side), [FILE_COL, SPLIT_COL])
    return joined.withColumn(
        index_col, F.col("_tf_offset") + F.col(ROW_ID_COL) - F.col("_tf_first")
    ).drop("_tf_offset", "_tf_first")


def add_row_index(positioned: DataFrame, index_col: str = "index") -> DataFrame:
    """Number rows 0..n-1 in file order, separately for every file.

    ``positioned`` comes from :func:`with_scan_position`.
    """
    kept = keep_positions(positioned)
    return apply_split_offsets(kept, split_table(kept), index_col)
