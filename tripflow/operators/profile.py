"""Table inspection: shape and types, first rows, CREATE TABLE preview, chunk sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trip_schema import SQL_TYPE_NAMES


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, type, and the table's row and column counts.

    The row count is one aggregate (for Parquet answered from file footers);
    the per-column rows are generated from the schema on that single row, so
    no join is needed.
    """
    fields = df.schema.fields
    specs = F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields)])
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.inline(specs), "n_rows", F.lit(len(fields)).cast("bigint").alias("n_columns"))


def head_rows(df: DataFrame, n: int = 5, order_col: str = "line_id") -> DataFrame:
    """The first ``n`` rows in file order; ``n = 0`` keeps only the columns.

    Ordering by the file-order column makes the pick deterministic; Spark
    runs it as a per-task top-n followed by a merge of n rows per task.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    return df.orderBy(order_col).limit(n)


def ddl_preview(df: DataFrame, drop: tuple[str, ...] = ("index",)) -> DataFrame:
    """The loader's CREATE TABLE columns for ``df``'s schema, one row per column.

    Derived from the schema of a planned (not executed) frame.
    """
    spark = df.sparkSession
    rows = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        t = f.dataType.simpleString()
        rows.append((len(rows) + 1, f.name, SQL_TYPE_NAMES.get(t, t.upper()), True))
    return spark.createDataFrame(
        rows, "ordinal bigint, column_name string, sql_type string, nullable boolean")


def chunk_counts_from_total(spark, total: int, chunksize: int) -> DataFrame:
    """Rows per chunk of ``chunksize`` consecutive lines, given the line total.

    Chunk k holds lines k*n .. k*n+n-1, so only the total is needed.  The
    chunk rows come from ``spark.range`` and are spread over the cluster
    however many chunks there are.
    """
    if chunksize < 1:
        raise ValueError("chunksize must be at least 1")
    n = int(chunksize)
    n_chunks = -(-int(total) // n)
    ids = spark.range(0, n_chunks)
    return ids.select(F.col("id").alias("chunk_id"),
                      F.least(F.lit(n).cast("bigint"), F.lit(int(total)) - F.col("id") * n).alias("n_rows"))


def with_chunk_id(df: DataFrame, chunksize: int, index_col: str = "index",
                  chunk_col: str = "chunk_id") -> DataFrame:
    """Number consecutive runs of ``chunksize`` lines: chunk_id = index div chunksize."""
    if chunksize < 1:
        raise ValueError("chunksize must be at least 1")
    return df.withColumn(chunk_col, F.floor(F.col(index_col) / F.lit(int(chunksize))).cast("bigint"))


def chunk_counts_from_index(df: DataFrame, chunksize: int, index_col: str = "index") -> DataFrame:
    """Rows per chunk computed from an existing file-order index."""
    if chunksize < 1:
        raise ValueError("chunksize must be at least 1")
    return df.groupBy(F.floor(F.col(index_col) / F.lit(int(chunksize))).cast("bigint").alias(
        "chunk_id")).agg(F.count(F.lit(1)).alias("n_rows"))
