"""Catalog-table and Parquet sinks with the loader's create, append and replace rules.

* create_table_as - create and fill; an existing table is an error and stays.
* create_empty_table - drop any old table, create an empty one from a schema.
* append_table - insert by column name, keep repeated rows, create if absent.
* replace_table - replace schema and rows.  Rows are first written to a
  staging table, which fully converts and validates them; only then is the
  old table dropped and the staging table renamed, so a bad value leaves the
  old table intact.
* write_parquet - overwrite a Parquet data set, optionally only the
  partitions present in the new rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableExistsError(RuntimeError):
    pass


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` from ``df``; fail, leaving it unchanged, if it exists."""
    spark = df.sparkSession
    if table_exists(spark, name):
        raise TableExistsError(f"table {name} already exists")
    df.write.mode("errorifexists").saveAsTable(name)
    return spark.table(name)


def create_empty_table(df: DataFrame, name: str) -> DataFrame:
    """Drop ``name`` if present and create it empty with ``df``'s columns."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.limit(0).write.mode("errorifexists").saveAsTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str, add_columns: bool = False) -> DataFrame:
    """Append rows by column name, creating the table if it is absent.

    Columns the table has but ``df`` lacks are NULL.  A column of ``df`` that the
    table lacks is an error or, with ``add_columns``, is added to the table and NULL
    for the rows already there.  Repeated rows are kept.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.write.mode("errorifexists").saveAsTable(name)
        return spark.table(name)
    target = spark.table(name).schema
    unknown = [f for f in df.schema.fields if f.name not in target.fieldNames()]
    if unknown and not add_columns:
        raise ValueError(f"table {name} has no columns {[f.name for f in unknown]}")
    if unknown:
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in unknown)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({added})")
        target = spark.table(name).schema
    aligned = df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])
    aligned.write.mode("append").saveAsTable(name)
    return spark.table(name)


def stage_table(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new table beside ``name`` and return that table's name."""
    spark = df.sparkSession
    db, table = _split(name)
    staging = f"{db + '.' if db else ''}{table}__staging_{uuid.uuid4().hex[:10]}"
    try:
        df.write.mode("errorifexists").saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
        raise
    return staging


def put_in_place(spark: SparkSession, staging: str, name: str) -> DataFrame:
    """Give a table of :func:`stage_table` its name; an old table is dropped only after that."""
    old = f"{staging}_old"
    replaced = spark.catalog.tableExists(name)
    if replaced:
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(old)}")
    spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(name)}")
    if replaced:
        spark.sql(f"DROP TABLE {_quote(old)}")
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with ``df``.

    The old table survives a failed write, and is dropped only once the new one
    has its name.
    """
    return put_in_place(df.sparkSession, stage_table(df, name), name)


def nullable(df: DataFrame) -> DataFrame:
    """The same rows with every column declared nullable."""
    return df.select(*[F.when(F.col(c).isNotNull(), F.col(c)).alias(c) for c in df.columns])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  only_new_partitions: bool = False) -> None:
    """Overwrite a Parquet data set.

    With ``only_new_partitions`` only the partitions that receive rows are
    replaced and all others keep their files.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if only_new_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
