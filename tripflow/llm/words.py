"""Column expressions and keys that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text; none for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc`` with a key over all its values.

    Packing keeps the caller's column names apart from those of an operator.
    Rows with the same key are equal in every column.
    """
    cols = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct(*cols).alias("doc"), row_key(docs).alias("row_key"))


def row_key(docs: DataFrame) -> Column:
    """128 bits that name a row by its values; NULL differs from every value."""
    cols = [F.col(f"`{c}`") for c in docs.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.xxhash64(nulls, *cols).alias("a"),
                    F.xxhash64(F.lit(1), nulls, *reversed(cols)).alias("b"))


def pick_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``packed`` documents per row key in ``keys``, with the other columns of ``keys``.

    ``keys`` has row_key (unique) and row_count, the number of equal rows that
    carry it.  Only keys with several equal rows are reduced to one.
    """
    found = docs.join(keys, "row_key")
    repeated = F.col("row_count") > 1
    return (found.where(~repeated)
            .unionByName(found.where(repeated).dropDuplicates(["row_key"])))
