"""Benchmark decontamination: short test items found inside long documents.

Each item is sketched by MinHash: the shingles that come first under each of a
number of hash functions.  If a document contains a share c of an item's
shingles, it contains each of these with probability c, however long the
document is.  Items are partitioned by size: larger ones get longer sketches,
and a document is only searched for items that it is long enough to contain.
Documents that hold part of a sketch are candidates; the share of the item's
shingles that they contain is then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.words import packed, row_key
from tripflow.session import bounded_broadcast, checkpoint_root
from tripflow.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
# Hash functions for items of up to so many shingles; at a share of 0.8, a sketch
# of 8 has no shingle in the document in 3 of a million cases.
SKETCHES = ((64, 8), (512, 12), (None, 16))
# Letters and digits count; case and punctuation don't.
NO_WORD = r"[^\p{L}\p{N}]+"


def normal_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def shingle_hashes(w: Column, length: int) -> Column:
    """Hashes of the runs of ``length`` words of ``w``."""
    return F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(1), F.size(w) - (length - 1)),
        lambda i: F.xxhash64(*[F.element_at(w, i + k) for k in range(length)])))


def item_shingles(items: DataFrame) -> DataFrame:
    """length, hash and item_id of the distinct shingles of each item, with their number.

    An item of fewer than five words is one shingle of all its words; one
    without words has none and is never found.
    """
    w = items.select("item_id", normal_words(F.col("text")).alias("w"))
    parts = [w.where(F.size("w") == n if n < SHINGLE_WORDS else F.size("w") >= n).select(
        "item_id", F.lit(n).alias("length"), F.explode(F.array_distinct(shingle_hashes(F.col("w"), n))).alias("hash"))
        for n in range(1, SHINGLE_WORDS + 1)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = found.distinct()
    return found.join(found.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles")), "item_id")


def sketches(shingles: DataFrame) -> DataFrame:
    """The shingles of each item that are least under one of its hash functions."""
    most = SKETCHES[-1][1]
    numbers = F.lit(most)
    for up_to, n in reversed(SKETCHES[:-1]):
        numbers = F.when(F.col("n_shingles") <= up_to, n).otherwise(numbers)
    ranked = shingles.withColumn("nth", F.explode(F.sequence(F.lit(1), numbers)))
    return (ranked.groupBy("item_id", "length", "n_shingles", "nth")
            .agg(F.min_by("hash", F.xxhash64("nth", "hash")).alias("hash"))
            .select("item_id", "length", "n_shingles", "hash").distinct())


def _holding(docs: DataFrame, wanted: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows of ``docs`` (row_key, w) exploded to those of their shingles that are wanted."""
    out = None
    for n in lengths:
        own = docs.select("row_key", F.size("w").alias("n_words"),
                          F.explode(shingle_hashes(F.col("w"), n)).alias("hash"))
        found = own.join(bounded_broadcast(wanted.where(F.col("length") == n)), "hash")
        out = found if out is None else out.union(found)
    return out


def contained_items(docs: DataFrame, items: DataFrame, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """row_key, item_id and share of the items that documents contain to ``min_contained`` or more.

    ``docs`` has row_key and text, ``items`` item_id and text.
    """
    checkpoint_root(docs.sparkSession)
    shingles = item_shingles(items).checkpoint()
    lengths = sorted(r.length for r in shingles.select("length").distinct().collect()) or [SHINGLE_WORDS]
    long_enough = F.col("n_words") >= min_contained * F.col("n_shingles")
    texts = docs.select("row_key", normal_words(F.col("text")).alias("w"))
    candidates = (_holding(texts, sketches(shingles), lengths).where(long_enough)
                  .select("row_key", "item_id").distinct().checkpoint())
    held = docs.join(candidates.select("row_key").distinct(), "row_key", "left_semi").select(
        "row_key", normal_words(F.col("text")).alias("w"))
    counted = (_holding(held, shingles, lengths).groupBy("row_key", "item_id", "n_shingles")
               .agg(F.count_distinct("hash").alias("n_found")))
    share = F.col("n_found") / F.col("n_shingles")
    return counted.join(candidates, ["row_key", "item_id"], "left_semi").where(
        share >= min_contained).select("row_key", "item_id", share.alias("contained"))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id and the share of the item contained, for each document and item it holds.

    Repeated rows of a table give one result; texts that are NULL hold nothing.
    """
    keyed = docs.select("doc_id", "text")
    keyed = keyed.select(row_key(keyed).alias("row_key"), "doc_id", "text")
    found = contained_items(keyed, items)
    return found.join(keyed.select("row_key", "doc_id"), "row_key").select(
        "doc_id", "item_id", "contained").distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    rows = packed(docs)
    found = contained_items(rows.select("row_key", F.col("doc.text").alias("text")), items)
    return rows.join(found.select("row_key").distinct(), "row_key", "left_anti").select("doc.*")


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "benchmark"))
