"""Mixing sources to target weights by systematic sampling.

Documents are put in order of source and size.  Each adds its expected copies
to a running sum that starts at one random offset per source, and comes out once
for every whole number the sum passes.  As neighbours have like sizes, the words
taken from a source miss its target by about one large document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.words import packed, pick_rows, words
from tripflow.session import checkpoint_root
from tripflow.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """source, source_size and target of every source.

    Sources by code point, NULL last, take the weights in turn.  The mix has
    ``mix_share`` times all sizes.  A target stops at ``max_repeats`` times its
    source's size; what it can't take is shared among the others by weight.
    So all targets are the same multiple of their weight, or at their limit.
    """
    if not 0 <= mix_share <= max_repeats:
        raise ValueError("mix_share must be between 0 and max_repeats")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "*", F.get(F.array(*map(F.lit, weights)), (rank % len(weights))).alias("weight"))
    limit = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * mix_share
              - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_repeats)
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = sources.select("*", level.alias("level"), F.row_number().over(by_limit).alias("nth"))
    # The first level that its own source can take holds for all later ones.
    fits = F.col("level") <= F.col("source_size") * max_repeats / F.col("weight")
    first = F.min(F.when(fits, F.struct("nth", "level"))).over(everything)
    shared = F.coalesce(first["level"], F.lit(float("inf")))
    return levels.select("source", "source_size",
                         F.least(F.col("source_size") * max_repeats, shared * F.col("weight")).alias("target"))


def copies_to_take(sizes: DataFrame, seed: int = SEED, **mix) -> DataFrame:
    """Adds source_size, target and n_copies to rows of source, size and an orderable ``tie``."""
    checkpoint_root(sizes.sparkSession)
    in_order = (sizes.repartitionByRange(F.col("source").asc_nulls_last(), F.col("size").desc(), "tie")
                .sortWithinPartitions(F.col("source").asc_nulls_last(), F.col("size").desc(), "tie")
                .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    # The upper bits of a place number the partition, the lower ones the rows within it.
    in_order = in_order.withColumn("in_part", F.shiftright("place", 33))
    parts = in_order.groupBy("source", F.col("in_part").alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", "first",
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"))
    targets = source_targets(in_order, **mix)
    parts = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(
        parts["source"].alias("of"), "part", "first", "n_before", "source_size", "target")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    nth = F.col("n_before") + F.col("place") - F.col("first")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    taken: Column = F.floor((nth + 1) * each + offset) - F.floor(nth * each + offset)
    return in_order.join(
        parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_part") == F.col("part"))).select(
            *sizes.columns, "source_size", "target", taken.alias("n_copies"))


def mix_plan(docs: DataFrame, **mix) -> DataFrame:
    """doc_id, size, source_size, target, taken and n_copies of every document.

    A document's size is its number of words, 0 for NULL or blank text.  Every
    input row is a document, repeated rows too.  ``taken`` counts the words that
    the mix takes from it.  Runs over the same documents agree.
    """
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                        F.struct("doc_id", F.xxhash64("text")).alias("tie"))
    return copies_to_take(sizes.checkpoint(), **mix).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"), "n_copies")


def mix(docs: DataFrame, **mix_options) -> DataFrame:
    """The mixed documents with all their columns, each as often as it is taken."""
    rows = packed(docs)
    sizes = rows.select(F.col("doc.source").alias("source"), F.size(words(F.col("doc.text"))).alias("size"),
                        F.col("row_key").alias("tie"))
    keys = (copies_to_take(sizes.checkpoint(), **mix_options).groupBy(F.col("tie").alias("row_key"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("n_copies").cast("int").alias("n_copies"))
            .where("n_copies > 0"))
    return pick_rows(rows, keys).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("n_copies")))).select("doc.*")


def mix_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes from each."""
    return mix_plan(read_table(spark, tables_dir, "documents"))
