"""Runs of words that repeat with a fixed period, found in texts of any length.

Periods are searched by octave: 1, 2-3, 4-7 and so on.  For the octave from k to
2k - 1 a text is cut into overlapping tiles, which are solved on their own: from
each k-th word, Z-functions to the right and to the left tell how far every
period of the octave holds.  The pieces meet again by text and period, where
those that touch are stitched to one run.  Only tiles in which a block of k words
comes again within the octave are sent, so texts without runs are not shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.llm.words import words
from tripflow.session import checkpoint_root, new_work_dir

MIN_WORDS = 6
# Times that a period must fit into its run; the search relies on four or more.
MIN_PERIODS = 4
# Words of a tile without its margins, at least; larger octaves take eight blocks.
TILE_WORDS = 4096
# Numbers of tiles that a task passes on at a time.
HELD_NUMBERS = 2_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def z_function(items: list[int], upto: int) -> list[int]:
    """For each position below ``upto``, how many items from there on equal those at the start."""
    n = len(items)
    z = [0] * upto
    left = right = 0
    for i in range(1, min(upto, n)):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def word_numbers(text: str) -> np.ndarray:
    """A number for each word of a text, equal for equal words."""
    found = text.encode().split()
    number = dict(zip(found, range(len(found))))
    return np.fromiter(map(number.__getitem__, found), np.int64, len(found))


def candidates(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Octaves k with multiples of k and periods that may hold from there on, in this order.

    A run of period q holds at least two neighbouring blocks of k words that come
    again q words later.  Blocks are compared by hashes, which can only add some.
    """
    n, k = len(numbers), 1
    hashes = (numbers.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> np.uint32(15)
    while n >= MIN_PERIODS * k:
        blocks = len(hashes) // k
        later = np.zeros(blocks * k, np.uint32)
        later[:len(hashes) - k] = hashes[k:][:blocks * k]
        same = later.reshape(blocks, k) == hashes[:blocks * k:k, None]
        if same.any():
            pair = np.zeros((blocks + 1, k), bool)
            pair[1:-1] = same[:-1] & same[1:]
            block, q = np.nonzero(pair[:-1] | pair[1:])
            if len(block):
                yield k, block * k, q + k
        hashes = hashes[:-k] * np.uint32(0x85EBCA77) + hashes[k:]
        k *= 2


def tiles(texts: DataFrame) -> DataFrame:
    """a, b, octave, begin, blocks, periods and numbers of each tile that may hold part of a run.

    ``texts`` has text and its key (a, b).
    """
    columns = ["a", "b", "octave", "begin", "blocks", "periods", "numbers"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for a, b, text in zip(batch["a"], batch["b"], batch["text"]):
                numbers = word_numbers(text)
                for k, blocks, periods in candidates(numbers):
                    core = blocks // max(8 * k, TILE_WORDS)
                    ends = np.flatnonzero(np.diff(core, append=-1)) + 1
                    for i, j in zip([0, *ends], ends):
                        begin = max(0, int(blocks[i]) - 2 * k)
                        rows.append((a, b, k, begin, blocks[i:j], periods[i:j], numbers[begin:blocks[j - 1] + 4 * k]))
                        held += 2 * (j - i) + len(rows[-1][-1])
                    if held > HELD_NUMBERS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    return texts.mapInPandas(
        cut, "a bigint, b bigint, octave bigint, begin bigint, blocks array<bigint>, periods array<bigint>, "
             "numbers array<bigint>")


def solve(tiles: DataFrame) -> DataFrame:
    """a, b, period, lo, hi: stretches in which each word equals the one a period later."""
    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row.a, row.b, *stretch) for row in batch.itertuples() for stretch in stretches(
                row.octave, row.begin, row.blocks.tolist(), row.periods.tolist(), row.numbers.tolist())]
            yield pd.DataFrame(found, columns=["a", "b", "period", "lo", "hi"])

    return tiles.mapInPandas(solved, "a bigint, b bigint, period bigint, lo bigint, hi bigint")


def stretches(k: int, begin: int, blocks: list[int], periods: list[int],
              numbers: list[int]) -> Iterator[tuple[int, int, int]]:
    """Period, first and end position of each stretch that the Z-functions of a tile's blocks show."""
    end_of: dict[int, int] = {}
    for block, pairs in itertools.groupby(zip(blocks, periods), lambda pair: pair[0]):
        # A stretch seen from an earlier block is known up to its end.
        new = [q for _, q in pairs if end_of.get(q, 0) < block + k]
        if not new:
            continue
        at = block - begin
        right = z_function(numbers[at:], 2 * k)
        # The left part ends two blocks on, where every new period has been seen to hold.
        left = z_function(numbers[:at + 2 * k][::-1], 2 * k)
        for q in new:
            if right[q] >= k:
                end_of[q] = block + right[q]
                yield q, block + 2 * k - q - left[q], end_of[q]


def stitch(pieces: DataFrame, min_words: int, min_periods: int) -> DataFrame:
    """a, b and the sorted runs of each text, from stretches that may touch or overlap."""
    before = Window.partitionBy("a", "b", "period").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("a", "b", "period").orderBy("lo", "hi")
    new = F.coalesce(F.col("lo") > F.max("hi").over(before), F.lit(True))
    length = F.max("hi") - F.min("lo") + F.col("period")
    return (pieces.distinct().withColumn("new", new.cast("int")).withColumn("nth", F.sum("new").over(so_far))
            .groupBy("a", "b", "period", "nth").agg(F.min("lo").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(min_words), min_periods * F.col("period")))
            # A run also holds for multiples of its period.
            .groupBy("a", "b", "start", "length").agg(F.min("period").alias("period"))
            .groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))


@F.pandas_udf(StringType())
def without_repeats(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The words of each text, joined by blanks, less those from a start to its end; NULL for NULL."""
    def collapsed(text: str | None, starts: np.ndarray, ends: np.ndarray) -> str | None:
        if text is None:
            return None
        found = text.encode().split()
        depth = np.zeros(len(found) + 1, np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, ends, -1)
        return b" ".join(itertools.compress(found, np.cumsum(depth[:-1]) == 0)).decode()
    return pd.Series(map(collapsed, text, starts, ends), dtype=object)


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """``docs`` with the columns runs and collapsed_text added (or replaced).

    A run is a longest stretch of words in which each equals the one a period
    earlier, with the smallest such period; it has at least ``min_words`` words
    and ``min_periods`` periods.  runs gives start (word number from 0), length and
    period of each, in that order.  collapsed_text keeps of each run only its first
    period, with one blank between words.  NULL and blank texts have no runs and an
    empty collapsed text.  Repeated rows stay, each with its result.
    """
    if min_periods < MIN_PERIODS:
        raise ValueError(f"runs of fewer than {MIN_PERIODS} periods are not searched")
    spark = docs.sparkSession
    checkpoint_root(spark)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # 128 bits name a text; equal texts have equal runs.
    key = F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b")
    # Tiles are spread anew, as a long text has many of them.
    spread = tiles(docs.select(*key, whole.alias("text"))).repartition("a", "b", "octave", "begin")
    path = new_work_dir(spark, "runs") + "/texts"
    stitch(solve(spread), min_words, min_periods).write.parquet(path)
    found = spark.read.parquet(path).withColumnRenamed("runs", "found_runs")

    # By a shuffle at every size, as the texts with runs grow with all texts.
    packed = docs.select(*key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = packed.join(found.hint("merge"), ["a", "b"], "left").withColumn(
        "whole", F.coalesce(F.col("doc")[text], F.lit("")))
    some = F.col("found_runs").isNotNull()
    starts = F.transform("found_runs", lambda r: r["start"] + r["period"])
    ends = F.transform("found_runs", lambda r: r["start"] + r["length"])
    shorter = without_repeats(F.when(some, F.col("whole")), starts, ends)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed_text")]
    return joined.select(*kept, F.coalesce("found_runs", F.array().cast(RUNS)).alias("runs"),
                         F.coalesce(shorter, one_line("whole")).alias("collapsed_text"))


def one_line(text: str) -> Column:
    """The words of a text with one blank between them."""
    return F.array_join(words(F.col(text)), " ")


def run_digests(found: DataFrame) -> DataFrame:
    """doc_id, number of runs, the longest run, and SHA-256 digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    top = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("top"),
                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    length, start, period = F.col("top.length"), -F.col("top.before"), -F.col("top.shorter")
    return top.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                      F.call_function("div", 1000 * length, period).alias("exponent_milli"),
                      "runs_sha256", "collapsed_sha256")
