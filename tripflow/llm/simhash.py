"""Near-duplicate documents by SimHash fingerprints, searched with fuzzy Golay-code keys.

A fingerprint has 64 bits.  It is cut into three segments, each decoded with
the binary Golay code, whose 4096 codewords of 23 bits lie so that every word is
within 3 bits of exactly one.  If two fingerprints differ in at most four bits,
two of their segments differ in at most two bits together; then the codewords
near those segments have a pair in common when each fingerprint is filed under
the nearest codeword of one segment with every codeword within 4 bits of the
other.  Those 3 to 33 keys (29 on average) find all links, and only fingerprints
that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.links import links_in_groups, spanning_links
from tripflow.llm.words import packed, pick_rows
from tripflow.operators.graph import connected_components
from tripflow.session import checkpoint_root
from tripflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# First bit and length of each segment of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
# Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, letters A-Z lower-cased; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    n = max(1, len(found) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[shingle_words - 1:] if len(found) >= shingle_words else ends[-1:]
    of = xxhash.xxh64_intdigest
    hashes = np.fromiter((of(joined[s:e], HASH_SEED) for s, e in zip(starts[:n].tolist(), last.tolist())),
                         np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        part = hashes[i:i + COUNTED]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column as signed 64-bit numbers."""
    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts],
                                  np.uint64).view(np.int64))
    return of_texts(text)


@cache
def _error_patterns() -> np.ndarray:
    """Per remainder of a 23-bit word, the differences to the codewords within 4 bits.

    The nearest codeword comes first; missing ones repeat it.
    """
    near: list[list[int]] = [[] for _ in range(2048)]
    for bits in range(5):
        for at in combinations(range(23), bits):
            error = sum(1 << i for i in at)
            near[int(_remainder(np.array([error]))[0])].append(error)
    width = max(map(len, near))
    return np.array([x + x[:1] * (width - len(x)) for x in near])


def _remainder(found: np.ndarray) -> np.ndarray:
    found = found.copy()
    for i in range(22, 10, -1):
        found ^= np.where(found >> i & 1, GENERATOR << (i - 11), 0)
    return found


def golay_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, keys): the keys under which each fingerprint is filed."""
    near = []
    for first, length in SEGMENTS:
        part = (fps.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        near.append((part[:, None] ^ _error_patterns()[_remainder(part)]) >> 11)
    keys = []
    for k, (a, b) in enumerate(combinations(range(3), 2)):
        of_a, of_b = near[a], near[b]
        both = np.concatenate([of_a[:, :1] << 12 | of_b, of_a[:, 1:] << 12 | of_b[:, :1]], axis=1)
        keys.append(both | k << 24)
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]


def fingerprint_components(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of each distinct fingerprint that is linked to another.

    ``fps`` has a bigint column fp.  Fingerprints link if they differ in at most
    ``max_bits`` bits (0 to 4).  Returns (fp, component), the component named
    by one of its fingerprints; fingerprints without links are left out.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            at, keys = golay_keys(fps)
            yield pd.DataFrame({"grp": keys, "item": fps[at]})

    def find(rows: pd.DataFrame) -> list[tuple[int, int]]:
        own = rows["item"].to_numpy().view(np.uint64)
        return spanning_links(len(own), lambda i, others: np.bitwise_count(own[others] ^ own[i]) <= max_bits)

    members = fps.select("fp").distinct().mapInPandas(filed, "grp bigint, item bigint")
    return connected_components(links_in_groups(members, find)).select(
        F.col("node").alias("fp"), F.col("label").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` has doc_id and text; other columns are ignored.  Returns a row per
    input row, repeated rows included: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id among the documents reached over links
    (NULL if none of them has an id).  NULL and blank texts have fingerprint zero
    and are linked like any other.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    named = first.join(fingerprint_components(first, max_bits), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(least, "component").select("fp", "component_id")
    return marked.join(ids, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The documents less near-duplicates: of each component, the one with the smallest doc_id.

    All columns stay.  Documents without an id come after those with one, and
    ties are broken by the rows' values; of equal rows one stays.
    """
    checkpoint_root(docs.sparkSession)
    rows = packed(docs)
    marked = rows.select("row_key", F.col("doc.doc_id").alias("doc_id"),
                         fingerprints(F.col("doc.text"), shingle_words).alias("fp")).checkpoint()
    parts = fingerprint_components(marked, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    best = (marked.groupBy("fp", "row_key", "doc_id").agg(F.count(F.lit(1)).alias("row_count"))
            .join(parts, "fp", "left").groupBy(F.coalesce("component", "fp").alias("component"))
            .agg(F.min(F.struct(order.alias("order"), "row_count")).alias("first")))
    keys = best.select("first.order.row_key", "first.row_count")
    return pick_rows(rows, keys).select("doc.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
