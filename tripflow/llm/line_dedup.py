"""Fuzzy duplicate lines: MinHash bands find candidates, exact Jaccard similarity decides.

A line's shingles are its windows of eight characters, those at its end filled
up, without regard to case.  Lines that agree in a band of MinHash values form a
candidate group; within it, lines of which 80% of the shingles agree are
linked, and of all lines linked to one another the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.links import links_in_groups, spanning_links
from tripflow.llm.words import BLANKS, packed, row_key
from tripflow.operators.graph import connected_components
from tripflow.session import bounded_broadcast, checkpoint_root
from tripflow.sources.tables import read_table

SHINGLE_CHARS = 8
MIN_SIMILARITY = 0.8
# Lines of similarity 0.8 agree in one of 9 bands of 4 values in 99% of cases.
BANDS, BAND_ROWS = 9, 4
# Characters hashed at once: few enough for a processor's cache.
HASHED = 1 << 16
# Lines that a task remembers, so as not to pass them on again.
REMEMBERED = 1_000_000


def _minhash_bands(lines: list[str]) -> np.ndarray:
    """The band keys of each line, a row of ``BANDS`` numbers."""
    rnd = np.random.default_rng(11)
    factors = rnd.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
    flips = rnd.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)
    pad = "\0" * (SHINGLE_CHARS - 1)
    chars = np.frombuffer("".join(x + pad for x in lines).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(sizes + len(pad)) - sizes - len(pad)
    n = len(chars) - len(pad)
    hashes = np.zeros(n, np.uint32)
    for i in range(SHINGLE_CHARS):
        hashes = hashes * np.uint32(0x01000193) + chars[i:i + n]
    hashes ^= hashes >> np.uint32(16)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    # Every second section is a line; those between hold windows of filling only.
    sections = np.stack([starts, starts + sizes], axis=1).ravel()[:-1]
    keys = np.zeros((len(lines), BANDS), np.uint64)
    mixed = np.empty_like(hashes)
    for i, (factor, flip) in enumerate(zip(factors, flips)):
        np.multiply(np.bitwise_xor(hashes, flip, out=mixed), factor, out=mixed)
        least = np.minimum.reduceat(mixed, sections)[::2]
        band = i // BAND_ROWS
        keys[:, band] = (keys[:, band] + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ least
    return keys.view(np.int64)


def band_keys(lines: list[str]) -> np.ndarray:
    """The MinHash band keys of lines, none of them empty; a row for each line."""
    lines, out, i = [x.lower() for x in lines], [], 0
    while i < len(lines):
        k, size = i, 0
        while k < len(lines) and (k == i or size < HASHED):
            size += len(lines[k])
            k += 1
        out.append(_minhash_bands(lines[i:k]))
        i = k
    return np.concatenate(out)


def banded_lines(lines: DataFrame) -> DataFrame:
    """key and line_hash: a row for each band of a line; a task passes on a frequent line once."""
    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            new = batch.drop_duplicates("line_hash")
            new = new[[h not in seen for h in new["line_hash"]]]
            if len(seen) > REMEMBERED:
                seen.clear()
            seen.update(new["line_hash"])
            if len(new):
                yield pd.DataFrame({"key": band_keys(new["line"].tolist()).ravel(),
                                    "line_hash": np.repeat(new["line_hash"].to_numpy(), BANDS)})
    return lines.select("line_hash", "line").mapInPandas(bands, "key bigint, line_hash bigint")


def _shingle_sets(lines: list[str]) -> list[set]:
    """The distinct shingles of each line.

    Eight characters of a byte each are one number, which is much faster to make
    and to compare than text.
    """
    filled = [x.lower() + "\0" * (SHINGLE_CHARS - 1) for x in lines]
    try:
        return [set(np.ndarray(len(x) - SHINGLE_CHARS + 1, np.uint64, x.encode("latin-1"), strides=1).tolist())
                for x in filled]
    except UnicodeEncodeError:
        return [{x[i:i + SHINGLE_CHARS] for i in range(len(x) - SHINGLE_CHARS + 1)} for x in filled]


def _similar_lines(rows: pd.DataFrame) -> list[tuple[int, int]]:
    sets = _shingle_sets(rows["line"].tolist())
    sizes = np.array([len(s) for s in sets])

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        near = low >= MIN_SIMILARITY * high
        for k in np.flatnonzero(near):
            both = len(sets[i] & sets[others[k]])
            near[k] = both >= MIN_SIMILARITY * (low[k] + high[k] - both)
        return near
    return spanning_links(len(sets), similar)


def lines_of(docs: DataFrame) -> DataFrame:
    """row_key, doc_id, line_no, line and line_hash of each line with more than blanks."""
    return (docs.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.btrim("line", F.lit(BLANKS)) != "").withColumn("line_hash", F.xxhash64("line")))


def candidate_groups(banded: DataFrame) -> DataFrame:
    """grp and item: the distinct lines of each band that has several.

    Near copies often share many bands.  Bands with the same lines are one group,
    so these are compared once.
    """
    band = Window.partitionBy("key")
    members = F.struct(F.count("*").over(band), F.bit_xor(F.xxhash64("line_hash")).over(band))
    return (banded.distinct().withColumn("n", F.count("*").over(band)).withColumn("grp", F.xxhash64(members))
            .where("n > 1").select("grp", F.col("line_hash").alias("item")).distinct())


def line_classes(lines: DataFrame) -> DataFrame:
    """line_hash and class of the distinct lines that are similar to another."""
    candidates = candidate_groups(banded_lines(lines)).checkpoint()
    wanted = candidates.select(F.col("item").alias("line_hash")).distinct()
    texts = (lines.select("line_hash", "line").join(bounded_broadcast(wanted), "line_hash")
             .dropDuplicates(["line_hash"]).select(F.col("line_hash").alias("item"), "line"))
    return connected_components(links_in_groups(candidates.join(texts, "item"), _similar_lines)).select(
        F.col("node").alias("line_hash"), F.col("label").alias("class"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats or nearly repeats an earlier one, with the line that stays for it.

    ``docs`` has row_key, doc_id and text.  Returns row_key, doc_id, line_no,
    kept_doc_id and kept_line_no.  Lines count from 0.  Documents are in order
    of doc_id (those without one last), then of row_key.  Blank lines are no
    repeats.
    """
    checkpoint_root(docs.sparkSession)
    lines = lines_of(docs)
    classes = line_classes(lines)
    places = lines.drop("line").checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "line_no")
    distinct = places.groupBy("line_hash").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n"))
    named = distinct.join(classes, "line_hash", "left").withColumn("class", F.coalesce("class", "line_hash"))
    kept = named.groupBy("class").agg(F.min("place").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = named.join(kept.drop("n"), "class").select("line_hash", "kept")
    return (places.select("line_hash", "doc_id", "row_key", "line_no", place.alias("place"))
            .join(repeated, "line_hash").where(F.col("place") != F.col("kept"))
            .select("row_key", "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.line_no").alias("kept_line_no")))


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, kept_doc_id and kept_line_no of every repeated line (see ``repeated_lines``).

    Rows that repeat in doc_id and text count as one document.
    """
    keyed = docs.select("doc_id", "text")
    return repeated_lines(keyed.select(row_key(keyed).alias("row_key"), "doc_id", "text")).distinct().drop("row_key")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents less their repeated lines, with all columns.

    A document that loses lines and keeps none but blank ones is dropped; equal
    rows count as one document.  If there is a column n_chars, it follows the
    new text.
    """
    rows = packed(docs)
    texts = rows.select("row_key", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"))
    dropped = repeated_lines(texts).groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))
    # Of equal rows, each has its lines dropped alike.
    lines = F.filter(F.transform(F.split("doc.text", "\n"), lambda x, i: F.struct(x.alias("line"), i.alias("no"))),
                     lambda x: ~F.array_contains("dropped", x["no"]))
    text = F.array_join(F.transform(lines, lambda x: x["line"]), "\n")
    cut = rows.join(dropped, "row_key", "left").withColumn(
        "text", F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(text))
    cut = cut.where(F.col("dropped").isNull() | (F.btrim("text", F.lit(BLANKS)) != ""))
    new = {"text": F.col("text"), "n_chars": F.when(
        F.col("dropped").isNotNull(), F.length("text")).otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return cut.select(*[(new[c].cast(docs.schema[c].dataType) if c in new else F.col(f"doc.`{c}`")).alias(c)
                        for c in docs.columns])


def find_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of the documents table."""
    return find_repeated_lines(read_table(spark, tables_dir, "documents"))
