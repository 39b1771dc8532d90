"""How far the sources of a language differ in their words, and which words set a source apart.

Every (lang, source) group is a sparse row of term counts.  Two groups are
compared over all kept terms of their language, also those that neither has, as
smoothing gives every term a share.  A group scatters its terms through the
term-major index into an accumulator with a cell for each other source, so
pairs of postings are never written out.  The index holds only terms that occur;
what absent terms add depends on the smoothed share of a zero count alone and is
put in by :func:`baselines`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, checkpoint_root
from tripflow.sources.tables import read_table

MIN_DOCS = 10
TOP_TERMS = 10
# Shares are whole numbers in units of a billionth.
UNITS = 1_000_000_000
# Terms a task counts before it passes them on, and cells or postings it holds at once.
HELD_TERMS = 2_000_000
HELD_CELLS = 4_000_000
# Bytes of a text with letters A-Z lower-cased and all other ASCII but letters as blanks.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and n_docs (documents with the term), summed for each task.

    A term is a run of letters or characters beyond ASCII.  Each group also has
    the empty term, which counts its documents.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                if (lang, source) not in found:
                    found[lang, source] = Counter(), Counter()
                n, n_docs = found[lang, source]
                terms = text.encode().translate(FOLDED).split()
                n.update(terms)
                n_docs.update(set(terms))
                n_docs[b""] += 1
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from summed(found)
                found = {}
        yield from summed(found)

    def summed(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pd.DataFrame]:
        for (lang, source), (n, n_docs) in found.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in n_docs],
                                "n": [n[t] for t in n_docs], "n_docs": list(n_docs.values())})

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInPandas(count, "lang string, source string, term string, n bigint, n_docs bigint")


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term that comes ``n`` times among ``total`` of ``n_terms`` terms."""
    part = F.lit(UNITS).cast("decimal(10,0)") * (n + 2)
    return F.call_function("div", part, total + 2 * n_terms) + 1


def gap(p: Column, q: Column) -> Column:
    """What a term with the shares ``p`` and ``q`` adds to the divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def scatter(index: DataFrame) -> DataFrame:
    """lang, peer, other, value: sums over the terms that both sources have.

    ``index`` has a row per term with lang, n_peers and postings (peer, p, zero):
    each source that has the term, its share, and its share of an absent term.
    The value is what the term adds, less what the baselines hold for it.
    """
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            longest = pa.compute.max(pa.compute.list_value_length(batch["postings"])).as_py()
            step = max(1, HELD_CELLS // longest)
            for start in range(0, batch.num_rows, step):
                add_terms(batch.slice(start, step), rows)
                if sum(map(len, rows.values())) > HELD_CELLS:
                    yield from passed_on(rows)
                    rows = {}
        yield from passed_on(rows)

    def add_terms(batch: pa.RecordBatch, rows: dict[tuple[str, int], np.ndarray]) -> None:
        langs, n_peers = batch["lang"].to_pylist(), batch["n_peers"].to_numpy()
        size = pa.compute.list_value_length(batch["postings"]).to_numpy(zero_copy_only=False).astype(np.int64)
        begin = np.cumsum(size) - size
        postings = batch["postings"].flatten()
        peer, p, zero = (postings.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        term = np.repeat(np.arange(len(size)), size)
        lang_no = pd.factorize(np.array(langs, dtype=object))[0][term]
        order = np.lexsort((peer, lang_no))
        cuts = np.flatnonzero(np.diff(lang_no[order]) | np.diff(peer[order])) + 1
        for own in np.split(order, cuts):
            at = term[own]
            # Positions of all postings of the group's terms, term by term.
            met = np.repeat(begin[at] - np.cumsum(size[at]) + size[at], size[at]) + np.arange(size[at].sum())
            mine, none = np.repeat(p[own], size[at]), zero[own[0]]
            value = (_gaps(mine, p[met]) - _gaps(mine, zero[met])
                     - _gaps(none, p[met]) + _gaps(none, zero[met]))
            key = langs[at[0]], int(peer[own[0]])
            if key not in rows:
                rows[key] = np.zeros(n_peers[at[0]], np.int64)
            np.add.at(rows[key], peer[met], value)

    def passed_on(rows: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, peer), cells in rows.items():
            other = np.flatnonzero(cells)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(other), pa.string()), "peer": pa.array([peer] * len(other), pa.int32()),
                "other": pa.array(other, pa.int32()), "value": pa.array(cells[other], pa.int64())})

    return index.mapInArrow(accumulate, "lang string, peer int, other int, value bigint")


def baselines(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, peer, other, value for each two sources of a language, as if they had no term in common.

    ``shares`` has lang, peer, p and n_same: how many terms of the source have the share p.
    """
    def dense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                zeros, none = np.asarray(row.zeros, np.int64), row.zero
                absent = _gaps(none, zeros)
                own = np.zeros_like(zeros)
                for p, n_same in zip(row.p if row.p is not None else (), row.n_same if row.p is not None else ()):
                    own += n_same * (_gaps(p, zeros) - absent)
                others = np.arange(len(zeros), dtype=np.int32)
                for a, b, value in ((row.peer, others, own + row.n_terms * absent), (others, row.peer, own)):
                    out = pd.DataFrame({"lang": row.lang, "peer": a, "other": b, "value": value})
                    yield out[others != row.peer]

    peers = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("peer", "zero")))["zero"].alias("zeros"))
    same = shares.groupBy("lang", "peer").agg(F.collect_list(F.struct("p", "n_same")).alias("s"))
    rows = (groups.select("lang", "peer", "zero", "n_terms").join(peers, "lang").join(same, ["lang", "peer"], "left")
            .select("lang", "peer", "zero", "n_terms", "zeros", F.col("s")["p"].alias("p"), F.col("s")["n_same"].alias("n_same")))
    return rows.mapInPandas(dense, "lang string, peer int, other int, value bigint")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank, for documents with text, lang and source.

    Part ``pair`` gives each other source of the language with the divergence of
    the two, part ``term`` the ``top_terms`` terms that the source has more often
    than its language.  Only terms in at least ``min_docs`` documents of the
    language count.  NULL texts, languages and sources are read as empty; repeated
    rows count each time.  If no term is kept, all divergences are 0.
    """
    checkpoint_root(docs.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    counts = (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
              .withColumn("lang_n", F.sum("n").over(of_term)).withColumn("lang_docs", F.sum("n_docs").over(of_term))
              .withColumn("nth", F.row_number().over(of_term.orderBy("source")))
              .where((F.col("lang_docs") >= min_docs) | (F.col("term") == "")).checkpoint())
    kept = counts.where(F.col("term") != "")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"),
                                     F.count_if(F.col("nth") == 1).alias("n_terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = Window.partitionBy("lang")
    groups = (counts.where(F.col("term") == "").select("lang", "source", (F.col("nth") - 1).alias("peer"))
              .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "lang_total", "n_terms"])
              .withColumn("n_peers", F.count("*").over(in_lang))
              .withColumn("zero", F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms")))
                          .otherwise(1)).checkpoint())
    named = bounded_broadcast(groups)
    postings = kept.join(named, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))

    index = postings.groupBy("lang", "term", "n_peers").agg(F.collect_list(F.struct("peer", "p", "zero")).alias("postings"))
    shares = postings.groupBy("lang", "peer", "p").agg(F.count("*").alias("n_same"))
    found = (scatter(index).where(F.col("peer") != F.col("other")).unionByName(baselines(groups, shares))
             .groupBy("lang", "peer", "other").agg(F.sum("value").alias("value")))
    item = named.select("lang", F.col("peer").alias("other"), F.col("source").alias("item"))
    pairs = (found.join(named.select("lang", "peer", "source"), ["lang", "peer"]).join(item, ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    q = share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = postings.withColumn("q", q).where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", best)
            .unionByName(terms.withColumn("rank", best).where(F.col("rank") <= top_terms)))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of the documents table."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
