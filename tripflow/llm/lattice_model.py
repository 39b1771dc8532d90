"""Language-model scores from a subword lattice.

The vocabulary of an existing subword tokenizer spans, for every word, a lattice
of all ways to cut it into pieces.  Each piece has a weight, its share among the
pieces of the training documents.  A forward recursion over the lattice, in
logarithms, sums the probabilities of all segmentations.  A word's probability
does not depend on its neighbours, so each distinct word is scored once.

The most frequent words reach the documents by broadcast, the others by a
shuffle of their hashes; so no frequent word gathers its occurrences in one task.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root
from tripflow.sources.tables import read_table

# Words that are broadcast; every other word is joined.
FREQUENT_WORDS = 100_000
SMOOTHING = 0.1
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
WORD_START = "▁"


@cache
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


def held_out(doc_id: Column) -> Column:
    """True for the tenth of the documents that the model doesn't learn from; NULL ids are learnt from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 10 == 0, F.lit(False))


def piece_counts(word_counts: DataFrame, vocabulary_path: str) -> DataFrame:
    """piece and n: how often the tokenizer's own segmentation uses each piece in word, n rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = _processor(vocabulary_path)
        found = np.zeros(processor.vocab_size(), np.int64)
        for batch in batches:
            for n, pieces in zip(batch["n"], processor.encode(batch["word"].tolist(), num_threads=1)):
                for p in pieces:
                    found[p] += n
        used = np.flatnonzero(found)
        yield pd.DataFrame({"piece": used, "n": found[used]})

    return (word_counts.select("word", "n").mapInPandas(count, "piece bigint, n bigint")
            .groupBy("piece").agg(F.sum("n").alias("n")))


def piece_weights(counts: dict[int, int], n_ends: int, vocabulary_path: str) -> tuple[dict[bytes, float], float]:
    """Natural log of the share of each piece, by its bytes, and of the end of a text.

    Pieces that stand for one byte make every text possible.
    """
    processor = _processor(vocabulary_path)
    size = processor.vocab_size()
    total = sum(counts.values()) + n_ends + SMOOTHING * (size + 1)
    shares: Counter[bytes] = Counter()
    for i in range(size):
        if processor.is_control(i) or processor.is_unknown(i):
            continue
        piece = processor.id_to_piece(i)
        data = bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.encode()
        shares[data] += (counts.get(i, 0) + SMOOTHING) / total
    return {p: math.log(s) for p, s in shares.items()}, math.log((n_ends + SMOOTHING) / total)


def piece_trie(weights: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces as a tree of bytes: (steps, weight of each node, minus infinity if it is no piece).

    Node 0 is the root.  ``steps[i]`` is 256 times the parent of node i + 1, plus its byte.
    """
    nodes = {b"": 0}
    for piece in weights:
        for end in range(1, len(piece) + 1):
            nodes.setdefault(piece[:end], len(nodes))
    steps = np.fromiter((nodes[p[:-1]] * 256 + p[-1] for p in nodes if p), np.int64, len(nodes) - 1)
    return steps, np.array([weights.get(p, -math.inf) for p in nodes])


def marginal_log_probabilities(found: list[str], trie: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Natural log of the summed probability of all segmentations of each word.

    Words of the same length go through the forward recursion together.
    """
    steps, weights = trie
    child = np.zeros(256 * len(weights), np.int32)
    child[steps] = np.arange(1, len(weights))
    data = [(WORD_START + w).encode() for w in found]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    out = np.empty(len(data))
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        chars = np.frombuffer(b"".join([data[i] for i in at]), np.uint8).reshape(-1, size).T.astype(np.int64)
        reached = np.full((size + 1, len(at)), -np.inf)
        reached[0] = 0
        for start in range(size):
            rows, node = np.arange(len(at)), np.zeros(len(at), np.int64)
            for end in range(start, size):
                node = child[node * 256 + chars[end, rows]].astype(np.int64)
                rows, node = rows[node > 0], node[node > 0]
                if not rows.size:
                    break
                reached[end + 1, rows] = np.logaddexp(reached[end + 1, rows], reached[start, rows] + weights[node])
        out[at] = reached[size]
    return out


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text, letters A-Z lower-cased; none for NULL or blank text."""
    return (text or "").encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """word, n (its number in training texts) and n_all (in all texts); ``texts`` has held_out and text."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bool, Counter[bytes]] = {False: Counter(), True: Counter()}

        def counted() -> pd.DataFrame:
            out = pd.concat([pd.DataFrame({"word": [w.decode() for w in c], "n_all": list(c.values()), "out": out})
                             for out, c in counts.items()])
            for c in counts.values():
                c.clear()
            return out.assign(n=out["n_all"].where(~out["out"].astype(bool), 0))[["word", "n", "n_all"]]

        for batch in batches:
            for text, out in zip(batch["text"], batch["held_out"]):
                counts[bool(out)].update(lower_words(text))
                if sum(map(len, counts.values())) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return (texts.select("held_out", "text").mapInPandas(count, "word string, n bigint, n_all bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")))


def least_count(words: DataFrame, most: int) -> int:
    """A count ``n_all`` that at most ``most`` words reach, and nearly as many as may be.

    Words are counted by the size of their count, in steps of about 4%, so no task
    has to put the words of others in order.
    """
    step = F.floor(F.log2("n_all") * 16)
    steps = words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.min("n_all").alias("least"))
    reached, least = 0, 1 << 62
    for r in steps.orderBy(F.desc("step")).collect():
        reached += r.n
        if reached > most:
            break
        least = r.least
    return least


def score_documents(docs: DataFrame, vocabulary_path: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Scores of every document, from a model learnt from those that are not held out.

    Letters A-Z count as lower case.  A document's tokens are its words and one
    end.  Returns, per input row: doc_id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (log10 probability with smoothed
    word frequencies) and score (that of the lattice).  NULL and blank texts
    have the end only.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        "text")
    counts = word_counts(texts).checkpoint()
    n_ends = texts.where(~F.col("held_out")).count()
    known = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    n_train, distinct = (known.n or 0) + n_ends, known.distinct + (n_ends > 0)
    base_total = math.log10(n_train + SMOOTHING * (distinct + 1))
    # At most one row for each piece of the vocabulary.
    pieces = {r.piece: r.n for r in piece_counts(counts.where("n > 0"), vocabulary_path).collect()}
    weights, end_weight = piece_weights(pieces, n_ends, vocabulary_path)
    trie = spark.sparkContext.broadcast(piece_trie(weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=marginal_log_probabilities(batch["word"].tolist(), trie.value) / math.log(10))

    scored = counts.mapInPandas(score, "word string, n bigint, n_all bigint, score double").select(
        "word", "n_all", (F.col("n") > 0).cast("int").alias("known"),
        (F.log10(F.col("n") + SMOOTHING) - base_total).alias("base"), "score").checkpoint()
    top = scored.where(F.col("n_all") >= least_count(scored, frequent_words)).toArrow().to_pandas()
    # The last row stands for words that are not frequent.
    frequent = spark.sparkContext.broadcast((
        {w.encode(): i for i, w in enumerate(top["word"])},
        np.vstack([top[["known", "base", "score"]].to_numpy(float), np.zeros(3)])))

    def sum_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, values = frequent.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = lower_words(text)
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                known, base, score = values[at].sum(0)
                rare = [xxhash.xxh64_intdigest(found[i], 42) for i in np.flatnonzero(at < 0).tolist()]
                rows.append((len(found) + 1, int(known), base, score, np.array(rare, np.uint64).view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_tokens", "known", "base", "score", "rare"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    partly = texts.mapInPandas(sum_frequent, "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, "
                               "base double, score double, rare array<bigint>").withColumn(
                                   "row", F.monotonically_increasing_id()).checkpoint()
    others = scored.select(F.xxhash64("word").alias("hash"), "known", "base", "score")
    rest = (partly.select("row", F.explode("rare").alias("hash")).join(others, "hash").groupBy("row")
            .agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score")))
    end_base = math.log10(n_ends + SMOOTHING) - base_total
    return partly.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + end_base).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0)) + end_weight / math.log(10)).alias("score"))


def score_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of the documents table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_documents(read_table(spark, tables_dir, "documents"), f"{folder}/piece_bpe_32k.model")
