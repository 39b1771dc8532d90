"""Documents packed into as few token sequences of a fixed length as possible.

Pieces are dealt to pools, and each pool is packed by best-fit decreasing.  Dual
feasible functions give a bound that no packing of the pool can go below.  A pool
that meets its bound is settled but for its emptiest sequence.  Pools above
theirs keep their full sequences; all else is exchanged between pools and packed
anew, for as long as that saves sequences.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root, new_work_dir
from tripflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Pieces that one task packs at a time.
POOL_PIECES = 250_000
# Parts of texts whose tokens a task remembers.
REMEMBERED = 1_000_000
# Characters of texts that are looked up at a time.
TOGETHER = 1 << 22
# A blank that ends white space before a word starts a new part of the text for the tokenizer.
CUT = re.compile(r" (?=\S)")
OTHER_BLANK = re.compile(r" (?!\S)")
# How byte-level vocabularies write a blank.
BLANK = "\u0120"
# Bytes of a token id.
ID = np.dtype("<u4")


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is no plain byte-level vocabulary, so its texts can't be cut at blanks")
    return tokenizer


@cache
def _known_parts(path: str) -> dict[str, bytes]:
    return {}


@cache
def _after_blank(path: str) -> np.ndarray:
    """Whether each token begins with a blank."""
    vocabulary = _tokenizer(path).get_vocab()
    found = np.zeros(max(vocabulary.values()) + 1, bool)
    found[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
    return found


def _encoded(path: str, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, ID) for e in _tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]


@cache
def _closing_marks(path: str) -> str:
    special = "".join(t.content for t in _tokenizer(path).get_added_tokens_decoder().values())
    return "".join(set(string.punctuation) - set(special))


@lru_cache(1 << 16)
def _marks_ids(path: str, marks: str) -> bytes:
    return _encoded(path, [marks])[0].tobytes()


def _learn(parts: list[str], known: dict[str, bytes], path: str) -> None:
    """Add the ids of parts that follow a blank to ``known``.

    Marks after a word are tokens of their own, so the word is encoded without
    them.  Words are encoded as one text, in which a token that begins with a
    blank begins a word.
    """
    closing = _closing_marks(path)
    words = [w if (w := p.rstrip(closing))[-1:].isalnum() else p for p in parts]
    new = list({w for w in words if w not in known})
    joined = "".join([" " + w for w in new])
    ids = _encoded(path, [joined])[0]
    starts = (np.flatnonzero(_after_blank(path)[ids]) * ID.itemsize).tolist()
    if len(starts) == len(new) == joined.count(" "):
        found = ids.tobytes()
        known.update(zip(new, [found[i:k] for i, k in zip(starts, [*starts[1:], len(found)])]))
    else:
        # Some part has another blank, or a special token took one in.
        known.update(zip(new, [x.tobytes() for x in _encoded(path, [" " + w for w in new])]))
    for part, word in zip(parts, words):
        if len(part) > len(word):
            known[part] = known[word] + _marks_ids(path, part[len(word):])


def texts_token_ids(texts: list[str], tokenizer_path: str) -> list[bytes]:
    """Token ids of whole texts, four bytes each, as the library gives them without added special tokens.

    Each part from one blank to the next is looked up once for all ``texts``, and
    encoded once per task.
    """
    known = _known_parts(tokenizer_path)
    firsts, parts, ends = [], [], [0]
    for text in texts:
        first, *rest = CUT.split(text) if OTHER_BLANK.search(text) else text.split(" ")
        firsts.append(first)
        parts += rest
        ends.append(len(parts))
    coded = pa.array(parts, pa.large_string()).dictionary_encode()
    distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    new = [p for p in distinct if p not in known]
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = distinct
    _learn(new, known, tokenizer_path)
    found = [known[p] for p in distinct]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize
    lengths = sizes[codes]
    stops = np.r_[0, np.cumsum(lengths)]
    # Of each token its place among those of the distinct parts.
    places = np.repeat((np.cumsum(sizes) - sizes)[codes] - stops[:-1], lengths) + np.arange(stops[-1])
    ids = np.frombuffer(b"".join(found), ID)[places].tobytes()
    cuts = (stops[ends] * ID.itemsize).tolist()
    return [x.tobytes() + ids[i:k] for x, i, k in zip(_encoded(tokenizer_path, firsts), cuts, cuts[1:])]


def token_ids(text: str, tokenizer_path: str) -> bytes:
    """Token ids of one whole text (see ``texts_token_ids``)."""
    return texts_token_ids([text], tokenizer_path)[0]


def _all_token_ids(texts: Iterable[str], tokenizer_path: str) -> Iterator[bytes]:
    """Token ids of each text; as many texts at a time as have about ``TOGETHER`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield from texts_token_ids(held, tokenizer_path)
            held, size = [], 0
    yield from texts_token_ids(held, tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 separator_id: int = SEPARATOR_ID) -> DataFrame:
    """doc_id, piece, start, length and ids (four bytes each, low byte first) of every document's pieces.

    A document's tokens end with the separator.  If they are more than a sequence
    holds, they are cut into pieces of its length, of which the first may be
    shorter.  NULL texts count as empty, which leaves the separator alone.
    """
    width = ID.itemsize

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], _all_token_ids(batch["text"], tokenizer_path)):
                ids += np.array([separator_id], ID).tobytes()
                n = len(ids) // width
                ends = range((n - 1) % sequence_tokens + 1, n + 1, sequence_tokens)
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, piece, start, end - start, ids[width * start:width * end]))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            out["doc_id"] = out["doc_id"].astype(batch["doc_id"].dtype)
            yield out

    # Ids stay text on the way through Python, so that no type of id loses digits beside a NULL.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInPandas(cut, "doc_id string, piece int, start bigint, length bigint, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: longest first, each where it leaves the least room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(room + 1)]
    # Bit r is set if a sequence has room for just r more tokens.
    rooms, opened = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fits = rooms >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, at, opened = room, opened, opened + 1
        sequence[i], offset[i] = at, room - free
        if free > length:
            with_room[free - length].append(at)
            rooms |= 1 << free - length
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, room: int) -> int:
    """A number of sequences below which the pieces can't be packed, by dual feasible functions.

    Such a function maps lengths so that whatever fits into a sequence still
    sums to no more than a full one.
    """
    size, n = np.unique(lengths, return_counts=True)
    best = 0
    # Pieces up to a limit count as nothing, those that leave at most as little as full.
    for limit in [0, *size[size <= room // 2].tolist()]:
        mapped = np.where(size > room - limit, room, np.where(size < limit, 0, size))
        best = max(best, -(-int(n @ mapped) // room))
    # Lengths rounded down to parts of a sequence, but for those that are whole (k + 1)-ths of it.
    for k in range(1, 101):
        parts, over = np.divmod((k + 1) * size, room)
        best = max(best, -(-int(n @ np.where(over == 0, k * size, room * parts)) // (k * room)))
    return best


def pack_pool(pool: pd.DataFrame, room: int) -> pd.DataFrame:
    """Pieces (uid, length) of one pool with sequence_id, offset and settled."""
    lengths = pool["length"].to_numpy()
    sequence, offset = best_fit(lengths, room)
    filled = np.bincount(sequence, lengths).astype(np.int64)
    if len(filled) == fewest_sequences(lengths, room):
        settled = np.arange(len(filled)) != np.argmin(filled)
    else:
        settled = filled == room
    first = np.zeros(len(filled), np.int64)
    first[sequence[offset == 0]] = pool["uid"].to_numpy()[offset == 0]
    return pd.DataFrame({"uid": pool["uid"], "length": lengths, "sequence_id": first[sequence],
                         "offset": offset, "settled": settled[sequence]})


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset added.

    Each piece has a length from 1 to ``sequence_tokens``; other lengths are an
    error.  Pieces of a sequence follow each other without gaps, from offset 0.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "packing") + "/pieces"
    bad = F.raise_error(F.concat(F.lit("a piece can't have this length: "), F.coalesce(F.col("length").cast("string"), F.lit("NULL"))))
    length = F.when(F.col("length").between(1, sequence_tokens), F.col("length")).otherwise(bad.cast("bigint"))
    # Numbers are written with the rows, so that they can't change when a task runs again.
    pieces.withColumn("length", length).withColumn("uid", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)

    def packed(rows: DataFrame, turn: int) -> tuple[DataFrame, int, int]:
        """Rows packed in pools, the number of pools and the sequences that are not settled."""
        n_pools = -(-rows.count() // pool_pieces)
        pool = F.pmod(F.xxhash64("uid", F.lit(turn)), F.lit(max(1, n_pools)))
        out = (rows.select("uid", "length", pool.alias("pool")).groupBy("pool")
               .applyInPandas(lambda p: pack_pool(p, sequence_tokens),
                              "uid bigint, length bigint, sequence_id bigint, offset bigint, settled boolean").checkpoint())
        return out, n_pools, out.where(~F.col("settled") & (F.col("offset") == 0)).count()

    placed, n_pools, n_open = packed(pieces, 0)
    done, turn = [], 0
    while n_pools > 1 and n_open > 1:
        turn += 1
        done.append(placed.where("settled"))
        rest = placed.where(~F.col("settled"))
        again, n_pools, still_open = packed(rest, turn)
        if again.where(F.col("offset") == 0).count() >= n_open:
            placed = rest
            break
        placed, n_open = again, still_open
    for part in done:
        placed = placed.unionByName(part)
    return pieces.join(placed.select("uid", "sequence_id", "offset"), "uid").drop("uid")


def token_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of each sequence, from packed pieces that have their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of the documents table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
