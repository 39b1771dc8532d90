"""Token counts of whole texts, as a tokenizer library gives them.

Blank characters are never part of a token of the vocabularies used here, so a
text's tokens are those of its words, and a word is encoded once per task.  Huge
texts are encoded in overlapping chunks with token offsets.  Two chunks are
spliced at a token start after a blank that both have; if their overlap has none,
it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.tables import read_table

MAX_TOKENS = 2048
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
# Words whose counts a task remembers.
REMEMBERED = 500_000
BLANKS = frozenset(" \t\n\x0b\f\r")


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def spliced_count(text: str, starts_of: Callable[[str], np.ndarray], chunk_chars: int = CHUNK_CHARS,
                  overlap_chars: int = OVERLAP_CHARS) -> int:
    """Number of tokens of a text of any length, from encoded chunks.

    ``starts_of`` gives the start of each token of a piece of text.  A text
    without blanks ends up in one chunk.
    """
    n, total, cut, end = len(text), 0, 0, min(chunk_chars, len(text))
    starts = starts_of(text[:end])
    while end < n:
        overlap = overlap_chars
        while True:
            begin = max(cut, end - overlap)
            new_end = min(n, begin + overlap + chunk_chars)
            new = starts_of(text[begin:new_end]) + begin
            common = np.intersect1d(starts, new)
            stable = [p for p in common[common > begin].tolist() if text[p - 1] in BLANKS]
            if stable or begin == cut:
                break
            overlap *= 2
        if stable:
            total += int(((starts >= cut) & (starts < stable[-1])).sum())
            cut = stable[-1]
        # Without a splice the new chunk starts at the last cut and replaces the old one.
        elif new_end - begin < 2 * (end - cut) and new_end < n:
            new_end = min(n, cut + 2 * (end - cut))
            new = starts_of(text[cut:new_end]) + cut
        starts, end = new, new_end
    return total + int((starts >= cut).sum())


def token_counts(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens per text, without added special tokens; 0 for NULL.

    Strings of special tokens within a text count as the library's default has it.
    """
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer, known = _tokenizer(tokenizer_path), _known_words(tokenizer_path)

        def starts_of(part: str) -> np.ndarray:
            offsets = tokenizer.encode(part, add_special_tokens=False).offsets
            return np.fromiter((s for s, _ in offsets), np.int64, len(offsets))

        out = []
        for text in texts:
            text = text or ""
            if len(text) > CHUNK_CHARS:
                out.append(spliced_count(text, starts_of))
                continue
            # Bytes split at ASCII blanks only, as tokens may hold other separators.
            words = text.encode().split()
            new = [w for w in set(words) if w not in known]
            if new:
                if len(known) > REMEMBERED:
                    known.clear()
                    new = list(set(words))
                found = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                known.update(zip(new, map(len, found)))
            out.append(sum(map(known.__getitem__, words)))
        return pd.Series(out, dtype="int64")
    return count(text)


@cache
def _known_words(path: str) -> dict[bytes, int]:
    return {}


def document_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row; NULL texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       token_counts(text, tokenizer_path).alias("n_tokens")).withColumn(
                           "over_limit", F.col("n_tokens") > max_tokens)


def document_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return document_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")
