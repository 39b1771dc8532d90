"""Token counts against the library's encoding of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tripflow.llm import token_counts


def test_counts_equal_the_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rnd = random.Random(6)
    parts = ["the", "it's", "Straße", "éte", "́x", "42nd", "<|endoftext|>", "a<|startoftext|>b", " ", "x y",
             "\x1cq", "\x85", "😀👍🏽", "!!!", "中文", "ΣΑΣ", "Internationalization", "don't."]
    text = lambda n: "".join(rnd.choice(parts) + rnd.choice([" ", "\n", "\t ", ""]) for _ in range(n))
    texts = [None, "", " \n", *[text(n) for n in (1, 2, 5, 50, 400) for _ in range(20)], text(30_000), "ab1!" * 40_000, text(5)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_tokens")
    got = {r.doc_id: r for r in token_counts.document_tokens(df, path).collect()}
    for i, t in enumerate(texts):
        want = len(tokenizer.encode(t or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((t or "").encode()), want > 2048)

    starts = lambda t: np.array([s for s, _ in tokenizer.encode(t, add_special_tokens=False).offsets], np.int64)
    for _ in range(60):
        t = text(rnd.choice([0, 30, 300])) + "z9" * rnd.choice([0, 200]) + text(40)
        assert token_counts.spliced_count(t, starts, 50, 4) == len(starts(t))
