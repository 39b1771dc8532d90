"""Lattice scores against all segmentations, and base scores against plain counts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from tripflow.llm import lattice_model as lm


def test_marginal_sums_all_segmentations():
    weights = {p.encode(): math.log(s) for p, s in
               {"▁": .1, "▁a": .2, "a": .05, "ab": .1, "b": .07, "aba": .02, "▁ab": .03}.items()}

    def total(data):
        return 1.0 if not data else sum(math.exp(w) * total(data[len(p):]) for p, w in weights.items() if data.startswith(p))
    found = ["a", "ab", "aba", "ababab", "bbbaab", "x", "bab", "bx"]
    got = lm.marginal_log_probabilities(found, lm.piece_trie(weights))
    for word, log in zip(found, got, strict=True):
        assert math.exp(log) == pytest.approx(total(("▁" + word).encode()))
    assert got[5] == got[7] == -math.inf


def test_scores(spark):
    rnd = random.Random(8)
    stems = ["the", "of", "token", "ization", "é", "spark", "ing", "un"]
    text = lambda n: " ".join("".join(rnd.choice(stems) for _ in range(rnd.choice([1, 1, 2, 3]))) for _ in range(n))
    rows = [(i, text(rnd.choice([1, 20, 90])).title()) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " \n"), (None, "the the"), (3, rows[3][1]), (203, "中文\x00 x y z" + "q" * 9000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score")
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    got = lm.score_documents(df, path, frequent_words=9).collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 10 == 0
    train = Counter(w for d, t in rows if not out(d) for w in tokens(t))
    n, v = train.total(), len(train)
    want = [(str(d), out(d), len(tokens(t)), sum(train[w] > 0 for w in tokens(t)), n,
             sum(math.log10((train[w] + .1) / (n + .1 * (v + 1))) for w in tokens(t))) for d, t in rows]
    found = [(str(r.doc_id), *r[1:6]) for r in got]
    for g, w in zip(sorted(found), sorted(want), strict=True):
        assert g[:5] == w[:5] and g[5] == pytest.approx(w[5])
    assert all(-1e6 < r.score < 0 for r in got)
    # Learnt weights make held-out texts likelier than equal weights do.
    equal, end = lm.piece_weights({}, 0, path)
    left = [w for d, t in rows if out(d) for w in tokens(t)]
    uniform = (lm.marginal_log_probabilities([w for w in left if w], lm.piece_trie(equal)).sum()
               + end * left.count(None)) / math.log(10)
    assert sum(r.score for r in got if r.held_out) > 0.7 * uniform
    assert lm.score_documents(df.limit(0), path).count() == 0
