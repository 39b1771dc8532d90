"""Periodic runs against a search by every period."""

from __future__ import annotations

import hashlib
import random

from tripflow.llm import periodic_runs


def plain_runs(found, min_words=6, min_periods=4):
    n, runs = len(found), {}
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and found[j] == found[j + q]:
                j += 1
            if j - i + q >= max(min_words, min_periods * q):
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in runs.items())


def collapsed(found, runs):
    return " ".join(w for i, w in enumerate(found) if not any(s + q <= i < s + n for s, n, q in runs))


def some_texts():
    rnd = random.Random(8)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "x " * 3000,
             "a a a a b " * 5, "A a " * 4, "\xa0 \xa0\t" * 9]
    for _ in range(150):
        found = []
        for _ in range(rnd.choice([1, 3, 8])):
            base = [rnd.choice("abcdé") for _ in range(rnd.choice([1, 2, 3, 5, 8, 13, 31, 64]))]
            found += (base * rnd.randint(1, 9))[:rnd.randint(1, 400)]
            found += [rnd.choice(["a", "b", f"w{rnd.random()}"]) for _ in range(rnd.choice([0, 1, 30]))]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(found))
    long = [f"w{i % 1000}" for i in range(4500)] + [rnd.choice("ab") for _ in range(3000)] + ["z"] * 9000
    return texts + [" ".join(long)]


def test_runs_equal_a_search_by_every_period(spark, monkeypatch):
    texts = some_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, texts[8], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").selectExpr("*", "1 as period")
    want = {}
    for i, t, _ in rows:
        found = (t or "").encode().split()
        runs = plain_runs(found)
        want[i] = runs, collapsed([w.decode() for w in found], runs)
    assert sum(len(r) for r, _ in want.values()) > 100
    for words in (periodic_runs.TILE_WORDS, 1):
        monkeypatch.setattr(periodic_runs, "TILE_WORDS", words)
        got = periodic_runs.periodic_runs(docs)
        assert got.columns == ["doc_id", "text", "period", "runs", "collapsed_text"]
        got = got.collect()
        assert len(got) == len(rows)
        for r in got:
            assert ([tuple(x) for x in r.runs], r.collapsed_text) == want[r.doc_id]


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "y " * 6), (2, "no run")], "doc_id long, text string")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    assert list(map(tuple, got)) == [(1, 2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("x y")),
                                     (2, 0, None, None, None, None, sha(""), sha("no run"))]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).count() == 0
