"""Divergence of sources against plain sums over all kept terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tripflow.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, top_terms):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[v or "" for v in r] for r in rows]:
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    out = []
    for lang, found in in_docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: n for (l, s), n in counts.items() if l == lang}
        whole = shares(sum(own.values(), Counter()))
        for s, n in own.items():
            p = shares(n)
            parts = {"pair": [(-sum(gap(p[t], q[t]) for t in kept), o) for o, q in
                              ((o, shares(m)) for o, m in own.items() if o != s)],
                     "term": [(-gap(p[t], whole[t]), t) for t in kept if n[t] and p[t] > whole[t]]}
            for part, items in parts.items():
                items = sorted((v, i.encode()) for v, i in items)
                out += [(lang, s, part, i.decode(), -v, r + 1) for r, (v, i) in enumerate(items)
                        if part == "pair" or r < top_terms]
    return sorted(out)


def test_divergence_equals_sums_over_all_terms(spark, monkeypatch):
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in ("wort", "Éte", "ça", "x", "😀", "ZZ") for b in "abcdefghij"]
    rows = [(None, None, None), ("", "en", "a"), ("12 34 !", "en", "only digits"), ("few words", "xx", "p"),
            ("few words", "xx", "q"), ("don't Don'T", "en", None)] + [("same same", "en", "copies")] * 400
    for _ in range(300):
        source = rnd.choice(["a", "b", "c", "é", "😀", "hot", "hot", "hot"])
        some = words[:rnd.choice([5, 40, 60])]
        rows.append((rnd.choice([" ", "-", "1"]).join(rnd.choice(some) for _ in range(rnd.choice([1, 30, 200]))),
                     rnd.choice(["en", "de", None]), source))
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr(
        "*", "'x' as term", "1 as peer").repartition(5)
    want = plain_divergence(rows, 10, 10)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == want
    assert {r[2] for r in want} == {"pair", "term"}
    # Tasks that hold little pass their sums on in parts.
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    monkeypatch.setattr(source_divergence, "HELD_CELLS", 10)
    want = plain_divergence(rows, 3, 2)
    assert sorted(map(tuple, source_divergence.source_divergence(docs, 3, 2).collect())) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0
