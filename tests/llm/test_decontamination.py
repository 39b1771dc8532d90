"""Benchmark items planted in documents, against exact containment of every pair."""

from __future__ import annotations

import random
import re

from tripflow.llm import decontamination as dc


def shingles(text, n):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}


def test_found_items_equal_exact_containment(spark):
    rnd = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)] + ["été", "straße"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(rnd.choice([12, 40, 90]))) for i in range(30)] + [(50, "rare pair"), (51, ""), (52, None), (53, text(700))]
    docs = [(i, text(rnd.choice([30, 400]))) for i in range(40)] + [(90, None), (91, ""), (92, text(50_000))]
    for i in range(60):
        words = items[i % 30][1].split()
        for _ in range(i // 30 * rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = "changed"
        docs.append((100 + i, f"{text(200)}\n{' '.join(words).upper()}, {text(3000 if i % 7 == 0 else 20)}"))
    docs += [(200, "a Rare, pair."), (201, items[-1][1]), (201, items[-1][1]), (None, items[0][1])]
    want = set()
    for i, t in items:
        n = min(5, len(re.findall(r"\w+", t or "")))
        own = shingles(t, n) if n else set()
        for d, x in docs:
            if own and len(own & shingles(x, n)) >= 0.8 * len(own):
                want.add((d, i))
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "text as hash")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.contaminated_documents(df, benchmark).collect()} == want
    clean = dc.drop_contaminated(df, benchmark)
    assert clean.columns == df.columns
    hit = {d for d, _ in want}
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - hit
    assert dc.drop_contaminated(df, benchmark.limit(0)).count() == len(docs)
    assert dc.contaminated_documents(df.limit(0), benchmark).count() == 0
