"""SimHash fingerprints and components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash

from tripflow.llm import links, simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, bits=4):
    """Component number of each fingerprint, from all pairs."""
    own = list(range(len(fps)))
    for i, a in enumerate(fps):
        for j, b in enumerate(fps[:i]):
            if (a ^ b).bit_count() <= bits and own[i] != own[j]:
                own = [own[j] if x == own[i] else x for x in own]
    return own


def test_golay_keys_meet_for_every_four_bit_difference():
    rnd = random.Random(5)
    for _ in range(3000):
        a = rnd.getrandbits(64)
        b = a
        for i in rnd.sample(range(64), rnd.randint(0, 4)):
            b ^= 1 << i
        at, keys = simhash.golay_keys(np.array([a, b], np.uint64).view(np.int64))
        assert set(keys[at == 0]) & set(keys[at == 1])


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(7)
    words = [f"w{i}é" for i in range(300)]
    rows = [(900, None, "x"), (901, "", "x"), (902, " \n\t", "x"), (903, "One TWO", "x"), (904, "one two", "x"),
            (None, "one two", "x"), (904, "one two", "x")]
    for g in range(25):
        base = [rnd.choice(words) for _ in range(rnd.choice([3, 40, 200]))]
        for c in range(rnd.choice([1, 2, 9])):
            own = list(base)
            for _ in range(c):
                own[rnd.randrange(len(own))] = rnd.choice(words)
            rows.append((1000 + len(rows), " ".join(own), "x"))
    rows.append((2000, " ".join(rnd.choice(words) for _ in range(150_000)), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    fps = [plain_fingerprint(r[1]) for r in rows]
    own = components(fps)
    first = {}
    for r, c in zip(rows, own):
        first[c] = min([x for x in (first.get(c), r[0]) if x is not None], default=None)
    want = sorted((r[0] or 0, f"{f:016x}", first[c]) for r, f, c in zip(rows, fps, own))
    assert sorted((r[0] or 0, r[1], r[2]) for r in simhash.near_duplicates(docs).collect()) == want

    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0


def test_large_groups_are_cut_into_blocks(spark):
    members = spark.range(500).selectExpr("id % 2 as grp", "id as item")
    found = links.links_in_groups(
        members, lambda rows: links.spanning_links(
            len(rows), lambda i, others: abs(rows["item"].to_numpy()[others] - rows["item"].iloc[i]) <= 2),
        block_rows=40)
    from tripflow.operators.graph import connected_components
    labels = {r.node: r.label for r in connected_components(found).collect()}
    assert labels == {i: i % 2 for i in range(500)}


def test_links_of_many_groups_are_put_together_once(monkeypatch):
    joined, concat = [], pd.concat
    monkeypatch.setattr(links.pd, "concat", lambda frames, **options: joined.append(len(frames)) or concat(frames, **options))
    rows = pd.DataFrame({"grp": [i // 2 for i in range(2000)], "item": range(2000), "line": "a"})
    found = concat(links.search_groups(iter([rows[:999], rows[999:]]), lambda group: [(0, 1)], 40))
    assert list(zip(found["item"], found["other"])) == [(i, i + 1) for i in range(0, 2000, 2)]
    assert sum(joined) < 10
