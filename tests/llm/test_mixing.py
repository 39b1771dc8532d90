"""Targets and copies of the mix against a plain redistribution by weight."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tripflow.llm import mixing


def plain_targets(sizes):
    """Share by weight, stop at the limit and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in order if target[s] < 2 * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        given = {s: min(left * weight[s] / total, 2 * sizes[s] - target[s]) for s in free}
        for s, x in given.items():
            target[s] += x
        left -= sum(given.values())
    return target


def rows():
    rnd = random.Random(1)
    out = [(i, rnd.choice(["b", "b", "b", "a", "é", "Z", None]), "w " * rnd.choice([1, 5, 9, 40])) for i in range(900)]
    return out + [(2007, "a", None), (None, "empty", " \n"), (2009, "a", "x y"), (2009, "a", "x y"), (2012, "b", "long " * 5000)]


def test_plan(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string")
    got = mixing.mix_plan(docs).collect()
    assert len(got) == len(rows())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_plan(docs.repartition(3)).collect()))
    source = {r[0]: r[1] for r in rows()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.taken <= 2 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    want = plain_targets(dict(sizes))
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= (5000 if s == "b" else 80)


def test_targets_of_many_sources(spark):
    sizes = {f"s{i}": 100 + i % 4 for i in range(23)} | {"big": 5000, "none": 0}
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_repeats_documents(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string").selectExpr("*", "source as n_copies")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    plan = {r.doc_id: 0 for r in docs.collect()}
    for r in mixing.mix_plan(docs).collect():
        plan[r.doc_id] += r.n_copies
    got = dict.fromkeys(plan, 0)
    for r in mixed.collect():
        got[r.doc_id] += 1
    assert sum(got.values()) == sum(plan.values())
    assert mixing.mix(docs.limit(0)).count() == mixing.mix_plan(docs.limit(0)).count() == 0
