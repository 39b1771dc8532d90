"""Quality measures against plain Python, and verdicts on clean and odd texts."""

from __future__ import annotations

import random
import re

from tripflow.llm import quality


def plain_measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    repeated = {x for x in windows if windows.count(x) > 1}
    covered = {i + k for i, x in enumerate(windows) if x in repeated for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w))


def corpus():
    """Texts made up for this test."""
    rnd = random.Random(3)
    stems = [a + b for a in ("ka", "lo", "mi", "re", "tu", "é") for b in ("n", "st", "ra", "del", "po")]
    def clean(n):
        return " ".join(rnd.choice(quality.COMMON_WORDS[:20] if rnd.random() < .4 else stems)
                        + ("." if rnd.random() < .1 else "") for _ in range(n))
    rows = [(i, clean(rnd.choice([60, 200, 700])) + "\nA line.\nA line.\n\n", "en") for i in range(60)]
    odd = [(100, None, "en"), (101, "", None), (102, " \n\t\x0b", "en"), (103, "a b c " * 40, "en"),
           (104, "a b c a", "en"), (105, " ".join(f"{x}###" for x in clean(300).split()), "en"),
           (106, clean(60_000), None), (None, clean(90), "xx"), (3, rows[3][1], "en")]
    return rows + odd


def test_measures_and_verdicts(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = quality.document_quality(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(((r[0], *(plain_measures(r[1]) if r[0] != 106 else ())) for r in rows), key=key)
    for g, w in zip(sorted(got, key=key), want, strict=True):
        assert g.doc_id == w[0]
        if len(w) > 1:
            assert tuple(g[1:7]) == w[1:], w[0]
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {*range(60), None}
    good = quality.keep_good(docs.withColumn("row_key", docs.lang))
    assert good.columns == ["doc_id", "text", "lang", "row_key"]
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in good.collect()) == sorted([-1, 3, *range(60)])


def test_odd_source_does_not_move_the_reference(spark):
    # Texts made up for this test: a third of the English rows are number tables.
    rnd = random.Random(5)
    prose = [r for r in corpus()[:60]]
    table = lambda: "\n".join(" ".join(str(rnd.randrange(10**6)) for _ in range(8)) for _ in range(60))
    rows = prose + [(200 + i, table(), "en") for i in range(30)]
    rows += [(300, table(), "it"), (301, table(), None), (302, table(), "de"), (303, prose[0][1], "en-GB"),
             (304, " ".join("".join(rnd.choice("абвгдежзиклмнопрст") for _ in range(6)) for _ in range(200)), "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = quality.document_quality(docs).collect()
    assert {r.doc_id for r in got if r.kept} == {*range(60), 303, 304}
    assert not any(r.base_failed for r in got)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.document_quality(docs).count() == 0
    assert quality.keep_good(docs).count() == 0
