"""Repeated lines against exact similarity of all pairs of lines."""

from __future__ import annotations

import random

from tripflow.llm import line_dedup


def shingles(line):
    line = line.lower()
    return {(line + "\0" * 7)[i:i + 8] for i in range(len(line))}


def plain_repeats(docs):
    """(doc_id, line_no, kept doc_id, kept line_no) from all pairs."""
    lines = [(d, i, x, shingles(x)) for d, t in sorted(docs, key=lambda r: (r[0] is None, r[0] or 0))
             for i, x in enumerate((t or "").split("\n")) if x.strip(" \t\r\v\f")]
    own = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if own[i] != own[j] and len(a[3] & b[3]) >= .8 * len(a[3] | b[3]):
                x, y = sorted((own[i], own[j]))
                own = [x if o == y else o for o in own]
    return {(lines[i][0], lines[i][1], lines[o][0], lines[o][1]) for i, o in enumerate(own) if i != o}


def texts():
    rnd = random.Random(4)
    line = lambda: " ".join(rnd.choice("alpha beta gamma delta été omega kappa sigma".split())
                            + str(rnd.randrange(100)) for _ in range(rnd.choice([3, 12, 40])))
    shared = [line() for _ in range(12)]
    docs = []
    for i in range(40):
        own = [line() for _ in range(4)]
        for s in rnd.sample(shared, 3):
            words = s.split()
            if i % 3 and len(words) > 11:
                words[rnd.randrange(len(words))] = "other"
            own.insert(rnd.randrange(5), " ".join(words))
        docs.append((i, "\n".join(own) + "\n\n"))
    return docs + [(90, None), (91, ""), (92, " \n\t"), (93, "}\n}\nab"), (94, shared[0]), (None, shared[0].upper()),
                   (95, "\n".join(line() for _ in range(300)))]


def test_repeats_equal_all_pairs(spark):
    docs = texts()
    df = spark.createDataFrame(docs + docs[:2], "doc_id long, text string")
    want = plain_repeats(docs)
    got = {tuple(r) for r in line_dedup.find_repeated_lines(df).collect()}
    assert len(got ^ want) <= 0.02 * len(want) and len(want) > 90

    wide = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "length(text) as n_chars", "1 as dropped")
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(wide).collect()}
    assert line_dedup.drop_repeated_lines(wide).columns == wide.columns
    gone = {(d, i) for d, i, _, _ in got}
    for d, t in docs:
        left = [x for i, x in enumerate((t or "").split("\n")) if (d, i) not in gone]
        if any(x.strip() for x in left) or not any(x == d for x, _ in gone):
            assert rows[d].text == (None if t is None else "\n".join(left))
            assert rows[d].n_chars == (None if t is None else len(rows[d].text))
        else:
            assert d not in rows


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.find_repeated_lines(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0


def test_groups_stay_as_small_as_bands(spark):
    """Lines that are linked in a chain across bands never meet in one group."""
    banded = spark.range(2000).selectExpr("explode(array(id div 2, -1 - (id + 1) div 2)) as key", "id as line_hash")
    copies = spark.range(30).selectExpr("explode(sequence(5000, 5008)) as key", "5000 + id as line_hash")
    groups = line_dedup.candidate_groups(banded.union(banded).union(copies)).groupBy("grp").count().collect()
    assert sorted(r["count"] for r in groups) == [2] * 1999 + [30]


def test_shingles_meet_alike_in_any_script():
    for lines in (["abcdefghé", "ABCDEFGHÉ ÿ", "a"], ["abcdefghé", "ABCDEFGHÉ 中文", "İ"]):
        want, found = [shingles(x) for x in lines], line_dedup._shingle_sets(lines)
        assert [len(a & b) for a in found for b in found] == [len(a & b) for a in want for b in want]
