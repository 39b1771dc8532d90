"""License matches against a plain Python scan, over notices, near notices and odd rows."""

from __future__ import annotations

import re
import textwrap

from tripflow.llm import license_scan


def pairs(text):
    w = re.sub(r"[\W_]+", " ", text.lower()).replace("licence", "license").split()
    return set(zip(w, w[1:]))


def plain_scan(rows):
    """Every passage against every template, without pruning."""
    best = {}
    for doc_id, text in rows:
        for passage in {*re.split(r"\r?\n", text or ""), *re.split(r"\n[ \t\r]*\n", text or "")}:
            a = pairs(passage)
            scores = [(2 * len(a & pairs(t)) / (len(a) + len(pairs(t))), spdx)
                      for spdx, t in license_scan.templates()]
            dice, spdx = max(scores)
            if dice >= license_scan.MIN_DICE:
                best.setdefault((doc_id, spdx), set()).add((dice, passage))
    return {(*k, *max(v), len(v)) for k, v in best.items()}


def test_licenses_match_a_plain_scan(spark):
    mit = dict(license_scan.LICENSE_PARAGRAPHS)["MIT"]
    # Texts made up for this test.
    rows = [
        (1, "Some prose here.\nReleased under the MIT License.\nMore prose."),
        (2, "This work is licensed under the GNU General Public Licence, version 3."),
        (3, "Licensed under CC BY-NC 4.0.\r\nLicensed under CC BY-NC 4.0.\r\n"),
        (4, f"Copyright someone\n\n{mit}\n\nThe end"),
        (5, mit.replace("merge", "join").replace("sell", "trade")),
        (6, "The license to drive was granted under the old rules of the town."),
        (7, "word " * 300_000 + "\nLicensed under the Apache License, Version 2.0"),
        (8, None), (9, ""), (10, "\n \n"), (11, "MIT"),
        (None, "SPDX-License-Identifier: GPL-2.0"), (1, "SPDX-License-Identifier: ISC"),
        (12, "Released under the MIT License.\n\nLicensed under the Apache License, Version 2.0."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, passage string")
    got = license_scan.license_passages(docs)
    assert got.columns == ["doc_id", "license", "dice", "passage", "n_passages"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_scan(rows)
    assert {(r[0], r[1]) for r in found} == {
        (1, "MIT"), (1, "ISC"), (2, "GPL-3.0"), (3, "CC-BY-NC-4.0"), (4, "MIT"), (5, "MIT"),
        (7, "Apache-2.0"), (None, "GPL-2.0"), (12, "MIT"), (12, "Apache-2.0")}


def test_licenses_within_longer_passages(spark):
    mit = " ".join(dict(license_scan.LICENSE_PARAGRAPHS)["MIT"].split())
    comment = "/*\n * Copyright someone\n *\n" + "".join(f" * {x}\n" for x in textwrap.wrap(mit, 60)) + " *\n * The end\n */\nint x;"
    # Texts made up for this test.
    rows = [
        (1, comment),
        (2, "Copyright (c) 2019 The Foo Authors. All rights reserved. Released under the MIT License."),
        (3, "We walked along the river for a day. This work is licensed under CC BY-SA 4.0. Then we went home."),
        (4, "One part is licensed under the GNU General Public License, version 2 and the other one is "
            "released under the ISC License, as the authors wished."),
        (5, "Released under the MIT License.\nParts of it, as said, are distributed under the MIT License by others."),
        (6, "The license to drive was released under the old rules, and the public license office closed."),
    ]
    got = license_scan.license_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.n_passages) for r in got} == {
        (1, "MIT", 1), (2, "MIT", 1), (3, "CC-BY-SA-4.0", 1), (4, "GPL-2.0", 1), (4, "ISC", 1), (5, "MIT", 2)}


def test_quoted_text_of_each_license(spark):
    quotes = [(spdx, " ".join(text.split())) for spdx, text in license_scan.LICENSE_PARAGRAPHS]
    assert {spdx for spdx, _ in quotes} == set(license_scan.LICENSE_NAMES)
    rows = [(i, "As its authors say:\n" + textwrap.fill(text, 70) + "\nThat is all.") for i, (_, text) in enumerate(quotes)]
    # The conditions of the BSD license with three clauses, as they follow one another.
    bsd = dict(quotes)["BSD-2-Clause"].split("THIS")
    rows.append((-1, f"2. {bsd[0]}\n3. {dict(quotes)['BSD-3-Clause']}\nTHIS{bsd[1]}"))
    got = license_scan.license_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(i, spdx) for i, (spdx, _) in enumerate(quotes)} | {(-1, "BSD-3-Clause")}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.license_passages(docs).count() == 0
