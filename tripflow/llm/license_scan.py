"""License scan: passages of a text that match a license template.

A passage is a line, a paragraph, or a run of words as long as a template anywhere in
the text.  Normalised, it is compared with notices and license texts by the Dice
coefficient of their sets of word pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root
from tripflow.sources.tables import read_table

MIN_DICE = 0.8
# Stands in a text for words that a whole line or paragraph has matched.
GAP = "0removed0"
WHOLE = "struct<passage string, best struct<dice double, spdx string>>"
HIT = "struct<pair string, at int, start int, near array<string>>"

# SPDX identifiers and the names that notices give these licenses.
LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-1.1": "the Apache License, Version 1.1",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-2.0": "the Eclipse Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}
NOTICES = ("Licensed under {name}", "Released under {name}", "Distributed under {name}",
           "This work is licensed under {name}", "This project is licensed under {name}",
           "SPDX-License-Identifier: {spdx}")

CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution", "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives", "CC-BY-SA-4.0": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_PARAGRAPHS = (
    "licensed under a Creative Commons {name} 4.0 International License",
    """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
        conditions of this Creative Commons {name} 4.0 International Public License ("Public License").""")

# File headers of the GNU licenses: identifier, what is licensed, license and version.
GNU_HEADERS = (
    ("AGPL-3.0", "program", "Affero General", "3"), ("GPL-2.0", "program", "General", "2"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"))
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
    Public License as published by the Free Software Foundation; either version {version} of the License, or (at your
    option) any later version."""

# Paragraphs by which full license texts and file headers are known.  The opening words of the
# BSD licenses are common to several licenses and can't tell which one it is.
LICENSE_PARAGRAPHS = (
    *((spdx, text.format(name=name)) for spdx, name in CREATIVE_COMMONS.items() for text in CREATIVE_COMMONS_PARAGRAPHS),
    *((spdx, GNU_HEADER.format(work=work, name=name, version=version)) for spdx, work, name, version in GNU_HEADERS),
    ("AGPL-3.0", """The GNU Affero General Public License is a free, copyleft license for software and other kinds of
        works, specifically designed to ensure cooperation with the community in the case of network server
        software."""),
    ("Apache-1.1", """The end-user documentation included with the redistribution, if any, must include the following
        acknowledgment: "This product includes software developed by the Apache Software Foundation
        (http://www.apache.org/)." Alternately, this acknowledgment may appear in the software itself, if and
        wherever such third-party acknowledgments normally appear."""),
    ("Apache-2.0", """Subject to the terms and conditions of this License, each Contributor hereby grants to You a
        perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce,
        prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and
        such Derivative Works in Source or Object form."""),
    ("BSD-2-Clause", """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
        OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,"""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission."""),
    ("CC0-1.0", """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
        overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of
        Affirmer's Copyright and Related Rights and associated claims and causes of action"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse
        Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("EPL-2.0", """THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").
        ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS
        AGREEMENT."""),
    ("GPL-2.0", """This License applies to any program or other work which contains a notice placed by the copyright
        holder saying it may be distributed under the terms of this General Public License. The "Program", below,
        refers to any such program or work"""),
    ("GPL-3.0", """The GNU General Public License is a free, copyleft license for software and other kinds of
        works."""),
    ("LGPL-2.1", """This license, the Lesser General Public License, applies to some specially designated software
        packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."""),
    ("LGPL-3.0", """This version of the GNU Lesser General Public License incorporates the terms and conditions of
        version 3 of the GNU General Public License, supplemented by the additional permissions listed below."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: under
        intellectual property rights (other than patent or trademark) Licensable by such Contributor to use,
        reproduce, make available, modify, display, perform, distribute, and otherwise exploit its
        Contributions"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions:"""),
)


def templates() -> list[tuple[str, str]]:
    """SPDX identifier and text of each notice and license paragraph."""
    return [(spdx, notice.format(name=name, spdx=spdx))
            for spdx, name in LICENSE_NAMES.items() for notice in NOTICES] + list(LICENSE_PARAGRAPHS)


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; "licence" reads "license"."""
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), "")


def word_pairs(w: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)),
                                       lambda a, b: F.concat(a, F.lit(" "), b)))


def passages(text: Column) -> Column:
    """The distinct lines and paragraphs of a text."""
    return F.array_union(F.split(text, r"\r?\n"), F.split(text, r"\n[\x20\t\r]*\n"))


def template_pairs(spark: SparkSession, texts: list[tuple[str, str]]) -> list[tuple[str, list[str], int]]:
    """Identifier, word pairs and number of words of each template, normalised as passages are."""
    rows = F.array(*[F.struct(F.lit(i).alias("spdx"), F.lit(t).alias("text")) for i, t in texts])
    found = spark.range(1).select(F.inline(rows)).select("spdx", normalised_words(F.col("text")).alias("w"))
    return [(r.spdx, r.pairs, r.n) for r in found.select(
        "spdx", word_pairs(F.col("w")).alias("pairs"), F.size("w").alias("n")).collect()]


def best_match(pairs: Column, known: list[tuple[str, list[str]]], min_dice: float) -> Column:
    """Dice coefficient and license of the template nearest to ``pairs``; NULL below ``min_dice``.

    Templates whose size alone rules out ``min_dice`` aren't compared.
    """
    n = F.size(pairs)
    all_templates = F.array(*[F.struct(F.lit(i).alias("spdx"), F.lit(len(p)).alias("n"),
                                       F.array(*map(F.lit, p)).alias("pairs")) for i, p in known])
    # The shared pairs are at most the smaller set.
    near = F.filter(all_templates, lambda t: 2 * F.least(t["n"], n) >= min_dice * (t["n"] + n))
    scored = F.transform(near, lambda t: F.struct(
        (2 * F.size(F.array_intersect(pairs, t["pairs"])) / (t["n"] + n)).alias("dice"), t["spdx"].alias("spdx")))
    return F.array_max(F.filter(scored, lambda s: s["dice"] >= min_dice))


def anchors(known: list[tuple[str, list[str], int]], min_dice: float) -> list[tuple[str, str, int, int, list[str]]]:
    """Pair, license, place of the pair, length in words and pairs of each template, for its rarest pairs.

    A passage near enough has at least one of them, as it can't lack so many.  Long pairs are taken as rare.
    """
    found = []
    for spdx, pairs, n_words in known:
        may_lack = len(pairs) - math.ceil(len(pairs) * min_dice / (2 - min_dice))
        rare = sorted(range(len(pairs)), key=lambda i: -len(pairs[i]))[:may_lack + 1]
        found += [(pairs[i], spdx, i, n_words, pairs) for i in rare]
    return found


def anchor_hits(text: Column, anchor_pairs: list[str], longest: int) -> Column:
    """Where a text has one of the anchor pairs: the pair, its place and the words around it."""
    firsts = sorted({pair.split(" ")[0] for pair in anchor_pairs})
    def hits(w: Column) -> Column:
        pair = lambda i: F.concat(F.get(w, i), F.lit(" "), F.get(w, i + 1))
        places = F.filter(F.transform(w, lambda x, i: F.when(x.isin(firsts), i)), lambda i: i.isNotNull())
        places = F.filter(places, lambda i: F.coalesce(pair(i).isin(anchor_pairs), F.lit(False)))
        return F.transform(places, lambda i: F.struct(
            pair(i).alias("pair"), i.alias("at"), F.greatest(F.lit(0), i - longest).alias("start"),
            F.slice(w, F.greatest(F.lit(0), i - longest) + 1, F.lit(2 * longest)).alias("near")))
    return F.flatten(F.transform(F.array(normalised_words(text)), hits))


def embedded_passages(hits: DataFrame, known: list[tuple[str, list[str], int]], min_dice: float) -> DataFrame:
    """doc_id, passage and best match of runs of words around the anchor ``hits`` of each text.

    Of overlapping runs only the nearest to its template counts.
    """
    table = hits.sparkSession.createDataFrame(
        anchors(known, min_dice), "pair string, spdx string, place int, n_words int, pairs array<string>")
    first = F.greatest(F.lit(0), F.col("at") - F.col("place"))
    runs = hits.join(F.broadcast(table), "pair").select(
        "doc_id", "row", "spdx", "pairs", first.alias("first"),
        F.slice("near", first - F.col("start") + 1, F.col("n_words")).alias("w")).distinct()
    runs = runs.select("*", word_pairs(F.col("w")).alias("own"))
    runs = runs.select("doc_id", "row", "first", F.struct(
        (2 * F.size(F.array_intersect("own", "pairs")) / (F.size("own") + F.size("pairs"))).alias("dice"),
        F.size("w").alias("n"), "spdx", F.array_join(F.array_remove("w", GAP), " ").alias("passage")).alias("run"))
    runs = runs.where(F.col("run.dice") >= min_dice).groupBy("doc_id", "row", "first").agg(F.max("run").alias("run"))
    of_text = runs.groupBy("doc_id", "row").agg(F.collect_list(F.struct("run", "first")).alias("runs"))
    nearest = F.filter("runs", lambda x: ~F.exists("runs", lambda y: (
        (y["first"] < x["first"] + x["run"]["n"]) & (x["first"] < y["first"] + y["run"]["n"])
        & (F.struct(y["run"]["dice"], y["run"]["n"], y["first"]) > F.struct(x["run"]["dice"], x["run"]["n"], x["first"])))))
    return of_text.select("doc_id", F.explode(nearest).alias("x")).select(
        "doc_id", F.col("x.run.passage").alias("passage"),
        F.struct("x.run.dice", "x.run.spdx").alias("best"))


def license_passages(docs: DataFrame, texts: list[tuple[str, str]] | None = None,
                     min_dice: float = MIN_DICE) -> DataFrame:
    """Licenses that documents name or quote: a row per doc_id and license.

    Gives doc_id, license (SPDX identifier), dice and passage of the best match
    and n_passages, the number of matches; a passage that a document repeats
    counts once.  A passage goes to its nearest template only; of equally near
    ones, to the last identifier in alphabetical order.  What lies within longer
    lines or paragraphs, or is wrapped in a comment, is found in the text that
    whole lines and paragraphs leave; its passage is given as normalised words.
    ``texts`` replaces the built-in templates.  NULL, empty and unlicensed texts
    give no row; rows that share a doc_id, NULL included, are taken together.
    """
    checkpoint_root(docs.sparkSession)
    measured = [x for x in template_pairs(docs.sparkSession, texts or templates()) if x[1]]
    known = [(i, p) for i, p, _ in measured]
    vocabulary = sorted({pair for _, p in known for pair in p})
    shortest = min(len(p) for _, p in known)
    # Dice d needs this share of a passage's pairs to be shared, whatever the template's size.
    min_share = min_dice / (2 - min_dice)
    # Each step hands its arrays to the next, so that none is made twice.
    found = F.transform(passages(F.col("text")), lambda p: F.struct(
        p.alias("passage"), normalised_words(p).alias("w")))
    found = F.filter(found, lambda x: F.size(x["w"]) > min_share * shortest)
    found = F.transform(found, lambda x: F.struct(x["passage"].alias("passage"), word_pairs(x["w"]).alias("pairs")))
    found = F.filter(found, lambda x: F.size(F.filter(x["pairs"], lambda pair: pair.isin(vocabulary)))
                     >= F.greatest(F.lit(1.0), min_share * F.size(x["pairs"])))
    found = F.transform(found, lambda x: F.struct(
        x["passage"].alias("passage"), best_match(x["pairs"], known, min_dice).alias("best")))
    found = F.filter(found, lambda x: x["best"].isNotNull())
    anchor_pairs = sorted({x[0] for x in anchors(measured, min_dice)})
    longest = max(n for _, _, n in measured)
    # Removed passages leave a gap that no run of words reaches across.
    gap = f" {GAP}" * longest + " "
    rest = F.aggregate("found", F.col("text"), lambda t, x: F.replace(t, x["passage"], F.lit(gap)))
    hits = anchor_hits(rest, anchor_pairs, longest)
    both = docs.select("doc_id", "text", found.alias("found")).select(
        "doc_id", F.xxhash64("text").alias("row"), "found", hits.alias("hits"))
    both = both.select("doc_id", "row", F.explode(F.concat(
        F.transform("found", lambda x: F.struct(x.alias("whole"), F.lit(None).cast(HIT).alias("hit"))),
        F.transform("hits", lambda x: F.struct(F.lit(None).cast(WHOLE).alias("whole"), x.cast(HIT).alias("hit"))))).alias("x")
    ).checkpoint()
    whole = both.where("x.whole is not null").select("doc_id", "x.whole.passage", "x.whole.best")
    embedded = embedded_passages(both.where("x.hit is not null").select("doc_id", "row", "x.hit.*"), measured, min_dice)
    best = F.max(F.struct("best.dice", "passage"))
    return (whole.unionByName(embedded).groupBy("doc_id", F.col("best.spdx").alias("license"))
            .agg(best.alias("top"), F.countDistinct("passage").alias("n_passages"))
            .select("doc_id", "license", "top.dice", "top.passage", "n_passages"))


def license_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named or quoted in the documents table."""
    return license_passages(read_table(spark, tables_dir, "documents"))
