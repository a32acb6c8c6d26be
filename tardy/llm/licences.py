"""Licence notices in documents, by likeness to licence templates."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.session import read_table

#: Dice coefficient from which a passage counts as the template's.
LIKENESS = 0.8
#: Most word pairs of a template that start a comparison. With up to 47 pairs in the template, no window alike lacks them all.
ANCHORS = 16
#: Templates that may be given; their word pairs are broadcast.
MOST_TEMPLATES = 5000



def _free(kind: str, version: str, software: str = "program", later: bool = True) -> str:
    """The notice that the GNU licences recommend."""
    terms = f"either version {version} of the License, or (at your option) any later version." if later else f"version {version} of the License."
    return (
        f"This {software} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
        f"License as published by the Free Software Foundation, {terms}"
    )


#: Licence notices: SPDX identifier and text.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("GPL-2.0-only", _free("General Public", "2", later=False)),
    ("GPL-2.0-or-later", _free("General Public", "2")),
    ("GPL-3.0-only", _free("General Public", "3", later=False)),
    ("LGPL-2.0-or-later", _free("Library General Public", "2", "library")),
    ("LGPL-2.1-only", _free("Lesser General Public", "2.1", "library", later=False)),
    ("LGPL-2.1-or-later", _free("Lesser General Public", "2.1", "library")),
    ("LGPL-3.0-only", _free("Lesser General Public", "3", later=False)),
    ("LGPL-3.0-or-later", _free("Lesser General Public", "3")),
    ("AGPL-3.0-only", _free("Affero General Public", "3", later=False)),
    ("AGPL-3.0-or-later", _free("Affero General Public", "3")),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *(
        (f"CC-{code}-{version}", text)
        for version, port in (("4.0", "International"), ("3.0", "Unported"))
        for code, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives" if version == "4.0" else "Attribution-NoDerivs"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives" if version == "4.0" else "Attribution-NonCommercial-NoDerivs"),
        )
        for text in (f"Licensed under CC {code} {version}.", f"This work is licensed under a Creative Commons {name} {version} {port} License.")
    ),
)

#: Full texts of licences, from the files beside this module, which are named by SPDX identifier.
FULL_TEXTS = tuple((path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")))


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once per row, however often later steps use it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def passages(text: Column) -> Column:
    """Every line, then every paragraph (lines up to a blank one) that isn't a line."""
    return F.array_union(F.split(text, r"\R"), F.split(text, r"\R\s*\R"))


def find_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """Passages whose word pairs are those of a licence template, or nearly so.

    Every passage of every text is compared with every template of fitting
    size: with a Dice coefficient of at least t, the larger set of pairs is at
    most (2 - t) / t times the smaller. The coefficient is twice the common
    pairs over the sum of both sizes.

    Returns ``doc_id, passage, licence, likeness``: the most alike template of
    each passage, ties to the first licence by name; ``passages(text)[passage]``
    is its text. Passages of fewer than two words, null and empty texts match
    nothing; repeated rows are reported once.
    """
    if len(templates) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} templates")
    known = docs.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string")
    known = known.select("template", "licence", pairs(words(F.col("text"))).alias("pairs")).withColumn("wanted", F.size("pairs"))
    least, most = (x or 0 for x in known.agg(F.min("wanted"), F.max("wanted")).first())
    ratio = (2 - likeness) / likeness + 1e-9
    sized = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(passages(F.col("text"))).alias("passage", "body"))
        .transform(once, words(F.col("body")), "words")
        .where(F.size("words") > least / ratio)
        .transform(once, pairs(F.col("words")), "pairs")
        .select("doc_id", "text_hash", "passage", "pairs", F.size("pairs").alias("own"))
        .where(F.col("own").between(least / ratio, most * ratio))
    )
    common = sized.select("doc_id", "text_hash", "passage", "own", F.explode("pairs").alias("pair")).join(
        F.broadcast(known.select("template", "licence", "wanted", F.explode("pairs").alias("pair"))), "pair"
    )
    fitting = common.where((F.col("own") <= F.col("wanted") * ratio) & (F.col("wanted") <= F.col("own") * ratio))
    dice = 2 * F.count_distinct("pair") / (F.col("own") + F.col("wanted"))
    scored = fitting.groupBy("doc_id", "text_hash", "passage", "own", "wanted", "template", "licence").agg(dice.alias("likeness"))
    best = F.min(F.struct((-F.col("likeness")).alias("minus"), "licence")).alias("best")
    best = scored.where(F.col("likeness") >= likeness - 1e-9).groupBy("doc_id", "text_hash", "passage").agg(best)
    return best.select("doc_id", "passage", "best.licence", (-F.col("best.minus")).alias("likeness"))


def anchors(words: Sequence[str]) -> list[tuple[int, str]]:
    """Pairs of a template, with their places, one of which a window alike has: the longest, thus rarest, of each section."""
    all_pairs = list(enumerate(map(" ".join, zip(words, words[1:], strict=False))))
    n = min(ANCHORS, len(all_pairs) // 3 + 1)
    cuts = [i * len(all_pairs) // n for i in range(n + 1)]
    return [max(all_pairs[a:b], key=lambda x: len(x[1])) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def find_notices(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES + FULL_TEXTS, likeness: float = LIKENESS) -> DataFrame:
    """Licence notices anywhere in a text, also amid other words of a line.

    Wherever a text has one of a template's ``anchors``, the run of as many
    words as the template's, placed so that the anchors meet, is compared with
    it by the Dice coefficient of their word pairs. Where such windows overlap,
    each word belongs to the one with most pairs in common (then the most
    alike, then the first template); windows that hold over half of their words
    are reported.

    Returns ``doc_id, first_word, licence, likeness``, words counted from 0.
    """
    if len(templates) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} templates")
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string")
    known = known.select("template", "licence", words(F.col("text")).alias("known_words"))
    starts = [(row.template, at, pair) for row in known.collect() for at, pair in anchors(row.known_words)]
    marks = sorted({max(pair.split(" "), key=len) for _, _, pair in starts})
    wanted = known.select("template", "licence", F.size("known_words").alias("length"), pairs(F.col("known_words")).alias("known_pairs"))
    starting = spark.createDataFrame(starts, "template int, at int, pair string")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").transform(once, words(F.col("text")), "words").drop("text")
    texts = texts.where(F.arrays_overlap("words", F.array(*map(F.lit, marks)).cast("array<string>")))
    neighbours = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    met = texts.select("*", F.posexplode(neighbours).alias("place", "pair")).join(F.broadcast(starting), "pair").join(F.broadcast(wanted), "template")
    met = met.withColumn("first_word", F.greatest(F.col("place") - F.col("at"), F.lit(0)))
    met = met.transform(once, pairs(F.slice("words", F.col("first_word") + 1, F.col("length"))), "own")
    met = met.withColumn("common", F.size(F.array_intersect("own", "known_pairs")))
    met = met.withColumn("likeness", 2 * F.col("common") / (F.size("own") + F.size("known_pairs"))).where(F.col("likeness") >= likeness - 1e-9)
    window = F.struct("common", "likeness", (-F.col("template")).alias("minus"), "first_word", "length", "licence").alias("window")
    held = met.select("doc_id", "text_hash", window).distinct()
    word = F.explode(F.sequence("window.first_word", F.col("window.first_word") + F.col("window.length") - 1)).alias("word")
    held = held.select("*", word).groupBy("doc_id", "text_hash", "word").agg(F.max("window").alias("window"))
    held = held.groupBy("doc_id", "text_hash", "window").agg(F.count("*").alias("n")).where("2 * n > window.length")
    return held.select("doc_id", "window.first_word", "window.licence", "window.likeness")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each of `documents`, and how alike the best passage or window is."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_licences(docs).select("doc_id", "licence", "likeness").union(find_notices(docs).select("doc_id", "licence", "likeness"))
    found = found.groupBy("doc_id").agg(F.array_join(F.array_sort(F.collect_set("licence")), ",").alias("licences"), F.max("likeness").alias("likeness"))
    return docs.select("doc_id").join(found, "doc_id", "left").fillna({"licences": "", "likeness": 0.0})
