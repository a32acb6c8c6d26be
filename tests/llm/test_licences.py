import re

from tardy.llm.licences import FULL_TEXTS, TEMPLATES, find_licences, find_notices, licensed_documents, passages

from .texts import ODD, documents, invented


def pairs(text):
    w = [x for x in re.split(r"[\W_]+", text.lower()) if x]
    return set(zip(w, w[1:], strict=False))


def test_equals_brute_force(spark):
    texts = [*invented(9, 30), *ODD]
    texts += [f"first line\n{t}\n\nlast one" for _, t in TEMPLATES]
    texts += [TEMPLATES[2][1].replace("free of charge", "without any charge"), "Released under the\nMIT License.", "licensed under"]
    docs = documents(spark, texts, passage=texts, pairs=texts)
    found = find_licences(docs).join(docs.select("doc_id", passages(docs["text"]).alias("all")), "doc_id").collect()
    expected = {}
    for doc, text in enumerate(texts):
        for passage in {*re.split(r"\n", text or ""), *re.split(r"\n\s*\n", text or "")}:
            own, best = pairs(passage), []
            for licence, template in TEMPLATES:
                other = pairs(template)
                dice = 2 * len(own & other) / (len(own) + len(other))
                best += [(-dice, licence)] if dice >= 0.8 else []
            if best:
                expected[doc, passage] = min(best)
    assert {(r.doc_id, r.all[r.passage]): (-r.likeness, r.licence) for r in found} == expected
    assert len(expected) > len(TEMPLATES)


def test_every_document_is_reported(spark, data_dir):
    rows = licensed_documents(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 1000
    assert {"MIT", "GPL-3.0-only"} <= {r.licences for r in rows}


def test_empty_table(spark):
    assert find_licences(documents(spark, [])).collect() == []
    assert find_notices(documents(spark, [])).collect() == []


def test_notices_amid_other_text(spark):
    """The person and the files are made up."""
    apache = """# Copyright 2020 Jane Roe
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS.
import os"""
    mit = "Copyright 2020 Jane Roe. Released under the MIT License. See LICENSE."
    both = f"{mit} Its pictures: licensed under CC BY-SA 4.0, all of them."
    rows = find_notices(documents(spark, [mit, apache, both, "The licence was released under the table.", *ODD])).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(0, "MIT"), (1, "Apache-2.0"), (2, "CC-BY-SA-4.0"), (2, "MIT")]
    assert {r.first_word for r in rows if r.doc_id == 0} == {4}


def test_versions_and_full_texts_are_told_apart(spark):
    notice = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    notice += "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = [
        ("GPL-2.0-or-later", notice.format("program", "General Public", 2)),
        ("GPL-3.0-or-later", notice.format("program", "General Public", 3)),
        ("LGPL-2.1-or-later", notice.format("library", "Lesser General Public", 2.1)),
        ("AGPL-3.0-or-later", notice.format("program", "Affero General Public", 3)),
        ("LicenseRef-All-Rights-Reserved", "(c) 2020 Jane Roe\nAll rights reserved."),
    ]
    notices = documents(spark, [text for _, text in expected])
    assert {(r.doc_id, r.licence) for r in find_licences(notices).collect()} == {(i, name) for i, (name, _) in enumerate(expected)}
    expected += [(name, f"Before.\n{text}\nAfter.") for name, text in FULL_TEXTS]
    found = {(r.doc_id, r.licence) for r in find_notices(documents(spark, [text for _, text in expected])).collect()}
    assert {(i, name) for i, (name, _) in enumerate(expected)} <= found
    assert len(FULL_TEXTS) > 10
