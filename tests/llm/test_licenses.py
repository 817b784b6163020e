"""Licence notices planted in made-up texts, and in the documents against a plain search."""

from __future__ import annotations

import re

from builders import documents
from starloom.llm import license_scan, queries
from starloom.llm.license_texts import LICENSE_TEXTS


def test_every_template_is_found_where_it_stands(spark):
    filler = " ".join(f"word{i}" for i in range(57))
    texts = [f"{filler} {body.upper()}\n{filler}" for _, body in LICENSE_TEXTS]
    found = {(r.doc_id, r.license): r.words_before for r in license_scan.scan(documents(spark, texts)).collect()}
    assert all(found.get((i, name)) == 57 for i, (name, _) in enumerate(LICENSE_TEXTS))


def test_edited_and_odd_texts(spark):
    mit = LICENSE_TEXTS[6][1]
    texts = [None, "", "license", mit.replace("merge, ", ""), " ".join(mit.split()[:30]), "x " * 100_000 + "Released under the MIT License.",
             "The license of the driver was under review."]
    found = license_scan.scan(documents(spark, [*texts, (3, texts[3])])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(3, "MIT"), (5, "MIT")]
    assert license_scan.scan(documents(spark, texts).limit(0)).count() == 0


def test_only_texts_with_a_part_of_a_template_are_cut_into_windows(spark):
    rows = spark.createDataFrame([(0, [1, 2, 3]), (1, [4, 5, 6]), (2, []), (3, [9, 4])], "doc_id long, shingles array<long>")
    keys = license_scan._keys_of_marked(rows.filter("size(shingles) > 0"), [1, 4], [2, 9]).collect()
    assert {r.doc_id for r in keys} == {0, 3}


def test_versions_at_different_places_are_both_found(spark):
    gpl3, gpl2 = LICENSE_TEXTS[2][1], LICENSE_TEXTS[3][1]
    text = f"{gpl2} {'x ' * 700}{gpl3.replace('at your option', 'if you like')}"
    found = license_scan.scan(documents(spark, [text, gpl2])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "GPL-2.0"), (0, "GPL-3.0"), (1, "GPL-2.0")]


def test_neighbouring_licences_are_told_apart(spark):
    start = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
             "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
             "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
             "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    gpl = LICENSE_TEXTS[2][1]
    texts = [start + end, start + third + end, gpl, gpl.replace("GNU", "GNU Affero"), gpl.replace("GNU", "GNU Lesser")]
    found = license_scan.scan(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(["BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "AGPL-3.0", "LGPL-3.0"]))


def test_documents_against_a_plain_search(spark, sf01):
    notices = {"GPL-3.0": "licensed under the gnu general public license version 3", "MIT": "released under the mit license",
               "Apache-2.0": "licensed under the apache license version 2 0", "CC-BY-NC-4.0": "licensed under cc by nc 4 0"}
    expected = set()
    for r in queries.table(spark, sf01, "documents").collect():
        text = " ".join(re.findall(r"[^\W_]+", (r.text or "").lower()))
        expected |= {(r.doc_id, name) for name, notice in notices.items() if notice in text}
    assert {(r.doc_id, r.license) for r in queries.license_notices(spark, sf01).collect()} == expected
