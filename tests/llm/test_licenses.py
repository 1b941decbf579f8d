"""License phrases against a search word by word."""

from __future__ import annotations

import re

import pytest

from tierflow.llm.license_texts import EXACT_PHRASES, TEXTS
from tierflow.llm.licenses import document_licenses, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(doc_id, text):
    doc = WORD.findall((text or "").translate(ASCII_LOWER))
    places = [(at, label) for label, phrase in EXACT_PHRASES for at in range(len(doc)) if doc[at : at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return doc_id, len(doc), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def base(rows):
    return sorted((tuple(r)[:6] for r in rows), key=str)


def test_matches_brute_force(spark):
    texts = [
        None, "", "CC", "CC-BY", "cc by cc by cc-by", "all rights ALL RIGHTS RESERVED. all rights reserved", "general public", "(general) public: license",
        "x " * 300 + "cc by", "général public license", "all all rights rights reserved reserved", "cc.bÿ cc by",
    ]
    rows = [(i // 2 if i % 3 else None, text, i) for i, text in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, phrase int")
    expected = [brute(doc_id, text) for doc_id, text, _ in rows + rows[5:6]]
    assert base(find_licenses(docs).collect()) == sorted(expected, key=str)
    assert find_licenses(docs.limit(0)).count() == 0


def test_loose_statements(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the new apache license version 2 0",
        "the license of the apache under version two",
        "Released under the MIT License. All rights reserved",
        "Licensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    assert [found[i][0] for i in range(5)] == ["apache-2.0", "apache-2.0", "", "mit,reserved", "cc-by,cc-by-nc"]
    assert [found[i][1] for i in (0, 2, 3)] == [1.0, 0.0, 1.0]
    assert 0.7 <= found[1][1] < 1


def test_name_and_version_decide(spark):
    text = "Permission is hereby granted, free of charge, to any person {}obtaining a copy of {} software"
    expected = {
        "licensed under CC BY-NC 3.0": "cc-by,cc-by-nc",
        "released under an MIT license": "mit",
        "available under Apache License 2.0": "apache-2.0",
        "licensed under the Apache License, Version 1.1": "",
        "licensed under the GNU General Public License version 2": "gpl",
        "covered by the GNU General Public License v3": "gpl,gpl-3.0",
        "licensed under the GNU Lesser General Public License version 3": "gpl",
        text.format("", "the"): "mit",
        text.format("or organization ", "this"): "",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_names_and_denials(spark):
    expected = {
        "BSD 3-Clause License": "bsd",
        "Source code under GPLv3.": "gpl-3.0",
        "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "This work is not released under the MIT license": "",
        "It is not licensed under the terms of the MIT license. All of the older work before that date has the MIT license": "mit",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_license_texts_with_changed_words(spark):
    rows = []
    for number, (_, _, text) in enumerate(TEXTS):
        words = text.split()
        rows += [(number, "Some words before. " + text), (100 + number, " ".join(words[: len(words) // 3]))]
        if len(words) > 25:
            rows.append((200 + number, " ".join([*words[:4], "really", *words[4:-3], "changed"])))
    found = {r.doc_id: r.labels.split(",") for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number, (label, _, _) in enumerate(TEXTS):
        assert label in found[number]
        assert label in found.get(200 + number, [label])


def test_very_long_text(spark):
    text = "word " * 400_000 + "cc by " + "word " * 400_000
    (row,) = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_words, row.n_base, row.first_word, row.labels) == (800_002, 1, 400_000, "cc-by")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    assert base(document_licenses(spark, f"{data_root}/{folder}").collect()) == sorted((brute(*r) for r in rows), key=str)
