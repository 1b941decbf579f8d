"""Near duplicates against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tierflow.llm.near_dedup import document_near_duplicates, drop_near_duplicates, near_duplicates
from tierflow.llm.set_sketch import may_reach, shingles, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, kept string"


def shingle_set(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(rows, percent=85):
    """(doc_id, n_shingles, component_id, kept) of unique ids, by all pairs of sets that share a shingle."""
    sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    where, pairs = {}, set()
    for doc_id, shingle in ((i, s) for i, found in sets.items() for s in found):
        where.setdefault(shingle, []).append(doc_id)
    for ids in where.values():
        pairs.update(combinations(sorted(ids), 2))
    for i, j in pairs:
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return sorted((i, len(found), find(i), find(i) == i) for i, found in sets.items())


def texts_with_copies():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 4)))
    texts = [None, "", " \n", "one", "ONE", "one two", "Ä b c d e", "ä b c d e", "a b c d e f"]
    for base in range(25):
        words = [word() for _ in range(rng.choice([6, 40, 200, 600]))]
        for _ in range(rng.choice([1, 2, 8, 40])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 45))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            words = copy if base % 2 else words  # half of the groups are chains
    return texts


@pytest.mark.parametrize("part_classes", [500, 7])
def test_matches_all_pairs(spark, part_classes):
    rows = list(enumerate(texts_with_copies()))
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = near_duplicates(docs, part_classes=part_classes).drop("row_key").collect()
    assert sorted(map(tuple, found)) == brute(rows)


def test_corpus_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    changed = lambda *places: " ".join("x" if i in places else word for i, word in enumerate(words))
    # Of 100 shingles each, 90 are common with two words changed (0.82) and 85 with three (0.74).
    rows = [(1, " ".join(words)), (2, changed(20, 60)), (3, changed(10, 40, 80)), *((i + 10, text) for i, text in enumerate(texts_with_copies()))]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    expected = brute(rows, 80)
    assert [kept for *_, kept in expected[:3]] == [True, False, True]
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [doc_id for doc_id, *_, kept in expected if kept]
    with pytest.raises(ValueError, match="80 percent"):
        near_duplicates(docs, 79)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text, "x"), (5, text, "x"), (5, "other", "x"), (None, text, "x"), (None, "alone", "x"), (None, None, "x")], SCHEMA)
    found = near_duplicates(docs).drop("row_key").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 3, 5, True), (5, 3, 5, True), (5, 1, 5, True), (None, 3, 5, False), (None, 1, None, True), (None, 0, None, True)], key=str
    )
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(5, text), (5, "other"), (None, "alone"), (None, None)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_likelihood_keeps_similar_sets():
    rng = np.random.default_rng(5)
    for size in (20, 300, 3000):
        for share in (0.0, 0.5, 0.85, 0.95):
            common = int(2 * size * share / (1 + share))
            pool = np.unique(rng.integers(0, 1 << 62, 2 * size, np.uint64))
            a, b = pool[:size], pool[size - common : 2 * size - common]
            reach = may_reach(0.85, len(a), sketch(a, 24), np.array([len(b)]), sketch(b, 24)[None])[0]
            assert reach if share >= 0.85 else share or not reach
    assert len(shingles(b"a b c d e f")) == 2


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_stored_documents(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = brute([tuple(r) for r in rows])
    assert sorted(map(tuple, document_near_duplicates(spark, f"{data_root}/{folder}").collect())) == expected
    assert any(not kept for *_, kept in expected)
