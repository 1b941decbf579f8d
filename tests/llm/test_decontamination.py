"""Benchmark passages found by the automaton against a brute-force search."""

from __future__ import annotations

import re

import pytest

from tierflow.llm.decontamination import document_contamination, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"w{i}" for i in range(40))
DOCS = "doc_id long, text string, n_words string, item_ids int"


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def brute(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for start in range(max(1, len(item) - window + 1) if item else 0):
            passage = item[start : start + window]
            for at in range(len(doc) - len(passage) + 1):
                if doc[at : at + len(passage)] == passage:
                    hit.update(range(at, at + len(passage)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def test_matches_brute_force(spark):
    items = [(7, LONG), (10, "Short Ünit, answer"), (9, "w3 w4 w5"), (11, None), (12, "..."), (13, LONG)]
    texts = [
        None, "", "...", LONG.upper() + " tail", "x " * 500 + "short—ünit answer", "short, ünit: ANSWER!", "short ünit answers",
        " ".join(LONG.split()[2:14]), " ".join(LONG.split()[2:15]), "w3 w4 w5 w4 w5 w3 w4 w5", "w3-w4\nw5" + " filler" * 100, "w3 w4 w5" + " filler" * 57,
    ]
    rows = [(i // 2, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1_000_000, 1):  # one automaton for all passages, and one per item
        found = find_benchmark_passages(docs, benchmark, automaton_bytes=size).collect()
        assert len(found) == len(rows) + 1
        for row in found:
            assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == brute(row.text, items)
            assert sum(s.end - s.start for s in row.word_spans) == row.n_hit
            covered = [w for s in row.char_spans for w in words(row.text[s.start : s.end])]
            assert covered == [w for s in row.word_spans for w in words(row.text)[s.start : s.end]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).select("n_hit", "contaminated").collect() == [(0, False)]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, data_root, folder):
    sf_dir = str(data_root / folder)
    items = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text").collect()]
    passages = {tuple(w[s : s + 13]): i for i, t in items if (w := words(t)) for s in range(max(1, len(w) - 12))}
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    sizes = {len(p) for p in passages}
    expected = []
    for doc_id, text in texts:
        doc = words(text)
        hit = {at + k for n in sizes for at in range(len(doc) - n + 1) if tuple(doc[at : at + n]) in passages for k in range(n)}
        expected.append((doc_id, len(doc), len(hit)))
    found = document_contamination(spark, sf_dir).select("doc_id", "n_words", "n_hit").collect()
    order = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)
    assert any(n_hit for _, _, n_hit in expected)
