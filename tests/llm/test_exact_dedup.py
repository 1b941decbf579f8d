"""Exact duplicates against grouping whole texts in Python."""

from __future__ import annotations

import hashlib

import pytest

from tierflow.llm.exact_dedup import document_copies, drop_exact_duplicates, exact_duplicates

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, copies string"


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(ASCII_LOWER), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        spare = True
        for doc_id in ids:
            kept = doc_id == keep and spare
            spare &= not kept
            expected.append((doc_id, keep, len(ids), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(expected, key=str)


@pytest.mark.parametrize(("block_bytes", "frequent_rows"), [(8192, 2000), (3, 2), (1, 1), (5, 1000)])
def test_matches_brute_force(spark, block_bytes, frequent_rows):
    texts = [None, "", "A", "a", "Ä", "ä", "abc", "ABC", "abcabc", "abcabcabc", "abcabcabd", "abcabcab", "aaa", "aaaa", "abcabcabc ", "x" * 40, "x" * 41, "X" * 40, "é" * 20]
    rows = [(i % 13 if i % 5 else None, text) for i, text in enumerate(texts * 3)]
    rows += [(100 + i, "copied text") for i in range(30)] + [(7, "copied text")] * 3
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    assert sorted(map(tuple, exact_duplicates(docs, block_bytes, frequent_rows).collect()), key=str) == brute(rows)


def test_kept_rows_have_all_columns(spark):
    docs = spark.createDataFrame([(1, "Same", "a"), (2, "same", "b"), (2, "same", "b"), (None, None, "c"), (None, "", "c"), (3, "other", "d")], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "").lower(), r.copies) for r in kept.collect()) == [(0, "", "c"), (2, "same", "b"), (3, "other", "d")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_copies(spark, f"{data_root}/{folder}").collect()), key=str) == brute(rows)
