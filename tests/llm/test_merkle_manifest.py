"""The manifest against trees built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tierflow.llm.merkle_manifest import fold, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string"


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root of ``nodes`` and each one's siblings, lowest level first."""
    siblings, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(above):
            if i ^ 1 < len(nodes):
                for m in members:
                    siblings[m].append(nodes[i ^ 1])
        above = [sum(above[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [H("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def brute(rows):
    languages = {}
    for row in rows:
        languages.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5])))
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([digest for *_, digest in sorted(languages[lang])]) for lang in order}
    root, outer = climb([trees[lang][0] for lang in order])
    out = []
    for lang, beyond in zip(order, outer, strict=True):
        subroot, siblings = trees[lang]
        for (known, doc_id, digest), inner in zip(sorted(languages[lang]), siblings, strict=True):
            out.append((doc_id if known else None, lang, digest, subroot, root, "".join(inner + beyond)))
    return sorted(out, key=str)


ROWS = [(i * 7 % 1000, f"text {i}", ["en", "en", "en", "de", "é", "fr"][i % 6] if i % 50 else None, "s" if i % 9 else None, i, "x", "y") for i in range(230)]
ODD = [(None, None, None, None, None, "x", "y"), (None, "", "", "", 0, "x", "y"), (5, "é" * 9999, "en", "a", 9, "x", "y"), (5, "other", "en", "a", 9, "x", "y"), (5, "other", "en", "a", 9, "x", "y")]


@pytest.mark.parametrize(("rows", "block_levels"), [(ROWS, 10), (ROWS, 2), (ROWS, 1), (ODD, 10), (ODD[:1], 10), (ROWS[:2], 1)])
def test_matches_trees_built_node_by_node(spark, rows, block_levels):
    docs = spark.createDataFrame(rows, SCHEMA)
    received = {"n_chars": F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    found = manifest(docs, received, block_levels).collect()
    assert sorted(((r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof.hex()) for r in found), key=str) == brute(rows)
    changed = {leaf(*row[:5]) for row in rows if row[0] is not None and row[0] % 5 == 0 and row[4] is not None}
    for r in found:
        assert r.verified == (r.leaf not in changed) == (r.folded_root == r.root)
        assert fold(r.leaf, r.proof.hex(), r.sides) == r.root


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
