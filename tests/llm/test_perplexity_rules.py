"""Quality rules against plain counting, a model computed n-gram by n-gram, and made-up junk among fluent texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierflow.llm.perplexity_rules import discounts, judge_documents, rule_counts

SCHEMA = "doc_id long, text string, lang string, half string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


@pytest.mark.parametrize(
    "text", ["", " \n\t", "a", "a b c", "a b c a b c", "a a a a", "x a b c y a b c z", "é　ü #1 | é\n \n\né #1\né　ü #1 | é", "A\x1cb c\x85d e", "one\r\none\r\none", "a b c d " * 40]
)
def test_rule_counts(text):
    assert rule_counts(text.encode()) == plain_counts(text)


def brute_surprise(spark, rows, order):
    """Mean surprise per byte by modified Kneser-Ney, each half by the other's counts."""
    halves = dict(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2))).collect())
    grams = lambda text: [(bytes(order - 1) + text.encode())[i : i + order] for i in range(len(text.encode()))]
    surprise = {}
    for half in (0, 1):
        for lang in {r[2] for r in rows}:
            counts = Counter(g for i, text, l, *_ in rows if l == lang and halves[i] != half for g in grams(text))
            tables = {order: counts}
            for n in range(order - 1, 0, -1):
                tables[n] = Counter(g[1:] for g in tables[n + 1])
            taken = {}
            for n, table in tables.items():
                of = Counter(table.values())
                row = spark.range(1).select(*discounts(*(F.lit(of[i] or None).cast("long") for i in (1, 2, 3, 4)))).first()
                taken[n] = dict(enumerate([0.0, *row]))

            def chance(gram):
                if not gram:
                    return 1 / 256
                table, less = tables[len(gram)], taken[len(gram)]
                same = {g: c for g, c in table.items() if g[:-1] == gram[:-1]}
                rest = chance(gram[1:])
                if not same:
                    return rest
                left = sum(less[min(c, 3)] for c in same.values())
                c = table[gram]
                return (c - less[min(c, 3)] + left * rest) / sum(same.values())

            for i, text, l, *_ in rows:
                if l == lang and halves[i] == half and text:
                    found = grams(text)
                    surprise[i] = -sum(math.log(chance(g)) for g in found) / len(found)
    return surprise


@pytest.mark.parametrize("slice_ngrams", [8_000_000, 50])
def test_surprise_matches_a_plain_model(spark, slice_ngrams):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("aab é", k=rng.randint(0, 30))), rng.choice(["en", None]), "x", "y") for i in range(30)]
    rows += [(90, rows[0][1], rows[0][2], "x", "y"), (91, "zzz", "rare", "x", "y")]
    found = {r.doc_id: r.surprise for r in judge_documents(spark.createDataFrame(rows, SCHEMA), 3, slice_ngrams).collect()}
    expected = brute_surprise(spark, rows, 3)
    assert found == {i: pytest.approx(expected[i], rel=1e-5) if i in expected else None for i, *_ in rows}


def made_up_texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(300)]
    fluent = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, fluent(rng.randint(60, 300)), "en", "x", "y") for i in range(400)]
    junk = ["".join(rng.choices("qxzjk#|7 ", k=900)) for _ in range(5)]
    return rows + [(1000 + i, text, "en", "x", "y") for i, text in enumerate(junk)]


def test_rejects_junk_and_keeps_fluent_texts(spark):
    docs = spark.createDataFrame(made_up_texts(), SCHEMA)
    found = judge_documents(docs).where("not base_failed").collect()
    assert not any(r.kept for r in found if r.doc_id >= 1000)
    fluent = [r.kept for r in found if r.doc_id < 1000]
    assert sum(fluent) >= 0.97 * len(fluent)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, "en", "x", "y"), (1, "", None, "x", "y"), (None, text, None, "x", "y"), (None, text, None, "x", "y"), (2, "few words", "en", "x", "y"), (3, "a b c " * 30, "en", "x", "y")]
    found = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed, r.kept) for r in found) == [(0, 60, False, True), (0, 60, False, True), (1, 0, True, False), (1, 0, True, False), (2, 2, True, False), (3, 90, True, False)]
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
