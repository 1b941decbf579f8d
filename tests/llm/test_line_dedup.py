"""Repeated lines against comparing all pairs of lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tierflow.llm import line_dedup
from tierflow.llm.line_dedup import alike_pairs, by_departure, by_length, drop_repeated_lines, odd_letters, repeated_lines, with_places

SCHEMA = "doc_id long, text string, repeated string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute(rows, edits, least):
    """Per document the later lines of each group of lines within ``edits`` edits, or equal ones if under ``least`` characters."""
    places = [(doc_id, i, line.strip(" ")) for doc_id, text in rows for i, line in enumerate((text or "").split("\n")) if line.strip(" ")]
    root = list(range(len(places)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (*_, a) in enumerate(places):
        for j in range(i):
            b = places[j][2]
            near = a == b or (min(len(a), len(b)) >= least and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits)
            if near and find(i) != find(j):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    repeated = {doc_id: [] for doc_id, _ in rows}
    for i, (doc_id, place, _) in enumerate(places):
        if find(i) != i:
            repeated[doc_id].append(place)
    return repeated


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_matches_all_pairs(spark, edits):
    rng = random.Random(edits)
    lines = []
    for _ in range(25):
        line = "".join(rng.choices("abcé ", k=rng.randint(6, 24))).strip() or "line"
        for _ in range(rng.choice([1, 1, 3, 9])):
            changed = list(line)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(changed) + 1)
                changed[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
            lines.append("".join(changed))
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(len(lines) // 4)] + [(900, None), (901, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    assert {r.doc_id: r.repeated for r in repeated_lines(docs, edits, 6).collect()} == brute(rows, edits, 6)


def test_texts_without_repeated_lines(spark):
    notice = "This notice stands under every page."
    docs = spark.createDataFrame([(2, f"{notice} \nown words of the second page", "a"), (1, f"first\n{notice}", "b"), (3, f"This notice stand under every page.\n{notice}", "c"), (None, None, "d")], SCHEMA)
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, f"first\n{notice}", "b"), (2, "own words of the second page", "a"), (3, "", "c"), (None, None, "d")], key=str)
    assert repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_equal_ones(spark):
    docs = spark.createDataFrame([(1, "Home\n\nAbout us\nHome ", "x"), (2, " Home\n\n \nAbout as", "x"), (3, "About us\nHomes\n" + "a" * 19 + "\n" + "a" * 20, "x")], SCHEMA)
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == {1: [3], 2: [0], 3: [0]}


def test_repeated_rows(spark):
    text = "one line that is long enough\nanother line that is long enough"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "x")], SCHEMA)
    assert sorted((r.doc_id, r.repeated) for r in repeated_lines(docs).collect()) == [(1, []), (1, []), (2, [0, 1])]


def test_many_lines_with_a_common_passage(spark):
    rng = random.Random(5)
    passage = "a passage that many lines have in common"
    lines = ["".join(rng.choices("abcdefgh ", k=29)) + "x" + passage for _ in range(40)]
    for line in lines[:20]:
        at, other = sorted(rng.sample(range(1, len(line) - 1), 2))
        lines.append(rng.choice([line[:at] + "é" + line[at:], line[:at] + line[at + 1 :], line[:at] + "é" + line[at + 1 : other] + line[other + 1 :], line[:at] + line[at + 1 : other] + line[other + 1 :]]))
    rng.shuffle(lines)
    rows = [(i, line) for i, line in enumerate(lines)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    expected = brute(rows, 2, 20)
    assert sum(map(len, expected.values())) == 20
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == expected


def test_few_pairs_of_lines_with_a_common_passage(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choices("abcdefghijklmnop ", k=rng.randint(20, 40))) + " a passage that many lines have in common" for _ in range(100)]
    lines += [lines[0][:5] + "é" + lines[0][6:], lines[1][:5] + lines[1][7:]]
    rows = spark.createDataFrame([(i, 0, line, False) for i, line in enumerate(lines)], "line_id long, key long, line string, matched boolean")
    sized = rows.select("line_id", "key", "matched", F.length("line").alias("length"), odd_letters("line").alias("letters"))
    pairs = {tuple(pair) for pair in alike_pairs(by_length(sized, 2), 2).collect()}
    assert {(0, 100), (1, 101)} <= pairs
    assert len(pairs) < 100


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_many_variants_of_one_line(spark, monkeypatch, edits):
    monkeypatch.setattr(line_dedup, "FEW_LINES", 1)
    rng = random.Random(edits)
    usual = "".join(rng.choices("abcé ", k=40)) + "x"
    lines = [usual] * 3
    for _ in range(60):
        line = rng.choice([usual, usual, lines[-1]])
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(line) - 1)
            line = line[:at] + "".join(rng.choices("abxy", k=rng.randint(0, edits + 1))) + line[at + rng.randint(0, 2) :]
        lines.append(line)
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    assert {r.doc_id: r.repeated for r in repeated_lines(docs, edits, 20).collect()} == brute(rows, edits, 20)


def test_few_pairs_of_variants_changed_in_different_places(spark):
    rng = random.Random(3)
    usual = "".join(rng.choices("abcdefghijklmnop ", k=400))
    lines = [usual[:at] + "zyzy" + usual[at:] for at in range(0, 400, 4)]
    lines += [lines[10][:200] + "q" + lines[10][201:], lines[70][:20] + lines[70][21:]]
    rows = spark.createDataFrame([(i, 0, line, usual, False) for i, line in enumerate(lines)], "line_id long, key long, line string, usual string, matched boolean")
    sized = by_length(with_places(rows, 2).withColumns({"length": F.length("line"), "letters": odd_letters("line")}), 2)
    pairs = {tuple(pair) for pair in alike_pairs(by_departure(sized), 2).collect()}
    assert {(10, 100), (70, 101)} <= pairs
    assert alike_pairs(sized, 2).count() > 4000
    assert len(pairs) < 400
