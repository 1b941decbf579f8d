"""The trie of conversation beginnings against one built turn by turn. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tierflow.llm.prefix_trie import least_between, prefix_trie, range_minima

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(rows, ids=()):
    paths = {conv_id: [] for conv_id in ids}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    children = {node: [c for c in members if len(c) == len(node) + 1 and c[:-1] == node] for node in members}

    def below(node):
        return [node, *(found for child in children[node] for found in below(child))]

    out = []
    for node, found in members.items():
        subtree = below(node)
        out.append(
            (
                min(found),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(found),
                len(children[node]),
                sum(not children[n] for n in subtree),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                hashlib.sha256(",".join(str(i) for i in sorted(found) if len(paths[i]) == len(node)).encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


@pytest.mark.parametrize("part_turns", [500_000, 60, 7])
def test_matches_a_trie_built_turn_by_turn(spark, part_turns):
    rng = random.Random(7)
    rows = []
    for conv_id in range(1, 120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((conv_id * 40_000, turn, rng.choice(["user", "user", "assistant", None]), rng.choice(["é", "a", "a", "", None, "yes"]), "x"))
    rows += [(conv_id, 0, "user", "hello", "x") for conv_id in range(5, 60_000, 3_001)]
    ids = [5, 40_001, 40_002]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"), part_turns)
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows, ids)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "a", "x"), (2, 3, "", "", "x"), (2, 4, "user", "a", "x"), (2, 4, "user", "a", "x"), (3, 1, "", "é" * 3000, "x")]
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == brute(rows)
    nameless = prefix_trie(spark.createDataFrame([(None, 0, "user", "a", "x"), (9, 0, "user", "a", "x")], SCHEMA)).collect()
    assert [(r.conv_id, r.n_convs, r.ends_sha256 == hashlib.sha256(b"9").hexdigest()) for r in sorted(nameless)] == [(9, 2, False), (9, 2, True)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (6,)], "conv_id long")).collect()
    assert sorted(map(tuple, alone)) == brute([], [4, 6])


def test_range_minima():
    values = np.array([5, 3, 8, 1, 9, 2, 7])
    minima = range_minima(values)
    for start in range(7):
        for end in range(start + 1, 8):
            assert least_between(minima, np.array([start]), np.array([end]))[0] == min(values[start:end])
