"""Connected components against plain union-find."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tierflow.operators.graph import connected_components


def plainly(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    sizes = Counter(map(find, nodes))
    return sorted((n, find(n), sizes[find(n)]) for n in nodes)


@pytest.mark.parametrize("broadcast_nodes", [500_000, 0])
def test_matches_union_find(spark, broadcast_nodes):
    rng = random.Random(2)
    nodes = list(range(400))
    order = nodes[:150]
    rng.shuffle(order)
    edges = [*zip(order, order[1:]), *((200, n) for n in range(201, 260)), *((n, 300) for n in range(301, 320)), (5, 5), (210, 211)]
    edges += [(rng.randrange(320, 390), rng.randrange(320, 390)) for _ in range(40)]
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long"), broadcast_nodes)
    assert sorted(map(tuple, found.select("node", "component", "component_size").collect())) == plainly(nodes, edges)


def test_no_links(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    found = connected_components(nodes, spark.createDataFrame([], "src long, dst long"))
    assert sorted(map(tuple, found.select("node", "component", "component_size").collect())) == [(1, 1, 1), (2, 2, 1)]
