"""Connected components against a union-find over small graphs."""

import random

import pytest

from pricelens.operators.components import connected_components


def _roots(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    return {n: find(n) for n in parent if find(n) != n}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 40)] + [(40, 41), (5, 5), (None, 3)],
    [(r.randrange(80), r.randrange(80)) for r in [random.Random(4)] for _ in range(60)],
    [],
], ids=["chain", "star", "random", "empty"])
def test_components(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in got} == _roots(edges) and len(got) == len(_roots(edges))
