"""Connected components against a plain search, on chains, hubs and random graphs."""

import random

import pytest

from fieldledger.operators.components import connected_components


def labels(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def chain(order):
    return list(zip(order, order[1:]))


def shuffled(n, seed=5):
    order = list(range(n))
    random.Random(seed).shuffle(order)
    return order


@pytest.mark.parametrize("edges", [
    chain(shuffled(1000)),
    chain([0, *range(79, 0, -1)]),
    [(0, n) for n in range(1, 2000)] + [(5000, 5001)],
    [(random.Random(n).randrange(300), random.Random(-n).randrange(300)) for n in range(200)],
    [(1, 1), (None, 2), (3, None), (4, 5), (5, 4), (4, 5)],
    [],
], ids=["long chain", "late minimum", "hub", "random", "odd edges", "no edges"])
def test_labels_are_the_smallest_reachable_node(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.label for r in found} == labels(edges)
