"""Connected components on chains, stars, random graphs and odd links."""

from __future__ import annotations

import random

import pytest

from crashlens.operators.components import connected_components


def components(spark, links):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}


@pytest.mark.parametrize("length", [80, 1000])
def test_chain_with_the_smallest_node_at_its_end(spark, length):
    links = [(k, k - 1) for k in range(1, length)]
    random.Random(1).shuffle(links)
    assert components(spark, links) == dict.fromkeys(range(length), 0)


def test_random_graph(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(1000, k) for k in range(1001, 1100)] + [(7, 7), (7, None), (None, None), (5000, 5000)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    assert components(spark, links) == {x: find(x) for x in list(root)}


def test_no_links(spark):
    assert components(spark, []) == {}
