"""Connected components against a union-find, on chains, stars and random links."""

from __future__ import annotations

import random

from kitchenledger.operators.graph import connected_components
from kitchenledger.operators.restaurants import restaurant_components


def expected(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(150)]
    rng.shuffle(chain)
    star = [(1000, 1000 + i) for i in range(1, 200)]
    sparse = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    links = chain + star + sparse + star[:5] + [(7, 7), (None, 3), (5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_of_restaurant_names_is_one_cluster(spark):
    # Made-up names: neighbours in the chain share an external id.
    rows = [(1, f"n{i:03d}", f"x{j}") for i in range(130) for j in (i, i + 1)] + [(2, "n000", "x1"), (1, "alone", None)]
    got = {(r.platform_id, r.name): (r.component_name, r.component_size) for r in restaurant_components(
        spark.createDataFrame(rows, "platform_id long, name string, external_id string")).collect()}
    assert got[(1, "n129")] == ("n000", 130)
    assert got[(2, "n000")] == ("n000", 1) and got[(1, "alone")] == ("alone", 1)
