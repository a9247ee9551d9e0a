"""Linked vectors against comparing every pair."""

from __future__ import annotations

import numpy as np

from kitchenledger.llm import embedding_dedup as E


def expected(rows, cosine):
    ok = {}
    for i, v, label in rows:
        x = np.array(v if v is not None else [], float)
        if len(x) and np.isfinite(x).all() and x.any() and label is not None:
            ok[i] = (label, x / np.linalg.norm(x))
    parent, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ok:
        for b in ok:
            if a < b and ok[a][0] == ok[b][0] and len(ok[a][1]) == len(ok[b][1]) and ok[a][1] @ ok[b][1] >= cosine:
                links[a] += 1
                links[b] += 1
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: (links[i], find(i), find(i) == i) for i in parent}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(E, "BLOCK", 16)
    monkeypatch.setattr(E, "LEAF", 4)
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(40):
        v = rng.normal(size=12)
        for _ in range(rng.integers(1, 9)):
            vectors.append((v * rng.uniform(.5, 2)).tolist())
            v = v + rng.normal(size=12) * .12
    rows = [(i, v, int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0], 1) for i in range(30)]
    rows += [(1001, None, 1), (1002, [0.0] * 12, 1), (1003, [1.0, None] * 6, 1), (1004, [float("nan")] * 12, 1),
             (1005, [float("inf")] + [0.0] * 11, 1), (1006, vectors[0], None), (1007, [], 1), (1008, vectors[0][:5], 1)]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, block int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in E.near_duplicate_vectors(frame).collect()}
    assert got == expected([(i, [np.nan if x is None else x for x in v] if v else v, c) for i, v, c in rows], .98)


def test_empty_table(spark):
    assert E.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_a_very_wide_vector_is_compared_like_others(spark):
    wide = [float(i % 7) for i in range(50_000)]
    rows = [(1, wide, "a"), (2, [2 * x for x in wide], "a"), (3, [1.0, 0.0], "a"), (4, [1.0, 0.01], "a"), (5, [0.0, 1.0], "a")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in E.near_duplicate_vectors(frame).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
