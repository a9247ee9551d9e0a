"""Near-duplicate groups against comparing every pair of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kitchenledger.llm import minhash


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def expected(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for family in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([4, 30, 120, 400]))]
        for _ in range(rng.choice([2, 6, 15])):
            rows.append(" ".join(text))
            text = list(text)  # each copy changes the one before, so ends of a family drift apart
            for _ in range(rng.randrange(0, max(2, len(text) // 50))):
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += [None, "", " \n\t", "one", "ONE", "two words", "Two  Words\n", "x " * 5000, "é É", "É É"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("block", "words", "percent"), [(2048, 3, 85), (4, 5, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, block, words, percent):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = texts()
    frame = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, component_id string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in minhash.near_duplicates(frame, words, percent).collect()}
    assert got == expected(rows, words, percent)


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "a b c")]
    got = sorted(tuple(r)[2:] for r in minhash.near_duplicates(spark.createDataFrame(rows, schema)).collect() if r.doc_id)
    assert got == [(3, False), (3, True), (3, True)]


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 63, (2, 4000, 8), dtype=np.uint64)
    assert abs(minhash.estimated_similarity(a, b).mean()) < 0.01
    assert minhash.estimated_similarity(a, a).min() == 1


def test_links_of_a_band_grow_with_documents_not_pairs():
    import pyarrow as pa

    # Made-up signatures: copies of one that drift apart, so that many of them become leaders.
    rng = np.random.default_rng(2)
    base, rows = rng.integers(0, 1 << 63, 8, dtype=np.uint64), []
    for _ in range(400):
        lanes = base.copy()
        lanes[rng.integers(0, 8, 2)] = rng.integers(0, 1 << 63, 2, dtype=np.uint64)
        rows.append(lanes.tobytes())
    n = len(rows)
    batch = pa.record_batch([pa.array([5] * n), pa.array([0] * n), pa.array(range(n)), pa.array(rows), pa.array([False] * n)],
                            ["band", "part", "doc_id", "signature", "split"])
    for parts in ([batch], [batch.slice(0, 150), batch.slice(150)]):
        out = pa.Table.from_batches(minhash._follow_leaders(iter(parts), 0.85, 0.4)).to_pylist()
        assert len(out) < 2 * n and {r["a"] for r in out} | {r["b"] for r in out} == set(range(n))
