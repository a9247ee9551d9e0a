"""Ordinal regression: its fit against the plain loss, and severity of held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np

from kitchenledger.llm import toxicity as T


def plain_loss(rows, weights, thresholds, penalty):
    """Mean negative log chance of each row's grade, one row at a time."""
    def above(total, k):
        return 1.0 if k < 0 else 0.0 if k == len(thresholds) else 1 / (1 + math.exp(thresholds[k] - total))

    loss = penalty / 2 * sum(w * w for w in weights)
    for grade, words in rows:
        total = sum(weights[w] for w in words)
        loss -= math.log(above(total, grade - 1) - above(total, grade)) / len(rows)
    return loss


def test_no_small_change_lowers_the_loss():
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        words = [w for w in range(5) if rng.random() < 0.4]
        total = sum((-1, 0, 0.5, 1, 2)[w] for w in words) + rng.gauss(0, 1.5)
        rows.append(((total > 0.5) + (total > 2), words))
    at = np.array([w for _, words in rows for w in words])
    row = np.repeat(np.arange(len(rows)), [len(words) for _, words in rows])
    weights, thresholds = T._descend(np.array([g for g, _ in rows]), at, row, 5, 2, 2000, 1e-3)
    assert thresholds[0] < thresholds[1]
    best = plain_loss(rows, weights, thresholds, 1e-3)
    for i in range(7):
        for step in (-0.1, 0.1):
            moved = np.concatenate([weights, thresholds])
            moved[i] += step
            assert plain_loss(rows, moved[:5], moved[5:], 1e-3) > best


def test_held_out_texts_and_odd_rows(spark):
    # Made-up texts: "vile" and "nasty" stand for toxic words.
    rng = random.Random(3)
    plain = [f"{a}{b}" for a in ("sun", "tree", "lake", "bread") for b in ("light", "top", "side", "less", "ful")]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=20) + (["vile", "nasty"] * rng.randrange(1, 4) if i % 4 == 0 else [])
        rows.append((i, " ".join(rng.sample(words, len(words))), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows] + [(900, None, "old"), (901, "", "old"), (None, "vile " * 50000, "old")],
                                 "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i < 300] + [(None, 1), (2, None)], "doc_id long, toxic int")
    found = T.score(docs, T.fit(T.graded_labels(docs, labels))).collect()
    assert len(found) == 403
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and 300 <= r.doc_id < 900)
    assert [r.toxic for r in found if r.doc_id in (900, 901)] == [False, False]
    nothing = T.fit(T.graded_labels(docs, labels.limit(0)))
    assert not any(r.toxic for r in T.score(docs, nothing).collect())
