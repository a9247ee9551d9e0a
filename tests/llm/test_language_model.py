"""The recurrent model: gradients by finite differences, exact base scores, and held-out likelihood."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kitchenledger.llm import language_model as M


def test_gradient_descent_lowers_loss_and_windows_do_not_matter(monkeypatch):
    rng = np.random.default_rng(0)
    texts = [np.resize(rng.integers(0, M.SYMBOLS, 5), n).astype(np.int16) for n in (1, 40, 333, 70)]
    start = M.initial_parameters(np.sort(rng.uniform(1, 9, M.SYMBOLS))[::-1])
    flat = start
    for _ in range(30):
        flat = M.train(flat, texts)
    before, after = M.log10_probabilities(start, texts), M.log10_probabilities(flat, texts)
    assert after.sum() > 0.7 * before.sum()
    monkeypatch.setattr(M, "WINDOW", 7)
    assert np.allclose(M.log10_probabilities(flat, texts), after, rtol=1e-4)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(M, "FREQUENT", 1200)
    # Made-up texts in two "languages", so that the words so far tell much about the next one.
    rng = random.Random(1)
    words = [[f"{a}{i}" for i in range(900)] for a in ("x", "y")]
    rows = [(i, " ".join(rng.choices(words[i % 2], [1 / (k + 1) for k in range(900)], k=rng.randrange(150)))) for i in range(600)]
    rows += [(700, None), (701, ""), (703, "Unknown WORDS only"), (None, "x1 x2"), (702, "x1 " * 20000)]
    out = M.score_documents(spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double"), F.col("doc_id") % 7 == 2).collect()
    counts = Counter(w for i, t in rows if i is None or i % 7 != 2 for w in [*(t or "").lower().split(), None])
    total, texts = sum(counts.values()), dict(rows)
    assert len(out) == len(rows)
    for r in out:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in out if r.held_out and r.doc_id < 600]
    assert len(held) > 80 and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert M.score_documents(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_a_very_long_text_is_laid_out_in_stretches():
    long, short = np.arange(3 * M.STRETCH + 5) % 900, np.arange(40)
    texts = [x.astype(np.int16) for x in (short, long, short + 1)]
    read, size = [[], [], []], 0
    for before, symbol, owner, start in M.lanes(texts):
        size = max(size, symbol.size)
        for lane in range(symbol.shape[1]):
            for b, s, o, first in zip(before[:, lane], symbol[:, lane], owner[:, lane], start[:, lane]):
                if s >= 0:
                    assert first == (not read[o]) and (first or b == read[o][-1])
                    read[o].append(s)
    assert all(np.array_equal(r, t) for r, t in zip(read, texts)) and size <= 3 * M.WINDOW


def test_training_raises_the_probability_of_its_texts():
    texts = [np.array([3, 40, 3, 7], np.int16)]
    flat = M.initial_parameters(np.ones(M.SYMBOLS)).astype(np.float32)
    moved = flat
    for _ in range(20):
        moved = M.train(moved, texts)
    assert M.log10_probabilities(moved, texts)[0] > M.log10_probabilities(flat, texts)[0] + 1


def test_gradients_equal_finite_differences(monkeypatch):
    monkeypatch.setattr(M, "LANES", 2)  # so that texts also start in the middle of a lane
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, M.SYMBOLS, n).astype(np.int16) for n in (20, 14, 9, 12)]
    flat = rng.normal(0, 0.3, len(M.initial_parameters(np.ones(M.SYMBOLS)))).astype(np.float32)
    # The first step of training is g / sqrt(1e-6 + g * g), times STEP, for the gradient g of the mean loss.
    moved = (flat.astype(float) - M.train(flat, texts)) / M.STEP
    gradient = moved * 1e-3 / np.sqrt(np.maximum(1 - moved ** 2, 1e-12)) * 2 * M.WINDOW
    for name in M.SHAPES:
        along = np.zeros_like(flat)
        M.unpacked(along)[name][:] = M.unpacked(gradient)[name]
        length = np.linalg.norm(along)
        ahead, behind = (M.log10_probabilities(flat + sign * 0.02 * along / length, texts).sum() * np.log(10) for sign in (1, -1))
        assert np.isclose((behind - ahead) / 0.04, length, rtol=0.03), name
