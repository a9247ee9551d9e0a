"""Whitening against numpy over all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from kitchenledger.llm import whitening as W


@pytest.mark.parametrize("block", [W.BLOCK_NUMBERS, 200])
def test_equals_local_whitening(spark, monkeypatch, block):
    monkeypatch.setattr(W, "BLOCK_NUMBERS", block)
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 100 + 1000)
    x[5] = x[6]
    rows = [(i, v.tolist(), "kept", 1) for i, v in enumerate(x)]
    odd = [(-1, None, "", 0), (-2, [1.0, None] * 6, "", 0), (-3, [float("nan")] * 12, "", 0), (-4, [float("inf")] * 12, "", 0),
           (-5, [], "", 0), (-6, [1.0] * 5000, "", 0)]
    frame = spark.createDataFrame(rows + odd, "id long, embedding array<double>, row string, given int").repartition(5)
    fit, found = W.whiten(frame, components=4)
    assert found.columns == ["id", "embedding", "row", "given", "whitened"]
    found = {r.id: r for r in found.collect()}
    assert sorted(found) == list(range(700)) and {r.row for r in found.values()} == {"kept"}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ (axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = np.array([found[i].whitened for i in range(700)])
    got *= np.sign((got * expected).sum(0))
    assert np.allclose(got, expected, atol=1e-8)
    assert (fit.count, fit.sums) == (700, x.sum(0).tolist())
    assert np.allclose(fit.variances, values[::-1][:4]) and np.isclose(fit.total_variance, values.sum())


def test_identity_error_and_small_tables(spark):
    rng = np.random.default_rng(3)
    frame = spark.createDataFrame([(v.tolist(),) for v in rng.normal(size=(90, 5))], "embedding array<double>")
    assert W.identity_error(W.whiten(frame)[1]) < 1e-9
    assert W.identity_error(frame, "embedding") > 0.01
    fit, found = W.whiten(frame.limit(0))
    assert (fit.count, found.count(), W.identity_error(found)) == (0, 0, 0.0)
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>")
    assert [r.whitened for r in W.whiten(same)[1].collect()] == [[], [], []]
    pair = spark.createDataFrame([([1.0, 2.0],), ([3.0, 4.0],)], "embedding array<float>")
    assert sorted(round(abs(r.whitened[0]), 9) for r in W.whiten(pair)[1].collect()) == [1.0, 1.0]
