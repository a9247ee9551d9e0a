"""Approximate reports against exact brute-force answers over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import duck, sf_dir
from kitchenledger.plans import report as R
from kitchenledger.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_restaurants_per_day(spark, folder):
    got = {r.order_date: r.restaurants for r in R.approx_daily_distinct_restaurants(
        load_tables(spark, sf_dir(folder))).collect()}
    exact = duck("SELECT CAST(order_datetime AS DATE) AS d, COUNT(DISTINCT restaurant_id) AS n "
                 "FROM delivery_orders WHERE order_datetime IS NOT NULL GROUP BY 1", sf_dir(folder))
    assert len(got) == len(exact)
    for d, n in zip(exact["d"], exact["n"]):
        est = got[d.date()]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_quantiles_within_rank_error(spark, folder):
    rows = R.approx_order_value_quantiles(load_tables(spark, sf_dir(folder))).collect()
    values = duck("SELECT platform_id, CAST(order_value AS DOUBLE) AS v FROM delivery_orders "
                  "WHERE order_value IS NOT NULL", sf_dir(folder))
    assert len(rows) == values["platform_id"].nunique()
    for r in rows:
        vs = np.sort(values[values["platform_id"] == r.platform_id]["v"].to_numpy())
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vs == got)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    got = {r.restaurant_id: r.approx_count for r in R.approx_top_restaurants(
        load_tables(spark, sf_dir(folder))).collect()}
    counts = duck("SELECT restaurant_id, COUNT(*) AS c FROM delivery_orders GROUP BY 1", sf_dir(folder))
    total = counts["c"].sum()
    for rid, c in zip(counts["restaurant_id"], counts["c"]):
        if c >= 0.01 * total:
            assert rid in got
        if c < 0.009 * total:
            assert rid not in got
        if rid in got:
            assert abs(got[rid] - c) <= 0.001 * total
