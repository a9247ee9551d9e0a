"""The report queries against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, sf_dir
from kitchenledger.plans import report as R

CASES = [
    (R.daily_orders, R.DAILY_ORDERS_SQL),
    (R.order_totals, R.ORDER_TOTALS_SQL),
    (R.top_restaurants, R.TOP_RESTAURANTS_SQL),
    (R.worst_restaurants, R.WORST_RESTAURANTS_SQL),
    (R.platform_stats, R.PLATFORM_STATS_SQL),
    (R.order_outliers, R.ORDER_OUTLIERS_SQL),
    (R.hourly_pattern, R.HOURLY_PATTERN_SQL),
    (R.problem_restaurants, R.PROBLEM_RESTAURANTS_SQL),
    (R.rating_summary, R.RATING_SUMMARY_SQL),
    (R.restaurant_ratings, R.RESTAURANT_RATINGS_SQL),
    (R.rating_distribution, R.RATING_DISTRIBUTION_SQL),
    (R.platform_ratings, R.PLATFORM_RATINGS_SQL),
    (R.recent_reviews, R.RECENT_REVIEWS_SQL),
    (R.rating_extremes, R.RATING_EXTREMES_SQL),
    (R.restaurant_scorecard, R.RESTAURANT_SCORECARD_SQL),
    (R.platform_daily_revenue, R.PLATFORM_DAILY_REVENUE_SQL),
    (R.status_breakdown, R.STATUS_BREAKDOWN_SQL),
    (R.revenue_by_currency, R.REVENUE_BY_CURRENCY_SQL),
    (R.ratings_by_order_status, R.RATINGS_BY_ORDER_STATUS_SQL),
    (R.delivery_time_stats, R.DELIVERY_TIME_STATS_SQL),
    (R.orphan_ratings, R.ORPHAN_RATINGS_SQL),
    (R.brand_scorecard, R.BRAND_SCORECARD_SQL),
    (R.platform_monthly_trend, R.PLATFORM_MONTHLY_TREND_SQL),
    (R.platform_review_coverage, R.PLATFORM_REVIEW_COVERAGE_SQL),
    (R.failure_streaks, R.FAILURE_STREAKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, query, sql, folder):
    from kitchenledger.sources.tables import load_tables
    t = load_tables(spark, sf_dir(folder))
    actual = query(t).toPandas()
    expected = duck(sql, sf_dir(folder))
    assert_same_rows(actual, expected)


def test_reports_are_not_empty(tables):
    for query, _ in CASES:
        if query is R.orphan_ratings:
            continue
        assert query(tables).limit(1).count() == 1, query.__name__
