"""The order and rating report over the canonical tables.

Every report is a lazy DataFrame over the ``delivery_orders``, ``ratings``,
``restaurants`` and ``platforms`` tables. Fact tables are aggregated before they
meet a dimension (partial aggregation runs map-side, so a restaurant that holds
a third of all orders still arrives at the shuffle as one row per task), and
top-k lists use ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a k-row merge. Ranks are numbered after the limit, so the numbering
window only ever sees k rows.

Each report has a DuckDB SQL statement of the same result beside it
(``*_SQL``), used by the tests as an independent statement of what it computes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.metrics import mean, percent_half_up, round_half_up, share
from kitchenledger.schemas import FAILED_STATUSES, REJECTED_STATUSES
from kitchenledger.sources.tables import Tables

TOTAL = "decimal(20,2)"


def _failed(col: str = "order_status") -> Column:
    return F.col(col).isin(*FAILED_STATUSES)


def _rejected(col: str = "order_status") -> Column:
    return F.col(col).isin(*REJECTED_STATUSES)


def _ranked(df: DataFrame, order: list[Column], n: int | None, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows by ``order`` and number them 1..n.

    The limit runs first (TakeOrderedAndProject), so the unpartitioned numbering
    window sees at most n rows.
    """
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def restaurant_names(t: Tables) -> DataFrame:
    """restaurant_id -> restaurant_name, platform for restaurants whose platform exists.

    ``platforms`` is a fixed handful of rows, so it is broadcast.
    """
    p = t.platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform"))
    return (t.restaurants
            .select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), "platform_id")
            .join(F.broadcast(p), "platform_id")
            .select("restaurant_id", "restaurant_name", "platform"))


def restaurant_order_stats(orders: DataFrame) -> DataFrame:
    """One row per restaurant_id with the order measures every restaurant report needs."""
    return orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value").alias("revenue_sum"),
        mean(F.col("order_value")).alias("value_mean"),
        F.count_if(_failed()).alias("failed_count"),
        F.count_if(_rejected()).alias("rejected_count"),
        F.avg("restaurant_wait_time_minutes").alias("wait_mean"),
        F.avg("prep_time_minutes").alias("prep_mean"),
    )


# --- order reports --------------------------------------------------------------------------

def daily_orders(t: Tables, n_days: int = 10) -> DataFrame:
    """Order count, mean and total value for the ``n_days`` latest order dates."""
    daily = (t.orders.where(F.col("order_datetime").isNotNull())
             .groupBy(F.to_date("order_datetime").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("order_count"),
                  mean(F.col("order_value")).alias("avg_value"),
                  F.sum("order_value").cast(TOTAL).alias("total_value")))
    return daily.orderBy(F.desc("order_date")).limit(n_days)


DAILY_ORDERS_SQL = """
SELECT CAST(order_datetime AS DATE) AS order_date, COUNT(*) AS order_count,
       CAST(SUM(order_value) AS DOUBLE) / NULLIF(COUNT(order_value), 0) AS avg_value,
       CAST(SUM(order_value) AS DECIMAL(20,2)) AS total_value
FROM delivery_orders WHERE order_datetime IS NOT NULL
GROUP BY 1 ORDER BY order_date DESC LIMIT 10
"""


def order_totals(t: Tables) -> DataFrame:
    """Mean, count and sum of all non-null order values (always one row)."""
    return (t.orders.where(F.col("order_value").isNotNull())
            .agg(mean(F.col("order_value")).alias("avg_order_value"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_value").cast(TOTAL).alias("total_revenue")))


ORDER_TOTALS_SQL = """
SELECT CAST(SUM(order_value) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_order_value,
       COUNT(*) AS total_orders, CAST(SUM(order_value) AS DECIMAL(20,2)) AS total_revenue
FROM delivery_orders WHERE order_value IS NOT NULL
"""


def _restaurant_scores(t: Tables) -> DataFrame:
    stats = restaurant_order_stats(t.orders)
    return (stats.join(restaurant_names(t), "restaurant_id")
            .select("restaurant_id", "restaurant_name", "platform", "order_count",
                    F.coalesce(F.col("revenue_sum"), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_revenue"),
                    F.coalesce(F.col("value_mean"), F.lit(0.0)).alias("avg_order_value"),
                    percent_half_up(F.col("failed_count"), F.col("order_count"), 2).alias("failure_rate_percent"),
                    "failed_count", "rejected_count", "wait_mean", "prep_mean"))


def top_restaurants(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` restaurants with the highest revenue (ties: smaller id)."""
    order = [F.desc("total_revenue"), F.asc("restaurant_id")]
    return _ranked(_restaurant_scores(t), order, n).select(
        "rank", "restaurant_id", "restaurant_name", "platform", "order_count",
        "total_revenue", "avg_order_value", "failure_rate_percent")


_RESTAURANT_STATS_CTE = """
WITH s AS (
  SELECT restaurant_id, COUNT(*) AS order_count, SUM(order_value) AS rev,
         CAST(SUM(order_value) AS DOUBLE) / NULLIF(COUNT(order_value), 0) AS mean_value,
         COUNT(*) FILTER (WHERE order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT',
                                                 'CANCELLED_CUSTOMER','CANCELLED_RESTAURANT')) AS failed,
         COUNT(*) FILTER (WHERE order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT')) AS rejected,
         AVG(restaurant_wait_time_minutes) AS wait_mean, AVG(prep_time_minutes) AS prep_mean
  FROM delivery_orders GROUP BY restaurant_id
), d AS (
  SELECT r.id AS restaurant_id, r.name AS restaurant_name, p.name AS platform
  FROM restaurants r JOIN platforms p ON r.platform_id = p.id
), j AS (
  SELECT s.restaurant_id, d.restaurant_name, d.platform, s.order_count,
         CAST(COALESCE(s.rev, 0) AS DECIMAL(20,2)) AS total_revenue,
         COALESCE(s.mean_value, 0.0) AS avg_order_value,
         floor((20000 * CAST(s.failed AS DOUBLE) + s.order_count) / (2 * CAST(s.order_count AS DOUBLE))) / 100
           AS failure_rate_percent,
         s.failed, s.rejected, s.wait_mean, s.prep_mean
  FROM s JOIN d ON s.restaurant_id = d.restaurant_id
)
"""

TOP_RESTAURANTS_SQL = _RESTAURANT_STATS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, restaurant_id) AS INTEGER) AS rank,
       restaurant_id, restaurant_name, platform, order_count, total_revenue, avg_order_value,
       failure_rate_percent
FROM j QUALIFY rank <= 10
"""


def worst_restaurants(t: Tables, min_orders: int = 5, n: int = 5) -> DataFrame:
    """Highest failure rates among restaurants with at least ``min_orders`` orders.

    Sorted by the rounded rate, then revenue ascending, then id.
    """
    order = [F.desc("failure_rate_percent"), F.asc("total_revenue"), F.asc("restaurant_id")]
    eligible = _restaurant_scores(t).where(F.col("order_count") >= min_orders)
    return _ranked(eligible, order, n).select(
        "rank", "restaurant_id", "restaurant_name", "platform", "order_count", "total_revenue",
        "failure_rate_percent")


WORST_RESTAURANTS_SQL = _RESTAURANT_STATS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY failure_rate_percent DESC, total_revenue, restaurant_id) AS INTEGER)
         AS rank, restaurant_id, restaurant_name, platform, order_count, total_revenue, failure_rate_percent
FROM j WHERE order_count >= 5 QUALIFY rank <= 5
"""


def platform_stats(t: Tables) -> DataFrame:
    """Per platform (all of them): restaurants, orders, value and failure rate.

    restaurant_count sums max(1, orders) over the platform's restaurants, the way
    an outer join of restaurants and orders counts rows; distinct_restaurant_count
    is the plain count. Orders reach a platform through their restaurant.
    """
    orders = t.orders
    stats = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("order_value").alias("rev"),
        F.count("order_value").alias("nv"),
        F.count_if(_failed()).alias("failed"))
    per_restaurant = (t.restaurants.select(F.col("id").alias("restaurant_id"), "platform_id")
                      .join(stats, "restaurant_id", "left"))
    per_platform = per_restaurant.groupBy("platform_id").agg(
        F.sum(F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))).alias("restaurant_count"),
        F.count_distinct("restaurant_id").alias("distinct_restaurant_count"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("order_count"),
        F.sum("rev").cast(TOTAL).alias("total_revenue"),
        F.sum("nv").alias("nv"),
        F.sum(F.coalesce(F.col("failed"), F.lit(0))).alias("failed"))
    p = t.platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform"))
    return (p.join(per_platform, "platform_id", "left")
            .select("platform",
                    F.coalesce(F.col("restaurant_count"), F.lit(0)).cast("bigint").alias("restaurant_count"),
                    F.coalesce(F.col("distinct_restaurant_count"), F.lit(0)).cast("bigint")
                    .alias("distinct_restaurant_count"),
                    F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
                    F.try_divide(F.col("total_revenue").cast("double"), F.col("nv")).alias("avg_order_value"),
                    "total_revenue",
                    percent_half_up(F.col("failed"), F.col("order_count"), 2).alias("platform_failure_rate")))


PLATFORM_STATS_SQL = """
WITH s AS (
  SELECT restaurant_id, COUNT(*) AS n, SUM(order_value) AS rev, COUNT(order_value) AS nv,
         COUNT(*) FILTER (WHERE order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT',
                                                 'CANCELLED_CUSTOMER','CANCELLED_RESTAURANT')) AS failed
  FROM delivery_orders GROUP BY restaurant_id
), pp AS (
  SELECT r.platform_id, SUM(GREATEST(COALESCE(s.n, 0), 1)) AS restaurant_count,
         COUNT(DISTINCT r.id) AS distinct_restaurant_count, SUM(COALESCE(s.n, 0)) AS order_count,
         SUM(s.rev) AS rev, SUM(s.nv) AS nv, SUM(COALESCE(s.failed, 0)) AS failed
  FROM restaurants r LEFT JOIN s ON s.restaurant_id = r.id GROUP BY r.platform_id
)
SELECT p.name AS platform, CAST(COALESCE(restaurant_count, 0) AS BIGINT) AS restaurant_count,
       CAST(COALESCE(distinct_restaurant_count, 0) AS BIGINT) AS distinct_restaurant_count,
       CAST(COALESCE(order_count, 0) AS BIGINT) AS order_count,
       CAST(rev AS DOUBLE) / NULLIF(nv, 0) AS avg_order_value,
       CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN order_count > 0
            THEN floor((20000 * CAST(failed AS DOUBLE) + order_count) / (2 * CAST(order_count AS DOUBLE))) / 100 END
         AS platform_failure_rate
FROM platforms p LEFT JOIN pp ON pp.platform_id = p.id
"""


def order_outliers(t: Tables, n: int = 5, sigmas: float = 2.0) -> DataFrame:
    """The ``n`` largest orders strictly above mean + ``sigmas`` sample standard deviations.

    The threshold is a scalar subquery over all non-null values (Spark runs it as
    its own small job and inlines the value), so no join is needed to compare.
    Orders of unknown restaurants count toward the threshold but are not listed.
    """
    stats = t.orders.where(F.col("order_value").isNotNull()).agg(
        (F.avg(F.col("order_value").cast("double"))
         + F.lit(sigmas) * F.stddev_samp(F.col("order_value").cast("double"))).alias("threshold"))
    candidates = (t.orders.where(F.col("order_value").cast("double") > stats.scalar())
                  .select(F.col("id").alias("order_id"), "restaurant_id", "order_value", "order_datetime",
                          "order_status")
                  .join(restaurant_names(t), "restaurant_id"))
    order = [F.desc("order_value"), F.asc("order_id")]
    return _ranked(candidates, order, n).select(
        "rank", "order_id", "restaurant_name", "platform", "order_value", "order_datetime", "order_status")


ORDER_OUTLIERS_SQL = """
WITH th AS (SELECT AVG(CAST(order_value AS DOUBLE)) + 2 * STDDEV_SAMP(CAST(order_value AS DOUBLE)) AS t
            FROM delivery_orders WHERE order_value IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o.order_value DESC, o.id) AS INTEGER) AS rank, o.id AS order_id,
       r.name AS restaurant_name, p.name AS platform, o.order_value, o.order_datetime, o.order_status
FROM delivery_orders o JOIN restaurants r ON o.restaurant_id = r.id JOIN platforms p ON r.platform_id = p.id
WHERE CAST(o.order_value AS DOUBLE) > (SELECT t FROM th)
QUALIFY rank <= 5
"""


def hourly_pattern(t: Tables) -> DataFrame:
    """Order count and mean value per hour of day (hours without orders absent)."""
    return (t.orders.where(F.col("order_datetime").isNotNull())
            .groupBy(F.hour("order_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("order_count"), mean(F.col("order_value")).alias("avg_value"))
            .orderBy("hour"))


HOURLY_PATTERN_SQL = """
SELECT CAST(hour(order_datetime) AS INTEGER) AS hour, COUNT(*) AS order_count,
       CAST(SUM(order_value) AS DOUBLE) / NULLIF(COUNT(order_value), 0) AS avg_value
FROM delivery_orders WHERE order_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def problem_restaurants(t: Tables, min_orders: int = 3, min_ratio: float = 0.2, n: int = 3,
                        wait_limit: float = 15, prep_limit: float = 20) -> DataFrame:
    """Restaurants with the highest rejection ratio (cancellations excluded), with flags.

    Keeps restaurants with at least ``min_orders`` orders and a ratio above
    ``min_ratio``; sorts by the unrounded ratio, ties by smaller id.
    """
    scores = (_restaurant_scores(t)
              .where((F.col("order_count") >= min_orders)
                     & (F.col("rejected_count").cast("double") > F.col("order_count") * F.lit(min_ratio)))
              .withColumn("ratio", F.col("rejected_count") / F.col("order_count")))
    order = [F.desc("ratio"), F.asc("restaurant_id")]
    return _ranked(scores, order, n).select(
        "rank", "restaurant_id", "restaurant_name", "platform",
        F.col("order_count").alias("total_orders"), F.col("rejected_count").alias("failed_orders"),
        F.col("wait_mean").alias("avg_wait_time"), F.col("prep_mean").alias("avg_prep_time"),
        percent_half_up(F.col("rejected_count"), F.col("order_count"), 1).alias("failure_rate"),
        F.coalesce(F.col("wait_mean") > wait_limit, F.lit(False)).alias("high_wait"),
        F.coalesce(F.col("prep_mean") > prep_limit, F.lit(False)).alias("long_prep"))


PROBLEM_RESTAURANTS_SQL = _RESTAURANT_STATS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CAST(rejected AS DOUBLE) / order_count DESC, restaurant_id) AS INTEGER)
         AS rank, restaurant_id, restaurant_name, platform, order_count AS total_orders,
       rejected AS failed_orders, wait_mean AS avg_wait_time, prep_mean AS avg_prep_time,
       floor((2000 * CAST(rejected AS DOUBLE) + order_count) / (2 * CAST(order_count AS DOUBLE))) / 10
         AS failure_rate,
       COALESCE(wait_mean > 15, false) AS high_wait, COALESCE(prep_mean > 20, false) AS long_prep
FROM j WHERE order_count >= 3 AND CAST(rejected AS DOUBLE) > order_count * 0.2
QUALIFY rank <= 3
"""


# --- rating reports -------------------------------------------------------------------------

def rating_summary(t: Tables, high: float = 4.0, low: float = 2.0) -> DataFrame:
    """Count, mean, min, max and high/low shares over all ratings (one row)."""
    r = t.ratings.where(F.col("rating_value").isNotNull())
    agg = r.agg(F.count(F.lit(1)).alias("total_ratings"),
                mean(F.col("rating_value")).alias("avg_rating"),
                F.min("rating_value").alias("min_rating"), F.max("rating_value").alias("max_rating"),
                F.count_if(F.col("rating_value") >= high).alias("high_ratings"),
                F.count_if(F.col("rating_value") <= low).alias("low_ratings"))
    return agg.select("*",
                      percent_half_up(F.col("high_ratings"), F.col("total_ratings"), 1).alias("high_pct"),
                      percent_half_up(F.col("low_ratings"), F.col("total_ratings"), 1).alias("low_pct"))


RATING_SUMMARY_SQL = """
SELECT COUNT(*) AS total_ratings, CAST(SUM(rating_value) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_rating,
       MIN(rating_value) AS min_rating, MAX(rating_value) AS max_rating,
       COUNT(*) FILTER (WHERE rating_value >= 4.0) AS high_ratings,
       COUNT(*) FILTER (WHERE rating_value <= 2.0) AS low_ratings,
       CASE WHEN COUNT(*) > 0 THEN floor((2000 * CAST(COUNT(*) FILTER (WHERE rating_value >= 4.0) AS DOUBLE)
            + COUNT(*)) / (2 * CAST(COUNT(*) AS DOUBLE))) / 10 END AS high_pct,
       CASE WHEN COUNT(*) > 0 THEN floor((2000 * CAST(COUNT(*) FILTER (WHERE rating_value <= 2.0) AS DOUBLE)
            + COUNT(*)) / (2 * CAST(COUNT(*) AS DOUBLE))) / 10 END AS low_pct
FROM ratings WHERE rating_value IS NOT NULL
"""


def restaurant_rating_stats(ratings: DataFrame) -> DataFrame:
    """review_count and mean rating per restaurant_id."""
    return (ratings.where(F.col("rating_value").isNotNull()).groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("review_count"), mean(F.col("rating_value")).alias("avg_rating")))


def restaurant_ratings(t: Tables, min_reviews: int = 3, n: int | None = 20) -> DataFrame:
    """Best-rated restaurants with at least ``min_reviews`` reviews (top ``n``)."""
    scored = (restaurant_rating_stats(t.ratings).where(F.col("review_count") >= min_reviews)
              .join(restaurant_names(t), "restaurant_id"))
    order = [F.desc("avg_rating"), F.desc("review_count"), F.asc("restaurant_id")]
    return _ranked(scored, order, n).select(
        "rank", "restaurant_id", "restaurant_name", "platform", "review_count", "avg_rating")


RESTAURANT_RATINGS_SQL = """
WITH s AS (SELECT restaurant_id, COUNT(*) AS review_count,
                  CAST(SUM(rating_value) AS DOUBLE) / COUNT(*) AS avg_rating
           FROM ratings WHERE rating_value IS NOT NULL GROUP BY restaurant_id HAVING COUNT(*) >= 3)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, review_count DESC, s.restaurant_id) AS INTEGER) AS rank,
       s.restaurant_id, r.name AS restaurant_name, p.name AS platform, review_count, avg_rating
FROM s JOIN restaurants r ON r.id = s.restaurant_id JOIN platforms p ON p.id = r.platform_id
QUALIFY rank <= 20
"""

# Half-star bands of the rating distribution, best first: (label, inclusive lower bound).
RATING_BANDS = (("4.5-5.0", 4.5), ("4.0-4.4", 4.0), ("3.5-3.9", 3.5), ("3.0-3.4", 3.0),
                ("2.5-2.9", 2.5), ("2.0-2.4", 2.0))
BOTTOM_BAND = "Below 2.0"


def rating_distribution(t: Tables) -> DataFrame:
    """Ratings per half-star band with each band's share of all ratings.

    At most seven rows leave the aggregate, so the share and order windows run
    over seven rows.
    """
    band = F.lit(BOTTOM_BAND)
    pos = F.lit(len(RATING_BANDS) + 1)
    for i, (label, bound) in reversed(list(enumerate(RATING_BANDS, start=1))):
        band = F.when(F.col("rating_value") >= F.lit(bound), F.lit(label)).otherwise(band)
        pos = F.when(F.col("rating_value") >= F.lit(bound), F.lit(i)).otherwise(pos)
    counts = (t.ratings.where(F.col("rating_value").isNotNull())
              .groupBy(band.alias("rating_range"), pos.alias("band_pos"))
              .agg(F.count(F.lit(1)).alias("count")))
    everything = Window.partitionBy()
    return (counts
            .withColumn("percentage", percent_half_up(F.col("count"), F.sum("count").over(everything), 1))
            .withColumn("order", F.row_number().over(Window.orderBy("band_pos")).cast("int"))
            .select("rating_range", "count", "percentage", "order"))


RATING_DISTRIBUTION_SQL = """
WITH b AS (
  SELECT CASE WHEN rating_value >= 4.5 THEN '4.5-5.0' WHEN rating_value >= 4.0 THEN '4.0-4.4'
              WHEN rating_value >= 3.5 THEN '3.5-3.9' WHEN rating_value >= 3.0 THEN '3.0-3.4'
              WHEN rating_value >= 2.5 THEN '2.5-2.9' WHEN rating_value >= 2.0 THEN '2.0-2.4'
              ELSE 'Below 2.0' END AS rating_range,
         CASE WHEN rating_value >= 4.5 THEN 1 WHEN rating_value >= 4.0 THEN 2 WHEN rating_value >= 3.5 THEN 3
              WHEN rating_value >= 3.0 THEN 4 WHEN rating_value >= 2.5 THEN 5 WHEN rating_value >= 2.0 THEN 6
              ELSE 7 END AS pos
  FROM ratings WHERE rating_value IS NOT NULL
), c AS (SELECT rating_range, pos, COUNT(*) AS count FROM b GROUP BY ALL)
SELECT rating_range, count,
       floor((2000 * CAST(count AS DOUBLE) + SUM(count) OVER ()) / (2 * CAST(SUM(count) OVER () AS DOUBLE))) / 10
         AS percentage,
       CAST(ROW_NUMBER() OVER (ORDER BY pos) AS INTEGER) AS "order"
FROM c
"""


def platform_ratings(t: Tables) -> DataFrame:
    """Review count and mean rating per platform, through each rating's restaurant."""
    per_restaurant = (t.ratings.where(F.col("rating_value").isNotNull()).groupBy("restaurant_id")
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("rating_value").alias("s")))
    p = t.platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform"))
    return (per_restaurant
            .join(t.restaurants.select(F.col("id").alias("restaurant_id"), "platform_id"), "restaurant_id")
            .join(F.broadcast(p), "platform_id")
            .groupBy("platform_id", "platform")
            .agg(F.sum("n").alias("review_count"), F.sum("s").alias("s"))
            .select("platform", "review_count",
                    F.try_divide(F.col("s").cast("double"), F.col("review_count")).alias("avg_rating"))
            .orderBy(F.desc("avg_rating")))


PLATFORM_RATINGS_SQL = """
SELECT p.name AS platform, COUNT(*) AS review_count,
       CAST(SUM(rt.rating_value) AS DOUBLE) / COUNT(*) AS avg_rating
FROM ratings rt JOIN restaurants r ON r.id = rt.restaurant_id JOIN platforms p ON p.id = r.platform_id
WHERE rt.rating_value IS NOT NULL GROUP BY p.id, p.name
"""


def shorten(text: Column, limit: int = 80) -> Column:
    """Cut text longer than ``limit`` code points to its first ``limit`` plus '...'."""
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit("..."))).otherwise(text)


def recent_reviews(t: Tables, n: int = 5, comment_limit: int = 80) -> DataFrame:
    """The ``n`` latest dated reviews of known restaurants, comments shortened."""
    dated = (t.ratings.where(F.col("rating_date").isNotNull())
             .select(F.col("id").alias("rating_id"), "restaurant_id", "rating_value", "comment", "rating_date")
             .join(restaurant_names(t), "restaurant_id"))
    order = [F.desc("rating_date"), F.desc("rating_id")]
    return _ranked(dated, order, n).select(
        "rank", "rating_id", "restaurant_name", "platform", "rating_value",
        shorten(F.col("comment"), comment_limit).alias("comment"), "rating_date")


RECENT_REVIEWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rt.rating_date DESC, rt.id DESC) AS INTEGER) AS rank,
       rt.id AS rating_id, r.name AS restaurant_name, p.name AS platform, rt.rating_value,
       CASE WHEN length(rt.comment) > 80 THEN substring(rt.comment, 1, 80) || '...' ELSE rt.comment END AS comment,
       rt.rating_date
FROM ratings rt JOIN restaurants r ON r.id = rt.restaurant_id JOIN platforms p ON p.id = r.platform_id
WHERE rt.rating_date IS NOT NULL
QUALIFY rank <= 5
"""


def rating_extremes(t: Tables, pool: int | None = 20, k: int = 3) -> DataFrame:
    """First ``k`` and last ``k`` (reversed) rows of the best-rated list of size ``pool``.

    With ``pool=None`` the list covers every eligible restaurant, so 'bottom' is
    the true bottom. The pool is at most ``pool`` rows when set.
    """
    listing = restaurant_ratings(t, n=pool)
    top = listing.where(F.col("rank") <= k).withColumn("side", F.lit("top"))
    if pool is None:
        reverse = [F.asc("avg_rating"), F.asc("review_count"), F.desc("restaurant_id")]
        bottom = _ranked(listing.drop("rank"), reverse, k)
    else:
        bottom = (listing.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rank"))).cast("int"))
                  .where(F.col("rank") <= k))
    return top.unionByName(bottom.withColumn("side", F.lit("bottom"))).select(
        "side", "rank", "restaurant_id", "restaurant_name", "platform", "review_count", "avg_rating",
        round_half_up(F.col("avg_rating")).cast("int").alias("stars"))


RATING_EXTREMES_SQL = """
WITH l AS (""" + RESTAURANT_RATINGS_SQL + """), n AS (SELECT COUNT(*) AS c FROM l)
SELECT 'top' AS side, rank, restaurant_id, restaurant_name, platform, review_count, avg_rating,
       CAST(floor(avg_rating + 0.5) AS INTEGER) AS stars
FROM l WHERE rank <= 3
UNION ALL
SELECT 'bottom', CAST((SELECT c FROM n) - rank + 1 AS INTEGER), restaurant_id, restaurant_name, platform,
       review_count, avg_rating, CAST(floor(avg_rating + 0.5) AS INTEGER)
FROM l WHERE rank > (SELECT c FROM n) - 3
"""


# --- wider scorecards -----------------------------------------------------------------------

def restaurant_scorecard(t: Tables) -> DataFrame:
    """One row per restaurant: orders, revenue, failure rate, reviews and mean rating."""
    orders = restaurant_order_stats(t.orders).select(
        "restaurant_id", "order_count", "revenue_sum", "failed_count")
    ratings = restaurant_rating_stats(t.ratings)
    p = t.platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform"))
    return (t.restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
                                 "platform_id")
            .join(F.broadcast(p), "platform_id", "left")
            .join(orders, "restaurant_id", "left")
            .join(ratings, "restaurant_id", "left")
            .select("restaurant_id", "restaurant_name", "platform",
                    F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
                    F.col("revenue_sum").cast(TOTAL).alias("total_revenue"),
                    percent_half_up(F.col("failed_count"), F.col("order_count"), 2).alias("failure_rate_percent"),
                    F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
                    "avg_rating"))


RESTAURANT_SCORECARD_SQL = """
WITH o AS (SELECT restaurant_id, COUNT(*) AS n, SUM(order_value) AS rev,
                  COUNT(*) FILTER (WHERE order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT',
                                                          'CANCELLED_CUSTOMER','CANCELLED_RESTAURANT')) AS failed
           FROM delivery_orders GROUP BY restaurant_id),
     rt AS (SELECT restaurant_id, COUNT(*) AS rc, CAST(SUM(rating_value) AS DOUBLE) / COUNT(*) AS avg_rating
            FROM ratings WHERE rating_value IS NOT NULL GROUP BY restaurant_id)
SELECT r.id AS restaurant_id, r.name AS restaurant_name, p.name AS platform,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS order_count, CAST(o.rev AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN o.n > 0 THEN floor((20000 * CAST(o.failed AS DOUBLE) + o.n) / (2 * CAST(o.n AS DOUBLE))) / 100 END
         AS failure_rate_percent,
       CAST(COALESCE(rt.rc, 0) AS BIGINT) AS review_count, rt.avg_rating
FROM restaurants r LEFT JOIN platforms p ON p.id = r.platform_id
LEFT JOIN o ON o.restaurant_id = r.id LEFT JOIN rt ON rt.restaurant_id = r.id
"""


def platform_daily_revenue(t: Tables) -> DataFrame:
    """Orders, revenue and failures per (restaurant's platform, order date).

    Orders are first reduced to one row per (restaurant, date), so the join with
    the restaurant dimension sees restaurants x days rows, not every order.
    """
    per_restaurant_day = (t.orders.where(F.col("order_datetime").isNotNull())
                          .groupBy("restaurant_id", F.to_date("order_datetime").alias("order_date"))
                          .agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("rev"),
                               F.count_if(_failed()).alias("failed")))
    return (per_restaurant_day
            .join(t.restaurants.select(F.col("id").alias("restaurant_id"), "platform_id"), "restaurant_id")
            .groupBy("platform_id", "order_date")
            .agg(F.sum("n").alias("order_count"), F.sum("rev").cast(TOTAL).alias("total_revenue"),
                 F.sum("failed").alias("failed_orders")))


PLATFORM_DAILY_REVENUE_SQL = """
SELECT r.platform_id, CAST(o.order_datetime AS DATE) AS order_date, COUNT(*) AS order_count,
       CAST(SUM(o.order_value) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(*) FILTER (WHERE o.order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT',
                                                 'CANCELLED_CUSTOMER','CANCELLED_RESTAURANT')) AS failed_orders
FROM delivery_orders o JOIN restaurants r ON r.id = o.restaurant_id
WHERE o.order_datetime IS NOT NULL GROUP BY 1, 2
"""


def status_breakdown(t: Tables) -> DataFrame:
    """Order count per (platform_id, order_status) and its share of the platform's orders.

    The share window is partitioned by platform and runs over the aggregate
    (at most seven statuses per platform).
    """
    counts = t.orders.groupBy("platform_id", "order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.withColumn("share", share(F.col("order_count"),
                                            F.sum("order_count").over(Window.partitionBy("platform_id"))))


STATUS_BREAKDOWN_SQL = """
SELECT platform_id, order_status, COUNT(*) AS order_count,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY platform_id) AS share
FROM delivery_orders GROUP BY 1, 2
"""


def revenue_by_currency(t: Tables) -> DataFrame:
    """Orders and revenue per currency code (null is its own group, case kept)."""
    return t.orders.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("order_count"), F.count("order_value").alias("valued_orders"),
        F.sum("order_value").cast(TOTAL).alias("total_revenue"), mean(F.col("order_value")).alias("avg_order_value"))


REVENUE_BY_CURRENCY_SQL = """
SELECT currency_code, COUNT(*) AS order_count, COUNT(order_value) AS valued_orders,
       CAST(SUM(order_value) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(order_value) AS DOUBLE) / NULLIF(COUNT(order_value), 0) AS avg_order_value
FROM delivery_orders GROUP BY 1
"""


def ratings_by_order_status(t: Tables, low: float = 2.0) -> DataFrame:
    """Mean rating and low-rating share of rated orders, by the order's final status."""
    orders = t.orders.select("platform_id", "platform_order_id", "order_status")
    rated = (t.ratings.where(F.col("platform_order_id").isNotNull())
             .select("platform_id", "platform_order_id", "rating_value")
             .join(orders, ["platform_id", "platform_order_id"]))
    return rated.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_ratings"), mean(F.col("rating_value")).alias("avg_rating"),
        share(F.count_if(F.col("rating_value") <= low), F.count(F.lit(1))).alias("low_share"))


RATINGS_BY_ORDER_STATUS_SQL = """
SELECT o.order_status, COUNT(*) AS n_ratings, CAST(SUM(rt.rating_value) AS DOUBLE) / COUNT(*) AS avg_rating,
       CAST(COUNT(*) FILTER (WHERE rt.rating_value <= 2.0) AS DOUBLE) / COUNT(*) AS low_share
FROM ratings rt JOIN delivery_orders o
  ON o.platform_id = rt.platform_id AND o.platform_order_id = rt.platform_order_id
GROUP BY 1
"""


def delivery_time_stats(t: Tables) -> DataFrame:
    """Mean delivery, courier wait, restaurant wait and prep times per platform and delivery type."""
    return t.orders.groupBy("platform_id", "delivery_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("total_delivery_time_minutes").alias("avg_delivery"),
        F.avg("courier_wait_time_minutes").alias("avg_courier_wait"),
        F.avg("restaurant_wait_time_minutes").alias("avg_restaurant_wait"),
        F.avg("prep_time_minutes").alias("avg_prep"),
        F.max("total_delivery_time_minutes").alias("max_delivery"))


DELIVERY_TIME_STATS_SQL = """
SELECT platform_id, delivery_type, COUNT(*) AS order_count,
       AVG(total_delivery_time_minutes) AS avg_delivery, AVG(courier_wait_time_minutes) AS avg_courier_wait,
       AVG(restaurant_wait_time_minutes) AS avg_restaurant_wait, AVG(prep_time_minutes) AS avg_prep,
       MAX(total_delivery_time_minutes) AS max_delivery
FROM delivery_orders GROUP BY 1, 2
"""


def orphan_ratings(t: Tables) -> DataFrame:
    """Ratings that cannot be tied to a known order of the same platform and restaurant.

    One left join on the order key gives, per rating, every order with that key
    (normally one); a second aggregation by rating id decides the reason, so a
    key repeated in the orders table cannot duplicate a rating.
    """
    orders = t.orders.select("platform_id", "platform_order_id", F.col("restaurant_id").alias("order_restaurant"))
    ratings = t.ratings.select("id", "restaurant_id", "platform_id", "platform_order_id")
    keyed = ratings.where(F.col("platform_order_id").isNotNull())
    matched = (keyed.join(orders, ["platform_id", "platform_order_id"], "left")
               .groupBy("id", "restaurant_id", "platform_id", "platform_order_id")
               .agg(F.max(F.col("order_restaurant").isNotNull()).alias("has_order"),
                    F.max(F.col("order_restaurant") == F.col("restaurant_id")).alias("same_restaurant")))
    reasoned = matched.select(
        "id", "restaurant_id", "platform_id", "platform_order_id",
        F.when(~F.col("has_order"), F.lit("unknown_order"))
         .when(~F.coalesce(F.col("same_restaurant"), F.lit(False)), F.lit("other_restaurant")).alias("reason"))
    no_key = (ratings.where(F.col("platform_order_id").isNull())
              .withColumn("reason", F.lit("no_order_id")))
    return reasoned.where(F.col("reason").isNotNull()).unionByName(no_key)


ORPHAN_RATINGS_SQL = """
SELECT rt.id, rt.restaurant_id, rt.platform_id, rt.platform_order_id,
       CASE WHEN rt.platform_order_id IS NULL THEN 'no_order_id'
            WHEN NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.platform_id = rt.platform_id
                             AND o.platform_order_id = rt.platform_order_id) THEN 'unknown_order'
            ELSE 'other_restaurant' END AS reason
FROM ratings rt
WHERE rt.platform_order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.platform_id = rt.platform_id
                  AND o.platform_order_id = rt.platform_order_id AND o.restaurant_id = rt.restaurant_id)
"""


# --- approximate reports (mergeable sketches) ----------------------------------------------

def approx_order_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 order value per platform (Greenwald-Khanna summaries).

    ``accuracy`` bounds the rank error at n / accuracy; summaries merge across
    partitions, so a hot platform never gathers its values in one task.
    """
    v = F.col("order_value").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (t.orders.where(F.col("order_value").isNotNull()).groupBy("platform_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("platform_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_daily_distinct_restaurants(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct restaurants with orders per day (HLL sketches).

    Small days stay in the sketch's exact list mode; large ones have a relative
    standard error of about 1.04 / sqrt(2^lg_config_k) (0.8% at the default).
    """
    return (t.orders.where(F.col("order_datetime").isNotNull())
            .groupBy(F.to_date("order_datetime").alias("order_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("restaurant_id", lg_config_k)).alias("restaurants")))


def approx_top_restaurants(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Restaurants taking at least ``min_share`` of all orders, with their order counts.

    Counting per restaurant is a partially aggregated group-by (a hot restaurant
    becomes one row per task before the shuffle), so the counts are exact, which
    meets any error bound; the total is a scalar subquery.
    """
    total = t.orders.agg(F.count(F.lit(1)).alias("n"))
    counts = t.orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total.scalar())


def report(t: Tables) -> dict[str, DataFrame]:
    """Every order and rating report over one snapshot of the tables (lazy DataFrames)."""
    return {
        "daily_orders": daily_orders(t), "order_totals": order_totals(t),
        "top_restaurants": top_restaurants(t), "worst_restaurants": worst_restaurants(t),
        "platform_stats": platform_stats(t), "order_outliers": order_outliers(t),
        "hourly_pattern": hourly_pattern(t), "problem_restaurants": problem_restaurants(t),
        "rating_summary": rating_summary(t), "restaurant_ratings": restaurant_ratings(t),
        "rating_distribution": rating_distribution(t), "platform_ratings": platform_ratings(t),
        "recent_reviews": recent_reviews(t), "rating_extremes": rating_extremes(t),
    }


def analyse_report(t: Tables) -> DataFrame:
    """The whole report as one DataFrame: section, row number within it, and the row as JSON.

    All sections read the same table handles, so they describe one snapshot;
    each section is small (bounded by its limit or by platforms, hours, bands).
    """
    parts = []
    for section, df in report(t).items():
        rows = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
                         F.monotonically_increasing_id().alias("_pos"))
        parts.append(rows.select(F.lit(section).alias("section"),
                                 F.row_number().over(Window.orderBy("_pos")).cast("int").alias("row_no"), "row"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def brand_scorecard(t: Tables) -> DataFrame:
    """One row per restaurant name across platforms: the same brand listed on several platforms.

    Orders and ratings are reduced per restaurant first, so the join with the
    dimension and the regrouping by name see one row per restaurant.
    """
    orders = restaurant_order_stats(t.orders).select("restaurant_id", "order_count", "revenue_sum", "failed_count")
    ratings = (t.ratings.where(F.col("rating_value").isNotNull()).groupBy("restaurant_id")
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating_value").alias("rating_sum")))
    per_restaurant = (t.restaurants.select(F.col("id").alias("restaurant_id"), "name", "platform_id")
                      .join(orders, "restaurant_id", "left").join(ratings, "restaurant_id", "left"))
    per_brand = per_restaurant.groupBy(F.col("name").alias("brand")).agg(
        F.count_distinct("platform_id").alias("n_platforms"),
        F.count_distinct("restaurant_id").alias("n_restaurants"),
        F.sum(F.coalesce(F.col("order_count"), F.lit(0))).alias("order_count"),
        F.sum("revenue_sum").cast(TOTAL).alias("total_revenue"),
        F.sum(F.coalesce(F.col("failed_count"), F.lit(0))).alias("failed"),
        F.sum(F.coalesce(F.col("n_ratings"), F.lit(0))).alias("review_count"),
        F.sum("rating_sum").alias("rating_sum"))
    return per_brand.select(
        "brand", "n_platforms", "n_restaurants", F.col("order_count").cast("bigint").alias("order_count"),
        "total_revenue", percent_half_up(F.col("failed"), F.col("order_count"), 2).alias("failure_rate_percent"),
        F.col("review_count").cast("bigint").alias("review_count"),
        F.try_divide(F.col("rating_sum").cast("double"), F.col("review_count")).alias("avg_rating"))


BRAND_SCORECARD_SQL = """
WITH o AS (SELECT restaurant_id, COUNT(*) AS n, SUM(order_value) AS rev,
                  COUNT(*) FILTER (WHERE order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT',
                                                          'CANCELLED_CUSTOMER','CANCELLED_RESTAURANT')) AS failed
           FROM delivery_orders GROUP BY restaurant_id),
     rt AS (SELECT restaurant_id, COUNT(*) AS rc, SUM(rating_value) AS rs
            FROM ratings WHERE rating_value IS NOT NULL GROUP BY restaurant_id),
     b AS (SELECT r.name AS brand, COUNT(DISTINCT r.platform_id) AS n_platforms, COUNT(DISTINCT r.id) AS n_restaurants,
                  SUM(COALESCE(o.n, 0)) AS order_count, SUM(o.rev) AS rev, SUM(COALESCE(o.failed, 0)) AS failed,
                  SUM(COALESCE(rt.rc, 0)) AS review_count, SUM(rt.rs) AS rs
           FROM restaurants r LEFT JOIN o ON o.restaurant_id = r.id LEFT JOIN rt ON rt.restaurant_id = r.id
           GROUP BY r.name)
SELECT brand, n_platforms, n_restaurants, CAST(order_count AS BIGINT) AS order_count,
       CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN order_count > 0 THEN floor((20000 * CAST(failed AS DOUBLE) + order_count)
            / (2 * CAST(order_count AS DOUBLE))) / 100 END AS failure_rate_percent,
       CAST(review_count AS BIGINT) AS review_count, CAST(rs AS DOUBLE) / NULLIF(review_count, 0) AS avg_rating
FROM b
"""


def platform_monthly_trend(t: Tables) -> DataFrame:
    """Orders, revenue and failures per (restaurant's platform, calendar month), with the month-on-month change.

    Orders are reduced per (restaurant, month) before the dimension join; the
    change window is partitioned by platform and sees one row per month.
    """
    month = F.date_trunc("month", F.col("order_datetime")).cast("date")
    per_restaurant = (t.orders.where(F.col("order_datetime").isNotNull())
                      .groupBy("restaurant_id", month.alias("month"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("rev"),
                           F.count_if(_failed()).alias("failed")))
    monthly = (per_restaurant
               .join(t.restaurants.select(F.col("id").alias("restaurant_id"), "platform_id"), "restaurant_id")
               .groupBy("platform_id", "month")
               .agg(F.sum("n").alias("order_count"), F.sum("rev").cast(TOTAL).alias("total_revenue"),
                    F.sum("failed").alias("failed_orders")))
    previous = F.lag("total_revenue").over(Window.partitionBy("platform_id").orderBy("month"))
    return monthly.withColumn("revenue_change", (F.col("total_revenue") - previous).cast(TOTAL))


PLATFORM_MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT r.platform_id, CAST(date_trunc('month', o.order_datetime) AS DATE) AS month, COUNT(*) AS order_count,
         CAST(SUM(o.order_value) AS DECIMAL(20,2)) AS total_revenue,
         COUNT(*) FILTER (WHERE o.order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT',
                                                   'CANCELLED_CUSTOMER','CANCELLED_RESTAURANT')) AS failed_orders
  FROM delivery_orders o JOIN restaurants r ON r.id = o.restaurant_id
  WHERE o.order_datetime IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(total_revenue - LAG(total_revenue) OVER (PARTITION BY platform_id ORDER BY month)
          AS DECIMAL(20,2)) AS revenue_change
FROM m
"""


def platform_review_coverage(t: Tables) -> DataFrame:
    """Per platform and month, the share of completed orders that received a rating.

    Ratings are reduced to distinct order keys first, so an order counts once
    however many ratings it has.
    """
    key = ["platform_id", "platform_order_id"]
    rated = t.ratings.select(*key).where(F.col("platform_order_id").isNotNull()).distinct().withColumn("rated", F.lit(1))
    completed = (t.orders.where((F.col("order_status") == "COMPLETED") & F.col("order_datetime").isNotNull())
                 .select(*key, F.date_trunc("month", "order_datetime").cast("date").alias("month")))
    return (completed.join(rated, key, "left").groupBy("platform_id", "month")
            .agg(F.count(F.lit(1)).alias("completed_orders"), F.count("rated").alias("rated_orders"))
            .withColumn("coverage", F.col("rated_orders") / F.col("completed_orders")))


PLATFORM_REVIEW_COVERAGE_SQL = """
SELECT platform_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month, COUNT(*) AS completed_orders,
       COUNT(*) FILTER (WHERE rated) AS rated_orders,
       CAST(COUNT(*) FILTER (WHERE rated) AS DOUBLE) / COUNT(*) AS coverage
FROM (SELECT o.*, EXISTS (SELECT 1 FROM ratings r WHERE r.platform_id = o.platform_id
                          AND r.platform_order_id = o.platform_order_id) AS rated FROM delivery_orders o)
WHERE order_status = 'COMPLETED' AND order_datetime IS NOT NULL GROUP BY 1, 2
"""


def failure_streaks(t: Tables, n: int = 3) -> DataFrame:
    """Runs of at least ``n`` failed orders of a restaurant with no other order between them.

    Failed orders of one run have the same number of other orders before them.
    That number is counted within each day and added to the count of the days
    before, so no task sorts all orders of a busy restaurant. Orders without a
    time or a restaurant are left out.
    """
    orders = (t.orders.where(F.col("order_datetime").isNotNull() & F.col("restaurant_id").isNotNull())
              .select("restaurant_id", "id", "order_datetime", "order_value", F.to_date("order_datetime").alias("day"),
                      F.coalesce(_failed(), F.lit(False)).alias("failed")))
    others = F.when(F.col("failed"), 0).otherwise(1)
    so_far = Window.partitionBy("restaurant_id", "day").orderBy("order_datetime", "id")
    earlier = Window.partitionBy("restaurant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (orders.groupBy("restaurant_id", "day").agg(F.sum(others).alias("others"))
            .select("restaurant_id", "day", F.coalesce(F.sum("others").over(earlier), F.lit(0)).alias("before")))
    return (orders.withColumn("others", F.sum(others).over(so_far)).where("failed").join(days, ["restaurant_id", "day"])
            .groupBy("restaurant_id", (F.col("before") + F.col("others")).alias("run"))
            .agg(F.min_by("id", F.struct("order_datetime", "id")).alias("first_order_id"),
                 F.min("order_datetime").alias("started_at"), F.max("order_datetime").alias("ended_at"),
                 F.count(F.lit(1)).alias("n_orders"), F.sum("order_value").cast(TOTAL).alias("lost_value"))
            .where(F.col("n_orders") >= n).drop("run"))


FAILURE_STREAKS_SQL = """
WITH o AS (
  SELECT *, COALESCE(order_status IN ('REJECTED','REJECTED_CUSTOMER','REJECTED_RESTAURANT','CANCELLED_CUSTOMER',
                                      'CANCELLED_RESTAURANT'), FALSE) AS failed
  FROM delivery_orders WHERE order_datetime IS NOT NULL AND restaurant_id IS NOT NULL),
     n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY restaurant_id ORDER BY order_datetime, id)
            - ROW_NUMBER() OVER (PARTITION BY restaurant_id, failed ORDER BY order_datetime, id) AS run
  FROM o)
SELECT restaurant_id, arg_min(id, (order_datetime, id)) AS first_order_id, MIN(order_datetime) AS started_at,
       MAX(order_datetime) AS ended_at, COUNT(*) AS n_orders, CAST(SUM(order_value) AS DECIMAL(20,2)) AS lost_value
FROM n WHERE failed GROUP BY restaurant_id, run HAVING COUNT(*) >= 3
"""
