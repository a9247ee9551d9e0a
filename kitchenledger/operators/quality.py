"""Checks that shaped records must pass before they reach the canonical tables.

All checks are row-local Column predicates (one pass, no shuffle); the
per-file error report is one aggregation by (file, cause).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.schemas import DURATION_COLUMNS

# Largest absolute value a decimal(10,2) column can hold is below this bound.
MONEY_LIMIT = 10 ** 8
INT_MAX = 2147483647


def money(c: Column) -> Column:
    """A parsed number as a decimal rounded to 2 places, halves away from zero.

    Numbers far beyond any stored range are drawn in to it, so they break the
    range rules instead of the cast.
    """
    near = F.least(F.greatest(c, F.lit(-1e12)), F.lit(1e12))
    return F.round(F.when(c.isNotNull(), near).cast("decimal(38,10)"), 2)


def _rule(name: str, bad: Column) -> Column:
    return F.when(F.coalesce(bad, F.lit(False)), F.lit(name))


def _too_long(c: Column, limit: int) -> Column:
    return F.length(c) > limit


def order_violations(orders: DataFrame) -> Column:
    """array<string> of the rules a shaped order record breaks."""
    value, discount = money(F.col("order_value")), money(F.col("discount_amount"))
    basket = F.col("basket_size")
    rules = [
        _rule("order_value_range", (value < 0) | (F.abs(value) >= MONEY_LIMIT)),
        _rule("discount_range", (discount < 0) | (F.abs(discount) >= MONEY_LIMIT)),
        _rule("basket_size_range", (basket != F.floor(basket)) | (basket <= 0) | (basket > INT_MAX)),
        _rule("duration_range", F.greatest(*[F.col(c) < 0 for c in DURATION_COLUMNS])),
        _rule("currency_length", _too_long(F.col("currency_code"), 3)),
        _rule("order_id_length", _too_long(F.col("platform_order_id"), 100)),
        _rule("name_length", _too_long(F.col("restaurant_name"), 255)),
        _rule("external_id_length", _too_long(F.col("restaurant_external_id"), 100)),
        _rule("accept_status_length", _too_long(F.col("auto_accept_status"), 50)),
    ]
    return F.array_compact(F.array(*rules))


def rating_violations(ratings: DataFrame) -> Column:
    """array<string> of the rules a shaped rating record breaks."""
    value = money(F.col("rating_value"))
    rules = [
        _rule("rating_range", (value < 0) | (value > 5)),
        _rule("order_id_length", _too_long(F.col("platform_order_id"), 100)),
        _rule("name_length", _too_long(F.col("restaurant_name"), 255)),
        _rule("external_id_length", _too_long(F.col("restaurant_external_id"), 100)),
    ]
    return F.array_compact(F.array(*rules))


def check_constraints(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per (source, record, violated rule) of shaped order and rating records."""
    o = orders.select(F.lit("orders").alias("source"), "file_id", "line_no",
                      F.explode(order_violations(orders)).alias("rule"))
    r = ratings.select(F.lit("ratings").alias("source"), "file_id", "line_no",
                       F.explode(rating_violations(ratings)).alias("rule"))
    return o.unionByName(r)


def _well_within_rules() -> Column:
    """True for shaped records whose values are so common that they can break no rule; others may still be sound."""
    basket = F.col("basket_size")
    sound = [*(F.col(c).between(0, MONEY_LIMIT // 10) for c in ("order_value", "discount_amount")), F.col("rating_value").between(0, 5),
             basket.between(1, MONEY_LIMIT) & (basket == F.floor(basket)), *(F.col(c) >= 0 for c in DURATION_COLUMNS),
             *(F.length(c) <= limit for c, limit in (("currency_code", 3), ("platform_order_id", 100), ("restaurant_name", 255),
                                                     ("restaurant_external_id", 100), ("auto_accept_status", 50)))]
    return reduce(Column.__and__, (F.coalesce(s, F.lit(True)) for s in sound))


def broken_rules(recs: DataFrame) -> Column:
    """array<struct<source, rule>> of the rules that each shaped record breaks, as an order or as a rating.

    ``recs`` is the output of ``records``: a kept line of an order layout is an
    order record, and a kept line of a rating layout with a numeric rating and
    a restaurant name is a rating record; a line can be both. Few records need
    the list of rules, which costs far more than a look at common values.
    """
    kept = F.col("skip_reason").isNull()
    is_order = kept & F.col("feeds_orders")
    is_rating = (kept & F.col("feeds_ratings") & F.col("rating_value").isNotNull()
                 & F.col("restaurant_name").isNotNull())
    empty = F.array().cast("array<struct<source: string, rule: string>>")

    def tagged(source: str, rules: Column) -> Column:
        return F.transform(rules, lambda r: F.struct(F.lit(source).alias("source"), r.alias("rule")))

    return F.when(_well_within_rules(), empty).otherwise(F.concat(
        F.when(is_order, tagged("orders", order_violations(recs))).otherwise(empty),
        F.when(is_rating, tagged("ratings", rating_violations(recs))).otherwise(empty)))


def with_broken_rules(recs: DataFrame) -> DataFrame:
    """Shaped records with ``broken_rules`` as column ``broken``, so that a load which stores them checks them once."""
    return recs.withColumn("broken", broken_rules(recs))


def record_violations(recs: DataFrame) -> DataFrame:
    """``check_constraints`` over shaped records in one pass (orders and ratings together)."""
    checked = recs if "broken" in recs.columns else with_broken_rules(recs)
    return (checked.select("file_id", "line_no", F.explode("broken").alias("v"))
            .select(F.col("v.source").alias("source"), "file_id", "line_no", F.col("v.rule").alias("rule")))


def file_error_report(lines_status: DataFrame, violations: DataFrame, files_without_layout: DataFrame) -> DataFrame:
    """Per (file, cause): records skipped, refused by a rule, or carrying a value error.

    ``lines_status`` has file_id, line_no, skip_reason, value_error for every data
    line of files with a layout; ``violations`` is ``check_constraints``;
    ``files_without_layout`` has file_id, n_lines.
    """
    skipped = lines_status.where(F.col("skip_reason").isNotNull()).select(
        "file_id", F.col("skip_reason").alias("cause"), "line_no")
    errors = lines_status.where(F.col("skip_reason").isNull() & F.col("value_error")).select(
        "file_id", F.lit("value_error").alias("cause"), "line_no")
    refused = (violations.select("file_id", F.concat(F.lit("rule:"), F.col("rule")).alias("cause"), "line_no")
               .dropDuplicates(["file_id", "cause", "line_no"]))
    counted = (skipped.unionByName(errors).unionByName(refused)
               .groupBy("file_id", "cause")
               .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").cast("int").alias("first_line_no")))
    no_layout = files_without_layout.select("file_id", F.lit("no_layout").alias("cause"),
                                            F.col("n_lines").cast("bigint").alias("n_lines"),
                                            F.lit(None).cast("int").alias("first_line_no"))
    return counted.unionByName(no_layout)


def late_orders(orders: DataFrame, export_files: DataFrame, days: int = 30) -> DataFrame:
    """Shaped order records dated more than ``days`` days before their file arrived."""
    received = export_files.select("file_id", "received_at")
    joined = orders.where(F.col("order_datetime").isNotNull()).join(received, "file_id")
    late = joined.where(F.col("order_datetime") < F.timestamp_add("DAY", F.lit(-days), F.col("received_at")))
    return late.select("file_id", "line_no", "platform_id", "platform_order_id", "order_datetime", "received_at",
                       F.timestamp_diff("DAY", F.col("order_datetime"), F.col("received_at")).cast("int")
                       .alias("days_late"))


def file_arrival_lag(orders: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per platform, how many days after its newest order a file arrives.

    Orders dated after the arrival are passed over and counted. Orders are
    reduced to one row per file before files are compared.
    """
    known = F.col("order_datetime") <= F.col("received_at")
    per_file = (orders.where(F.col("order_datetime").isNotNull()).select("file_id", "platform_id", "order_datetime")
                .join(export_files.select("file_id", "received_at"), "file_id")
                .groupBy("platform_id", "file_id", "received_at")
                .agg(F.max(F.when(known, F.col("order_datetime"))).alias("newest"), F.count_if(~known).alias("future")))
    lag = F.timestamp_diff("MICROSECOND", F.col("newest"), F.col("received_at")) / F.lit(86_400_000_000)
    return (per_file.withColumn("lag", lag).groupBy("platform_id")
            .agg(F.count("lag").alias("n_files"), F.min("lag").alias("min_days"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").alias("median_days"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY lag)").alias("p95_days"),
                 F.max("lag").alias("max_days"), F.sum("future").alias("future_orders"))
            .where("n_files > 0"))
