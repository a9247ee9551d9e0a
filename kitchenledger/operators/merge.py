"""Keyed merges of a batch into the canonical fact tables.

Stored orders that the batch does not touch pass through; they are told apart by
a join with the batch's keys, which needs no shuffle of the stored table while
these are few. Stored ratings can share a key, so all of them are grouped again.
The rows are united with the batch and grouped by key, with
``max_by``/``min_by`` over a whole struct so a winning row's nulls win with it.
Existing rows sort first, batch rows in (file_id, line_no) order. The
aggregates are partial, so a key repeated throughout the batch collapses
map-side before the shuffle. Merged rows are stored once, since numbering the
new ones reads them several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.ids import assign_ids
from kitchenledger.operators.quality import money
from kitchenledger.schemas import ORDER_VALUE_COLUMNS
from kitchenledger.session import materialize

ORDER_KEY = ["platform_id", "platform_order_id"]
RATING_KEY = ["platform_id", "platform_order_id", "rating_type"]
ORDER_MERGED = ("restaurant_id",) + ORDER_VALUE_COLUMNS


def _seq(existing: bool) -> Column:
    if existing:
        return F.struct(F.lit(0).alias("src"), F.lit(0).cast("bigint").alias("f"), F.lit(0).cast("bigint").alias("l"))
    return F.struct(F.lit(1).alias("src"), F.col("file_id").cast("bigint").alias("f"),
                    F.col("line_no").cast("bigint").alias("l"))


def incoming_orders(order_records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Shaped order records as canonical rows: money rounded to 2 places, basket as integer."""
    def stored(c: str) -> Column:
        return money(F.col(c)).try_cast("decimal(10,2)").alias(c)

    return (order_records.join(assignments, ["file_id", "line_no"], "left")
            .select("file_id", "line_no", "platform_id", "platform_order_id", "restaurant_id", "order_status",
                    "delivery_type", stored("order_value"), F.col("basket_size").try_cast("int").alias("basket_size"),
                    stored("discount_amount"), "order_datetime", "restaurant_wait_time_minutes",
                    "total_delivery_time_minutes", "courier_wait_time_minutes", "prep_time_minutes",
                    "currency_code", "auto_accept_status"))


def upsert_orders(current: DataFrame, incoming: DataFrame, run_time: Column) -> DataFrame:
    """The next orders table: the last record per (platform_id, platform_order_id) wins, nulls included.

    Existing orders keep id and created_at; new keys get new distinct ids and
    the run's time.
    """
    cols = list(ORDER_MERGED)
    keys = incoming.select(*ORDER_KEY).distinct()
    touched, others = (current.join(keys, ORDER_KEY, how).select(*current.columns) for how in ("left_semi", "left_anti"))
    cur = touched.select(*ORDER_KEY, _seq(True).alias("seq"), F.struct(*cols).alias("v"),
                         F.col("id").alias("old_id"), F.col("created_at").alias("old_created"))
    inc = incoming.select(*ORDER_KEY, _seq(False).alias("seq"), F.struct(*cols).alias("v"),
                          F.lit(None).cast("bigint").alias("old_id"),
                          F.lit(None).cast("timestamp_ntz").alias("old_created"))
    merged = (cur.unionByName(inc).groupBy(*ORDER_KEY)
              .agg(F.max_by("v", "seq").alias("v"), F.min("seq").alias("first"),
                   F.max("old_id").alias("old_id"), F.max("old_created").alias("old_created"))
              .transform(materialize, compression="zstd"))
    start = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    new_keys = (merged.where(F.col("old_id").isNull())
                .withColumn("f", F.col("first.f")).withColumn("l", F.col("first.l")))
    fresh = assign_ids(new_keys, "f", "l", start, name="new_id").drop("f", "l")
    kept = merged.where(F.col("old_id").isNotNull()).withColumn("new_id", F.lit(None).cast("bigint"))
    return kept.unionByName(fresh).select(
        F.coalesce("old_id", "new_id").alias("id"), *ORDER_KEY, *[F.col("v." + c).alias(c) for c in cols],
        F.coalesce(F.col("old_created"), run_time.cast("timestamp_ntz")).alias("created_at")).unionByName(others)


def incoming_ratings(rating_records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Shaped rating records as canonical rows, rating rounded to 2 places."""
    return (rating_records.join(assignments, ["file_id", "line_no"], "left")
            .select("file_id", "line_no", "restaurant_id", "platform_id", "platform_order_id",
                    money(F.col("rating_value")).try_cast("decimal(3,2)")
                    .alias("rating_value"), "rating_type", "comment", "rating_date"))


def upsert_ratings(current: DataFrame, incoming: DataFrame, run_time: Column) -> DataFrame:
    """The next ratings table.

    Per (platform_id, platform_order_id, rating_type), existing rows first: the
    last row gives rating_value and comment, the first gives restaurant_id and
    rating_date, also where only stored rows share a key. Rows without an order
    id always append.
    """
    keyed_cur = current.where(F.col("platform_order_id").isNotNull())
    keyed_inc = incoming.where(F.col("platform_order_id").isNotNull())
    cur = keyed_cur.select(*RATING_KEY, _seq(True).alias("seq"),
                           F.struct("rating_value", "comment").alias("last"),
                           F.struct("restaurant_id", "rating_date").alias("first"),
                           F.col("id").alias("old_id"), F.col("created_at").alias("old_created"))
    inc = keyed_inc.select(*RATING_KEY, _seq(False).alias("seq"),
                           F.struct("rating_value", "comment").alias("last"),
                           F.struct("restaurant_id", "rating_date").alias("first"),
                           F.lit(None).cast("bigint").alias("old_id"),
                           F.lit(None).cast("timestamp_ntz").alias("old_created"))
    merged = (cur.unionByName(inc).groupBy(*RATING_KEY)
              .agg(F.max_by("last", "seq").alias("last"), F.min_by("first", "seq").alias("first"),
                   F.min("seq").alias("s"), F.max("old_id").alias("old_id"),
                   F.max("old_created").alias("old_created")))
    keyed = merged.select(
        "old_id", "old_created", F.col("s.f").alias("f"), F.col("s.l").alias("l"),
        F.col("first.restaurant_id").alias("restaurant_id"), "platform_id", "platform_order_id",
        F.col("last.rating_value").alias("rating_value"), "rating_type", F.col("last.comment").alias("comment"),
        F.col("first.rating_date").alias("rating_date"))
    appended = (incoming.where(F.col("platform_order_id").isNull())
                .select(F.lit(None).cast("bigint").alias("old_id"),
                        F.lit(None).cast("timestamp_ntz").alias("old_created"),
                        F.col("file_id").cast("bigint").alias("f"), F.col("line_no").cast("bigint").alias("l"),
                        "restaurant_id", "platform_id", "platform_order_id", "rating_value", "rating_type",
                        "comment", "rating_date"))
    unkeyed_cur = current.where(F.col("platform_order_id").isNull()).select(
        F.col("id").alias("old_id"), F.col("created_at").alias("old_created"),
        F.lit(0).cast("bigint").alias("f"), F.lit(0).cast("bigint").alias("l"),
        "restaurant_id", "platform_id", "platform_order_id", "rating_value", "rating_type", "comment",
        "rating_date")
    allrows = keyed.unionByName(appended).unionByName(unkeyed_cur).transform(materialize, compression="zstd")
    start = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    fresh = assign_ids(allrows.where(F.col("old_id").isNull()), "f", "l", start, name="new_id")
    kept = allrows.where(F.col("old_id").isNotNull()).withColumn("new_id", F.lit(None).cast("bigint"))
    return kept.unionByName(fresh).select(
        F.coalesce("old_id", "new_id").alias("id"), "restaurant_id", "platform_id", "platform_order_id",
        "rating_value", "rating_type", "comment", "rating_date",
        F.coalesce(F.col("old_created"), run_time.cast("timestamp_ntz")).alias("created_at"))


def order_corrections(current: DataFrame, merged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing orders touched by the batch, with the columns whose value changed (null-safe)."""
    counts = incoming.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).cast("int").alias("n_records"))
    before = current.select(*ORDER_KEY, *[F.col(c).alias("b_" + c) for c in ORDER_MERGED])
    after = merged.select(*ORDER_KEY, *[F.col(c).alias("a_" + c) for c in ORDER_MERGED])
    changed = F.array_compact(F.array(*[
        F.when(~F.col("b_" + c).eqNullSafe(F.col("a_" + c)), F.lit(c)) for c in sorted(ORDER_MERGED)]))
    return (before.join(counts, ORDER_KEY).join(after, ORDER_KEY)
            .select(*ORDER_KEY, "n_records", changed.alias("changed")))
