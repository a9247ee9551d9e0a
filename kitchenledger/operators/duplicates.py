"""Merging restaurants that a platform lists twice because their names differ only in case or spacing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.session import materialize


@dataclass
class MergedRestaurants:
    """The next tables after a merge, and one row per restaurant that went."""

    restaurants: DataFrame
    orders: DataFrame
    ratings: DataFrame
    removed: DataFrame          # platform_id, name, kept_name, moved_orders, moved_ratings


def _redirects(restaurants: DataFrame, orders_of: DataFrame) -> DataFrame:
    """id, name, kept_id, kept_name and the group's external id of every restaurant in a group that merges.

    The restaurant with most orders stays; of equals, the one whose name comes first.
    """
    plain = F.lower(F.regexp_replace("name", r"[\s\p{Z}]+", " "))
    group = Window.partitionBy("platform_id", "plain")
    first = F.min_by(F.struct("id", "name"), F.struct(-F.col("orders"), F.col("name"), F.col("id"))).over(group)
    return (restaurants.where(F.col("platform_id").isNotNull()).withColumn("plain", plain).join(orders_of, "id", "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0)))
            .withColumn("members", F.count(F.lit(1)).over(group)).withColumn("low", F.min("external_id").over(group))
            .withColumn("high", F.max("external_id").over(group)).withColumn("kept", first)
            .where((F.col("members") > 1) & (F.col("low").isNull() | (F.col("low") == F.col("high"))))
            .select("platform_id", "id", "name", F.col("kept.id").alias("kept_id"), F.col("kept.name").alias("kept_name"),
                    F.col("low").alias("group_external_id")))


def merge_duplicate_restaurants(restaurants: DataFrame, orders: DataFrame, ratings: DataFrame) -> MergedRestaurants:
    """Merge restaurants of one platform whose names are equal but for case and white space.

    Their orders and ratings move to the restaurant that stays, which takes the
    external id of the group. Groups with several external ids, and restaurants
    without a platform, stay as they are. A second run removes nothing.
    """
    counted = [facts.groupBy(F.col("restaurant_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
               for facts, name in ((orders, "orders"), (ratings, "ratings"))]
    groups = materialize(_redirects(restaurants, counted[0]), "duplicate-restaurants")
    gone = groups.where("id != kept_id")
    moves = gone.select(F.col("id").alias("restaurant_id"), "kept_id")

    def moved(facts: DataFrame) -> DataFrame:
        target = F.coalesce("kept_id", "restaurant_id").alias("restaurant_id")
        return facts.join(moves, "restaurant_id", "left").select(*[target if c == "restaurant_id" else c for c in facts.columns])

    kept = groups.where("id = kept_id").select("id", "group_external_id")
    external_id = F.coalesce("external_id", "group_external_id").alias("external_id")
    left = (restaurants.join(gone.select("id"), "id", "left_anti").join(kept, "id", "left")
            .select(*[external_id if c == "external_id" else c for c in restaurants.columns]))
    removed = gone.join(counted[0], "id", "left").join(counted[1], "id", "left").select(
        "platform_id", "name", "kept_name", F.coalesce("orders", F.lit(0)).cast("long").alias("moved_orders"),
        F.coalesce("ratings", F.lit(0)).cast("long").alias("moved_ratings"))
    return MergedRestaurants(left, moved(orders), moved(ratings), removed)
