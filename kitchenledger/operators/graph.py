"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.session import Stages


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, self
    links and nulls do not matter. The result has ``node`` and ``component``,
    one row per node with a link to another node, and no row for the others.

    Nodes are hung below their smallest neighbour again and again, first larger
    neighbours and then smaller ones, until the links form stars. That takes a
    number of rounds logarithmic in the longest chain. Each round is a partially
    aggregated minimum and a join that adaptive execution can split, so a node
    that holds a third of all links is no bottleneck.
    """
    a, b = links.columns
    spark = links.sparkSession
    with Stages(spark, "components") as stages:
        edges = stages.keep(
            links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
        while not _are_stars(edges):
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            lowest = both.groupBy("u").agg(F.min("v").alias("m"))
            large = (both.where(F.col("v") > F.col("u"))
                     .join(lowest, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
            large = stages.keep(large)
            lowest = large.groupBy("u").agg(F.min("v").alias("m"))
            small = (large.join(lowest, "u").where(F.col("v") != F.col("m"))
                     .select("v", "m").toDF("u", "v")
                     .unionByName(lowest.toDF("u", "v")).distinct())
            previous, edges = edges, stages.keep(small)
            stages.drop(previous)
            stages.drop(large)
        roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
        return stages.result(edges.toDF("node", "component").unionByName(roots))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs below exactly one node or is such a node itself."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    counts = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return counts.where(F.col("below") + F.col("above") > 1).agg(F.count(F.lit(1))).first()[0] == 0


__all__ = ["connected_components"]
