"""Deterministic, distributed numbering of new rows in arrival order.

New dimension and fact rows need ids that are distinct from every existing id,
stable if a task is recomputed, and - so that loading a batch at once or file
by file gives the same tables - numbered in arrival order (file_id, line_no).
A single ``row_number()`` over all new rows would funnel them through one task,
so rows are cut into blocks of consecutive positions (a file, or a slice of
``chunk`` lines of a large file), numbered inside each block, and offset by the
sizes of the blocks before them (a window over one row per block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, major: str, minor: str | None, start: Column | int, name: str = "id",
               chunk: int = 1_000_000) -> DataFrame:
    """Add ``name`` = start + the row's rank by (major, minor); rows must be unique on them.

    ``start`` may be a scalar-subquery Column such as ``existing.agg(max(id)).scalar()``.
    """
    minor_col = F.col(minor) if minor else F.lit(0)
    block = F.struct(F.col(major).alias("a"), F.floor(minor_col / F.lit(chunk)).alias("b"))
    with_block = df.withColumn("_block", block)
    within = with_block.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_block").orderBy(minor_col)))
    sizes = with_block.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_block", "_offset")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (within.join(offsets, "_block")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_n")).cast("bigint"))
            .drop("_block", "_n", "_offset"))
