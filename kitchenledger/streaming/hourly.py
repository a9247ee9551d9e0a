"""Hourly order counts and revenue per platform, kept current as orders arrive.

A Structured Streaming aggregation over the orders table's files: each order
with a timestamp counts in the hour its order_datetime falls in, however late
it arrives, so no watermark drops state (the state is one row per platform and
hour, bounded by the calendar, not by the data). The query runs with a
checkpoint location, so a restart resumes from the last committed micro-batch
without counting anything twice; every micro-batch rewrites the complete result
to Parquet through ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exact_file_glob(folder: str, name: str) -> str:
    """A glob matching exactly ``<folder>/<name>`` (file stream sources need a pattern or directory)."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def hourly_totals(orders: DataFrame) -> DataFrame:
    """The aggregation itself, usable on a streaming or a static orders DataFrame."""
    hour = F.date_trunc("hour", F.col("order_datetime")).cast("timestamp_ntz")
    return (orders.where(F.col("order_datetime").isNotNull())
            .groupBy("platform_id", hour.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_value").cast("decimal(20,2)").alias("revenue")))


def run_hourly_orders(spark: SparkSession, orders_path: str, out_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the streaming aggregation over every file now under ``orders_path`` and return the result.

    ``out_dir`` keeps the checkpoint (progress and state) and the result table;
    running again with the same ``out_dir`` resumes where the last run stopped.
    Every micro-batch updates all state and writes the whole result, so a
    micro-batch takes many files.
    """
    schema = spark.read.parquet(orders_path).schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if orders_path.endswith(".parquet"):
        folder, name = orders_path.rsplit("/", 1)
        stream = source.parquet(exact_file_glob(folder, name))
    else:
        stream = source.parquet(orders_path)
    result_path = f"{out_dir.rstrip('/')}/hourly_orders.parquet"

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (hourly_totals(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(result_path)


# DuckDB statement of the final hourly totals.
HOURLY_ORDERS_SQL = """
SELECT platform_id, date_trunc('hour', order_datetime) AS window_start, COUNT(*) AS order_count,
       CAST(SUM(order_value) AS DECIMAL(20,2)) AS revenue
FROM delivery_orders WHERE order_datetime IS NOT NULL GROUP BY 1, 2
"""
