"""Continuous loading: export files are loaded as they arrive.

A Structured Streaming query watches the ``export_files`` table; every
micro-batch of newly delivered files goes through ``foreachBatch`` into the
same load as a batch run (``plans.ingest.load``), against the latest committed
warehouse snapshot. Files of a micro-batch are processed in arrival order
(received_at, then file_id). Each attempt at a micro-batch writes a snapshot
folder of its own and then a commit marker. What a crash leaves half-written is
never read: a marker counts once it is complete, and only a snapshot that a
marker names is used. A restarted query resumes from its checkpoint, skips any
micro-batch that is committed, and the processed-file ledger makes a file
delivered again a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenledger.plans import ingest as I
from kitchenledger.session import matching_paths
from kitchenledger.sources.tables import Tables, load_tables
from kitchenledger.streaming.hourly import exact_file_glob

WAREHOUSE_TABLES = ("platforms", "integrations", "restaurants", "delivery_orders", "ratings", "ingestion_jobs",
                    "data_source_files")


def _committed(spark: SparkSession, out_dir: str, epoch: int | str = "*") -> list[str]:
    """Markers of committed micro-batches: those whose write was completed."""
    done = matching_paths(spark, f"{out_dir}/commits/epoch={epoch}/attempt=*/_SUCCESS")
    return [path.removesuffix("/_SUCCESS") for path in done]


def _latest_snapshot(spark: SparkSession, out_dir: str, initial: str) -> str:
    markers = _committed(spark, out_dir)
    if not markers:
        return initial
    latest = max(markers, key=lambda path: int(path.split("/epoch=")[-1].split("/")[0]))
    return spark.read.parquet(latest).first()["folder"]


def in_arrival_order(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renumber a micro-batch's files 1..n by (received_at, file_id) so the load orders them by arrival.

    The window spans only the files of one micro-batch; lines are re-keyed by an
    equi-join on file_id.
    """
    ranked = files.withColumn("arrival", F.row_number().over(Window.orderBy("received_at", "file_id")).cast("bigint"))
    mapping = ranked.select("file_id", "arrival")
    new_files = ranked.drop("file_id").withColumnRenamed("arrival", "file_id")
    new_lines = lines.join(mapping, "file_id").drop("file_id").withColumnRenamed("arrival", "file_id")
    return new_files, new_lines


def run_streaming_ingest(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int = 1000) -> Tables:
    """Load every export file under ``folder`` as a stream; returns the final warehouse snapshot.

    ``out_dir`` holds the stream checkpoint, the snapshot folders and the commit
    markers; running again with the same ``out_dir`` resumes.
    """
    out_dir = out_dir.rstrip("/")
    files_path = f"{folder.rstrip('/')}/export_files.parquet"
    schema = spark.read.parquet(files_path).schema
    lines = spark.read.parquet(f"{folder.rstrip('/')}/export_lines.parquet")

    def process(batch: DataFrame, epoch: int) -> None:
        if _committed(spark, out_dir, epoch):
            return
        current = load_tables(spark, _latest_snapshot(spark, out_dir, folder))
        files, batch_lines = in_arrival_order(batch, lines.join(batch.select("file_id"), "file_id", "left_semi"))
        t = current.with_table("export_files", files).with_table("export_lines", batch_lines)
        result = I.load(t)
        attempt = f"epoch={epoch}/attempt={uuid.uuid4().hex}"
        snapshot = I.write_tables(result, f"{out_dir}/snapshots/{attempt}")
        spark.createDataFrame([(snapshot,)], "folder string").write.parquet(f"{out_dir}/commits/{attempt}")

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(exact_file_glob(folder.rstrip("/"), "export_files.parquet"))
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return load_tables(spark, _latest_snapshot(spark, out_dir, folder))
