"""Streaming load of small made-up files: equal to one batch load in arrival order, and restart-safe."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from kitchenledger.plans import ingest as I
from kitchenledger.sources.tables import load_tables
from kitchenledger.streaming.hourly import run_hourly_orders
from kitchenledger.streaming.ingest import run_streaming_ingest
from test_ingest import FILES, build_folder

KEY = ["platform_id", "platform_order_id", "restaurant_id", "order_status", "order_value", "order_datetime"]


def test_stream_equals_batch_and_restart_changes_nothing(spark):
    folder = build_folder(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="kl-stream-"), "run")
    first = run_streaming_ingest(spark, folder, out)
    batch = I.load(load_tables(spark, folder))
    assert sorted(map(tuple, first.orders.select(*KEY).collect())) == sorted(
        map(tuple, batch.orders.select(*KEY).collect()))
    again = run_streaming_ingest(spark, folder, out)
    assert sorted(map(tuple, again.orders.select(*KEY).collect())) == sorted(
        map(tuple, first.orders.select(*KEY).collect()))
    assert again.ingestion_jobs.count() == first.ingestion_jobs.count() == 4


def test_resumes_after_crashes_and_follows_arrival(spark, monkeypatch):
    """Made-up file 1 arrives after file 2, and the first run breaks off with its snapshot half written."""
    head = FILES[2][0]
    row = "Wok,X1,A1,completed,1,,{},2,GBP,2024-04-03 12:00:00,1.5,3,30,12,Delivery"
    folder = build_folder(spark, {1: [head, row.format("20.00")], 2: [head, row.format("10.00")]},
                          {1: dt.datetime(2024, 4, 12), 2: dt.datetime(2024, 4, 11)})
    out = os.path.join(tempfile.mkdtemp(prefix="kl-stream-"), "run")

    def broken(result, target):
        result.restaurants.write.parquet(f"{target}/restaurants.parquet")
        raise OSError("made-up crash")

    with monkeypatch.context() as patched:
        patched.setattr(I, "write_tables", broken)
        with pytest.raises(Exception, match="made-up crash"):
            run_streaming_ingest(spark, folder, out)
    os.makedirs(f"{out}/commits/epoch=0/attempt=unfinished/_temporary")
    done = run_streaming_ingest(spark, folder, out)
    assert [(r.platform_order_id, r.order_value) for r in done.orders.collect()] == [("A1", Decimal("20.00"))]
    assert done.ingestion_jobs.count() == 2


def test_hourly_orders_take_many_files_in_one_micro_batch(spark, tmp_path):
    orders = spark.range(40).selectExpr("id % 2 AS platform_id", "TIMESTAMP_NTZ '2024-05-01 10:30:00' AS order_datetime",
                                        "CAST(5 AS DECIMAL(10,2)) AS order_value")
    orders.repartition(12).write.parquet(f"{tmp_path}/orders")
    hourly = run_hourly_orders(spark, f"{tmp_path}/orders", f"{tmp_path}/out").collect()
    assert sorted((r.platform_id, r.order_count, float(r.revenue)) for r in hourly) == [(0, 20, 100.0), (1, 20, 100.0)]
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 1
