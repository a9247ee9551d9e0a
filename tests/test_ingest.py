"""End-to-end load of four small made-up export files, and the merge laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from kitchenledger.plans import ingest as I
from kitchenledger.plans import report as R
from kitchenledger.schemas import JOBS_SCHEMA, LEDGER_SCHEMA, ORDERS_SCHEMA, RATINGS_SCHEMA, RESTAURANTS_SCHEMA
from kitchenledger.sources.tables import load_tables

# Made-up export files, one per seeded layout, with dirty cells on purpose.
FILES = {
    1: ["Partner,Order Id,Order Status,Total Order Status - Customer Cancelled,Total Order Status - Partner "
        "Cancelled,Order Datetime,Total Total Order Value,Total Applied Discount Amount,Total Basket Size,"
        "Delivery/Collection,Average Courier Arrival to Collected",
        '"Fish, Chips",T1,Good,0,0,03/04/2024 18:05:00,"£1,234.50",2.00,3,Delivery,00:05:30',
        '"Fish, Chips",T2,Good,1,1,2024-04-03T19:00:00,10,,1,collection,',
        ",T3,Bad,0,0,03/04/2024 20:00:00,8,0,1,Delivery,4"],
    2: ["Restaurant,External restaurant ID,Order ID,Order status,Completed?,Cancelled by,Ticket size,"
        "Menu item count,Currency code,Time customer ordered,Time to confirm,Courier waiting time (restaurant),"
        "Total delivery time,Total prep & hand-off time,Fulfilment Type",
        "Wok,X1,A1,completed,1,,20.00,2,GBP,2024-04-03 12:00:00,1.5,3,30,12,Delivery",
        "Wok Bar,X1,A2,canceled,0,restaurant,15.00,1,,2024-04-03 13:00:00,,,,,Pickup",
        "Wok Bar,X1,A1,completed,1,,,2,GBP,2024-04-03 12:00:00,1.5,3,30,12,Delivery"],
    3: ["Restaurant,External restaurant ID,Order ID,Rating value,Rating date,Comment",
        'Wok Bar,X1,A1,5,2024-04-04,"Said ""great"""',
        "Wok Bar,X1,A1,3,2024-04-06,",
        "Wok Bar,X1,A2,,2024-04-05,no score"],
    4: ["Partner Restaurant Name,Order Order ID,Common Business Segments  Order Date,"
        "Common Business Segments Order Minute5 of Day,Order Order Value,Order Auto Accept Status,"
        '"Logistics Restaurant Wait Time (All Riders, mins)",Order Rating',
        "Taco Hut,B1,2024-04-03,9:05,12.40,On,4.5,5",
        "Taco Hut,B2,2024-04-03,09:05:00,7.60,0.856,,"],
}


def build_folder(spark, files=FILES, received=None) -> str:
    folder = tempfile.mkdtemp(prefix="kl-golden-")
    src = sf_dir("sf0.001")
    spark.read.parquet(os.path.join(src, "platforms.parquet")).where("id <= 3").write.parquet(
        f"{folder}/platforms.parquet")
    spark.read.parquet(os.path.join(src, "integrations.parquet")).where("id <= 4").write.parquet(
        f"{folder}/integrations.parquet")
    for name, schema in [("restaurants", RESTAURANTS_SCHEMA), ("delivery_orders", ORDERS_SCHEMA),
                         ("ratings", RATINGS_SCHEMA), ("ingestion_jobs", JOBS_SCHEMA),
                         ("data_source_files", LEDGER_SCHEMA)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(
        [(fid, f"/in/file{fid}.csv", (received or {}).get(fid, dt.datetime(2024, 4, 10)), None) for fid in files],
        "file_id bigint, file_path string, received_at timestamp_ntz, requested_layout string",
    ).write.parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame(
        [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)],
        "file_id bigint, line_no int, line string").write.parquet(f"{folder}/export_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def golden(spark):
    folder = build_folder(spark)
    t = load_tables(spark, folder)
    result = I.load(t)
    out = os.path.join(tempfile.mkdtemp(prefix="kl-run-"), "run1")
    I.write_tables(result, out)
    return folder, out, result


def test_orders(spark, golden):
    _, out, _ = golden
    orders = {r.platform_order_id: r for r in load_tables(spark, out).orders.collect()}
    assert set(orders) == {"T1", "T2", "A1", "A2", "B1", "B2"}
    t1, t2, a1, a2, b1, b2 = (orders[k] for k in ("T1", "T2", "A1", "A2", "B1", "B2"))
    assert (t1.order_status, t1.delivery_type, t1.order_value) == ("COMPLETED", "DELIVERY", Decimal("1234.50"))
    assert t1.order_datetime == dt.datetime(2024, 4, 3, 18, 5)
    assert (t1.total_delivery_time_minutes, t1.discount_amount) == (6, Decimal("2.00"))
    assert (t2.order_status, t2.delivery_type, t2.order_value, t2.discount_amount) == (
        "CANCELLED_CUSTOMER", "COLLECTION", Decimal("10.00"), None)
    assert t2.order_datetime == dt.datetime(2024, 4, 3, 19, 0)
    assert (a1.order_status, a1.delivery_type, a1.order_value, a1.prep_time_minutes) == (
        "COMPLETED", "DELIVERY", None, 2)
    assert (a2.order_status, a2.delivery_type, a2.order_value, a2.currency_code) == (
        "REJECTED_CUSTOMER", "PICKUP", Decimal("15.00"), "GBP")
    assert (b1.order_status, b1.delivery_type, b1.order_value, b1.auto_accept_status) == (
        "COMPLETED", "UNKNOWN", Decimal("12.40"), "accepted")
    assert (b1.order_datetime, b1.restaurant_wait_time_minutes) == (dt.datetime(2024, 4, 3, 9, 5), 5)
    assert (b2.order_datetime, b2.auto_accept_status) == (None, "86%")
    assert len({r.id for r in orders.values()}) == 6


def test_restaurants_and_ratings(spark, golden):
    _, out, _ = golden
    t = load_tables(spark, out)
    names = sorted((r.name, r.platform_id, r.external_id) for r in t.restaurants.collect())
    assert names == [("Fish, Chips", 2, None), ("Taco Hut", 3, None), ("Wok Bar", 1, "X1")]
    ratings = t.ratings.collect()
    assert len(ratings) == 1
    r = ratings[0]
    assert (r.platform_order_id, r.rating_value, r.comment, r.rating_date) == (
        "A1", Decimal("3.00"), None, dt.datetime(2024, 4, 4))


def test_jobs_ledger_and_totals(spark, golden):
    _, out, result = golden
    t = load_tables(spark, out)
    jobs = {r.file_path: (r.status, r.total_rows, r.processed_rows, r.error_rows) for r in t.ingestion_jobs.collect()}
    assert jobs == {"/in/file1.csv": ("completed", 3, 2, 1), "/in/file2.csv": ("completed", 3, 3, 0),
                    "/in/file3.csv": ("completed", 3, 2, 1), "/in/file4.csv": ("completed", 2, 2, 0)}
    assert t.data_source_files.count() == 4
    totals = R.order_totals(t).collect()[0]
    assert (totals.total_orders, totals.total_revenue) == (5, Decimal("1279.50"))
    assert abs(totals.avg_order_value - 255.90) < 1e-9
    counts = {r.platform: r.restaurant_count for r in R.platform_stats(t).collect()}
    assert counts == {"DeliveryPlatform1": 2, "DeliveryPlatform2": 2, "DeliveryPlatform3": 2}


def test_loading_again_changes_nothing(spark, golden):
    folder, out, _ = golden
    first = load_tables(spark, out)
    again = load_tables(spark, folder)
    for name in ("restaurants", "delivery_orders", "ratings", "ingestion_jobs", "data_source_files"):
        again = again.with_table(name, first.table(name))
    second = I.load(again)
    assert {r.outcome for r in second.outcomes.collect()} == {"already_loaded"}
    assert second.jobs.count() == first.ingestion_jobs.count()
    cols = [c for c in first.orders.columns]
    assert sorted(map(tuple, second.orders.select(*cols).collect())) == sorted(
        map(tuple, first.orders.select(*cols).collect()))


def test_one_batch_equals_file_by_file(spark, golden):
    folder, out, _ = golden
    t = load_tables(spark, folder)
    for fid in sorted(FILES):
        step = t.with_table("export_files", t.export_files.where(F.col("file_id") == fid))
        res = I.load(step)
        for name, df in res.tables().items():
            t = t.with_table(name, df.checkpoint())
    whole = load_tables(spark, out)
    key = ["platform_id", "platform_order_id"]
    cols = key + ["restaurant_id", "order_status", "order_value", "order_datetime"]
    assert sorted(map(tuple, t.orders.select(*cols).collect())) == sorted(
        map(tuple, whole.orders.select(*cols).collect()))
    assert sorted((r.name, r.external_id) for r in t.restaurants.collect()) == sorted(
        (r.name, r.external_id) for r in whole.restaurants.collect())


def test_refused_records_and_failed_files(spark):
    """Made-up files: one with a negative order value, one with a duration that cannot be read."""
    row = "Wok,X1,{},completed,1,,{},2,GBP,2024-04-03 12:00:00,1.5,{},30,12,Delivery"
    folder = build_folder(spark, {1: [FILES[2][0], row.format("A1", "20.00", 3), row.format("A2", "-5.00", 3)],
                                  2: [FILES[2][0], row.format("A3", "20.00", "1:75")]})
    result = I.load(load_tables(spark, folder))
    assert [r.platform_order_id for r in result.orders.collect()] == ["A1"]
    assert [tuple(r) for r in result.refused.collect()] == [("orders", 1, 3, "order_value_range")]
    jobs = {r.file_path: (r.status, r.processed_rows, r.error_rows, r.error_message) for r in result.jobs.collect()}
    assert jobs == {"/in/file1.csv": ("completed", 1, 1, None),
                    "/in/file2.csv": ("failed", 1, 0, "Invalid time values")}
    stopped = spark.createDataFrame([(7, "/in/file1.csv", "pending"), (8, "/in/file2.csv", "pending"), (9, "/in/gone.csv", "pending"),
                                     (10, "/in/file1.csv", "completed")], "id long, file_path string, status string")
    report = I.restart_report(stopped, load_tables(spark, folder).export_files, result.audit)
    assert {tuple(r) for r in report.collect()} == {(7, "/in/file1.csv", True), (8, "/in/file2.csv", False), (9, "/in/gone.csv", False)}
    held_back = I.load(load_tables(spark, folder), on_error="quarantine").quarantine
    assert dict(held_back.dtypes)["line_no"] == "int"
    assert sorted((r.file_id, r.line_no, r.reasons) for r in held_back.collect()) == [
        (1, 3, ["rule:order_value_range"]), (2, 2, ["value_error"])]


def test_a_load_stores_records_without_their_lines(spark):
    assert "line" not in I.prepare(load_tables(spark, build_folder(spark))).recs.columns


def test_a_load_merges_once(spark):
    result = I.load(load_tables(spark, build_folder(spark)))
    for table in (result.orders, result.ratings):
        assert "max_by" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_a_load_stores_the_rules_that_records_break(spark):
    """They are read several times, and cost much to work out."""
    assert "broken" in I.prepare(load_tables(spark, build_folder(spark))).recs.columns
