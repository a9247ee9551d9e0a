"""Starting a warehouse, checking its stored tables, explaining failures, merging duplicates and backfilling, on made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, sf_dir
from kitchenledger import jobs, seeds
from kitchenledger.operators import duplicates, stored_checks
from kitchenledger.plans import ingest as I
from kitchenledger.sources import exports
from kitchenledger.sources.tables import load_tables
from test_ingest import FILES, build_folder

P1 = FILES[2][0]
P3 = FILES[1][0]


def rows_of(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()), key=str)


def test_seeds_equal_the_stored_layouts_and_seeding_again_changes_nothing(spark, small_tables):
    empty = seeds.empty_warehouse(small_tables)
    platforms, integrations = seeds.seed(spark, empty.platforms, empty.integrations)
    layout = ["id", "name", "platform_id", F.array_sort(F.map_entries("field_mapping")).cast("string"), "tables", "is_active"]
    assert rows_of(platforms, "id", "name") == rows_of(small_tables.platforms.where("id <= 3"), "id", "name")
    assert rows_of(integrations, *layout) == rows_of(small_tables.integrations.where("id <= 4"), *layout)
    again = seeds.seed(spark, platforms, integrations)
    assert rows_of(again[0], "*") == rows_of(platforms, "*")
    assert rows_of(again[1], "created_at", *layout) == rows_of(integrations, "created_at", *layout)


def test_start_warehouse(spark):
    found = {r.platform_order_id: r for r in jobs.start_warehouse(spark, build_folder(spark)).collect()}
    assert {k: (r.platform, r.restaurant_name) for k, r in found.items()} == {
        "T1": ("DeliveryPlatform3", "Fish, Chips"), "T2": ("DeliveryPlatform3", "Fish, Chips"), "A1": ("DeliveryPlatform1", "Wok Bar"),
        "A2": ("DeliveryPlatform1", "Wok Bar"), "B1": ("DeliveryPlatform2", "Taco Hut"), "B2": ("DeliveryPlatform2", "Taco Hut")}


def test_every_reason_for_not_loading(spark):
    def order(order_id, duration="3", name="Wok", external="X1"):
        return f"{name},{external},{order_id},completed,1,,20.00,2,GBP,2024-04-03 12:00:00,1.5,{duration},30,12,Delivery"

    def dated(when):
        return f"Fish,T1,Good,0,0,{when},10,2,1,Delivery,4"

    files = {1: [P1, order("A1"), order("B1", name="Bar", external="X2")], 2: [P1, order("A1"), order("B1", name="Bar", external="X2")],
             3: [P1, order("", "1:75"), order("A2"), order("A3", "1:2:3:4"), order("A4", "x")], 4: [P1, order("A2", "1:75")], 5: [P1, order("A2", "soon")],
             6: [P3, dated("32/01/2024 10:00:00")], 7: [P3, dated("tomorrow")], 8: [], 9: ["some,other,header", "1,2,3"],
             10: [P1, order("A5"), order("A6", name="Bar", external="X1")]}
    t = load_tables(spark, build_folder(spark, files))
    wanted = t.export_files.withColumn("requested_layout", F.when(F.col("file_id") == 9, "no_such_layout"))
    result = I.load(t.with_table("export_files", wanted.unionByName(
        wanted.where("file_id = 9").withColumn("file_id", F.lit(11)).withColumn("requested_layout", F.lit(None).cast("string"))))
        .with_table("export_lines", t.export_lines.unionByName(t.export_lines.where("file_id = 9").withColumn("file_id", F.lit(11).cast("long")))))
    files_now = wanted.unionByName(wanted.where("file_id = 9").withColumn("file_id", F.lit(11)).withColumn("requested_layout", F.lit(None).cast("string")))
    found = jobs.A.explain_unloaded_files(files_now, result.outcomes, result.audit)
    duration = "Courier waiting time (restaurant)"
    assert sorted(map(tuple, found.collect())) == [
        (2, "copy_in_batch", "File already processed: /in/file2.csv", None, None, None),
        (3, "failed", "Invalid time format", 4, duration, "1:2:3:4"),
        (4, "failed", "Invalid time values", 2, duration, "1:75"),
        (5, "failed", "Invalid numeric time value", 2, duration, "soon"),
        (6, "failed", "Invalid date/time components", 2, "Order Datetime", "32/01/2024 10:00:00"),
        (7, "failed", "Invalid date format", 2, "Order Datetime", "tomorrow"),
        (8, "empty", None, None, None, None),
        (9, "no_layout", "Integration not found: no_such_layout", None, None, None),
        (10, "failed", "Failed to process record", 3, None, "Bar"),
        (11, "no_layout", "Could not detect integration", None, None, None)]
    assert {r.error_message for r in result.jobs.where("status = 'failed'").collect()} == {
        "Invalid time format", "Invalid time values", "Invalid numeric time value", "Invalid date/time components", "Invalid date format",
        "Failed to process record"}


def test_stored_tables_against_sql(spark, tables):
    assert_same_rows(stored_checks.audit_warehouse(tables).toPandas(), duck(stored_checks.AUDIT_WAREHOUSE_SQL, sf_dir("sf0.01")))


def test_every_broken_rule_is_reported_once(spark, small_tables):
    t = small_tables

    def with_changed(table, count, **values):
        """Some rows of a table again, under new ids and with other values."""
        rows = t.table(table).orderBy(t.table(table).columns[0]).limit(count)
        if "id" in rows.columns:
            rows = rows.withColumn("id", F.col("id") + 10 ** 9)
        for column, value in values.items():
            rows = rows.withColumn(column, F.lit(value).cast(rows.schema[column].dataType))
        return t.table(table).unionByName(rows)

    before = set(map(tuple, stored_checks.audit_warehouse(t).collect()))
    first = t.orders.orderBy("id").first().id
    broken = (t.with_table("platforms", with_changed("platforms", 1))
              .with_table("integrations", with_changed("integrations", 1, name="new", platform_id=77))
              .with_table("restaurants", with_changed("restaurants", 1, name=None, external_id=None, platform_id=78))
              .with_table("delivery_orders", with_changed("delivery_orders", 1, restaurant_id=-5, basket_size=0, order_value=-1))
              .with_table("ratings", with_changed("ratings", 1, platform_order_id=None, rating_value=5.5, restaurant_id=None))
              .with_table("ingestion_jobs", with_changed("ingestion_jobs", 1, integration_id=99))
              .with_table("data_source_files", with_changed("data_source_files", 1, integration_id=98, file_hash="h", job_id=-1)))
    rows = list(map(tuple, stored_checks.audit_warehouse(broken).collect()))
    ids = {name: t.table(name).agg(F.min("id")).first()[0] for name in ("platforms", "integrations", "restaurants", "ratings", "ingestion_jobs")}
    new = {name: str(low + 10 ** 9) for name, low in ids.items()}
    assert len(rows) == len(set(rows))
    assert set(rows) - before == {
        ("platforms", str(ids["platforms"]), "duplicate_key"), ("platforms", new["platforms"], "duplicate_key"),
        ("integrations", new["integrations"], "unknown_platform"), ("restaurants", new["restaurants"], "unknown_platform"),
        ("delivery_orders", str(first), "duplicate_key"), ("delivery_orders", str(first + 10 ** 9), "duplicate_key"),
        ("delivery_orders", str(first + 10 ** 9), "unknown_restaurant"), ("delivery_orders", str(first + 10 ** 9), "bad_value"),
        ("ratings", new["ratings"], "bad_value"), ("ingestion_jobs", new["ingestion_jobs"], "unknown_integration"),
        ("data_source_files", "98:h", "unknown_integration"), ("data_source_files", "98:h", "unknown_job")}


def test_merging_duplicate_restaurants(spark):
    restaurants = spark.createDataFrame(
        [(1, "Wok Bar", 1, None), (2, "WOK  bar", 1, "X"), (3, "wok bar", 1, None), (4, "Wok Bar", 2, None), (5, "Fish", 1, "A"), (6, "FISH", 1, "B"),
         (7, "Lone", None, None), (8, "LONE", None, None), (9, "b", 3, None), (10, "B", 3, None)],
        "id long, name string, platform_id long, external_id string")
    orders = spark.createDataFrame([(i, r) for i, r in enumerate([1, 2, 2, 3, 4, 5, 6, 7, 8])], "id long, restaurant_id long")
    merged = duplicates.merge_duplicate_restaurants(restaurants, orders, orders.where("restaurant_id <> 3"))
    assert rows_of(merged.removed, "*") == [(1, "Wok Bar", "WOK  bar", 1, 1), (1, "wok bar", "WOK  bar", 1, 0), (3, "b", "B", 0, 0)]
    assert rows_of(merged.restaurants.where("id IN (2, 10)"), "id", "name", "external_id") == [(10, "B", None), (2, "WOK  bar", "X")]
    assert [r.restaurant_id for r in merged.orders.orderBy("id").collect()] == [2, 2, 2, 2, 4, 5, 6, 7, 8]
    assert merged.ratings.count() == 8
    assert duplicates.merge_duplicate_restaurants(merged.restaurants, merged.orders, merged.ratings).removed.count() == 0


def test_stored_fingerprints_spare_reading_known_files(spark):
    t = load_tables(spark, build_folder(spark, {**FILES, 9: []}))
    first = exports.update_fingerprints(None, t.export_files.where("file_id < 3"), t.export_lines).checkpoint()
    # Lines of known files are gone, so the result shows that they are not read.
    both = exports.update_fingerprints(first, t.export_files, t.export_lines.where("file_id >= 3")).checkpoint()
    assert rows_of(both, "file_id", "file_hash", "line_count") == rows_of(
        exports.file_fingerprint(t.export_files, t.export_lines), "file_id", "file_hash", "line_count")
    assert [r.run for r in both.orderBy("file_id").collect()] == [1, 1, 2, 2, 2]
    assert exports.update_fingerprints(both, t.export_files, t.export_lines.where("1/0 = 1")) is both
    plain, stored = I.load(t), I.load(t, fingerprints=both)
    assert rows_of(stored.outcomes, "*") == rows_of(plain.outcomes, "*")
