"""The platforms and CSV layouts that a new warehouse starts with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators.layouts import upsert_dimensions
from kitchenledger.schemas import (
    FIELD_RULE, INTEGRATIONS_SCHEMA, JOBS_SCHEMA, LEDGER_SCHEMA, ORDERS_SCHEMA, PLATFORM1_ORDERS, PLATFORM2_SEGMENTS, PLATFORM3_ORDERS,
    PLATFORMS_SCHEMA, RATINGS_SCHEMA, RESTAURANTS_SCHEMA,
)
from kitchenledger.session import materialize
from kitchenledger.sources.tables import Tables

EMPTY_TABLES = {
    "platforms": PLATFORMS_SCHEMA, "integrations": INTEGRATIONS_SCHEMA, "restaurants": RESTAURANTS_SCHEMA, "delivery_orders": ORDERS_SCHEMA,
    "ratings": RATINGS_SCHEMA, "ingestion_jobs": JOBS_SCHEMA, "data_source_files": LEDGER_SCHEMA,
}

PLATFORMS = ("DeliveryPlatform1", "DeliveryPlatform3", "DeliveryPlatform2")

#: Layouts as (name, platform, tables, rules); a rule is the CSV header, its target and how to clean it.
LAYOUTS = (
    (PLATFORM3_ORDERS, "DeliveryPlatform3", ("orders", "restaurants"), (
        ("Partner", "restaurant_name", {"required": True}),
        ("Order Id", "platform_order_id", {"required": True}),
        ("Order Status", "order_status_raw", {"transform": "deliveryPlatform3OrderStatus"}),
        ("Total Order Status - Customer Cancelled", "customer_cancelled_count", {"type": "number"}),
        ("Total Order Status - Partner Cancelled", "partner_cancelled_count", {"type": "number"}),
        ("Order Datetime", "order_datetime", {"type": "date", "transform": "parseDate"}),
        ("Total Total Order Value", "order_value", {"type": "number"}),
        ("Total Applied Discount Amount", "discount_amount", {"type": "number"}),
        ("Total Basket Size", "basket_size", {"type": "number"}),
        ("Delivery/Collection", "delivery_type", {"type": "enum", "enum_values": ["Delivery", "Collection"], "transform": "deliveryType"}),
        ("Average Courier Arrival to Collected", "total_delivery_time_minutes", {"type": "number", "transform": "timeToMinutes"}),
    )),
    (PLATFORM1_ORDERS, "DeliveryPlatform1", ("orders", "restaurants"), (
        ("Restaurant", "restaurant_name", {"required": True}),
        ("External restaurant ID", "restaurant_external_id", {}),
        ("Order ID", "platform_order_id", {"required": True}),
        ("Order status", "order_status", {"type": "enum", "enum_values": ["completed", "canceled"],
                                          "transform": "deliveryPlatform1OrderStatus", "required": True}),
        ("Completed?", "completed_flag", {"type": "boolean", "transform": "deliveryPlatform1Boolean"}),
        ("Cancelled by", "cancelled_by", {"transform": "deliveryPlatform1CancelledBy"}),
        ("Ticket size", "order_value", {"type": "number"}),
        ("Menu item count", "basket_size", {"type": "number"}),
        ("Currency code", "currency_code", {}),
        ("Time customer ordered", "order_datetime", {"type": "date"}),
        ("Time to confirm", "prep_time_minutes", {"type": "number", "transform": "timeToMinutes"}),
        ("Courier waiting time (restaurant)", "courier_wait_time_minutes", {"type": "number", "transform": "timeToMinutes"}),
        ("Total delivery time", "total_delivery_time_minutes", {"type": "number", "transform": "timeToMinutes"}),
        ("Total prep & hand-off time", "restaurant_wait_time_minutes", {"type": "number", "transform": "timeToMinutes"}),
        ("Fulfilment Type", "delivery_type", {"type": "enum", "enum_values": ["Delivery", "Pickup"], "transform": "deliveryType"}),
    )),
    ("deliveryplatform1_rating", "DeliveryPlatform1", ("ratings",), (
        ("Restaurant", "restaurant_name", {"required": True}),
        ("External restaurant ID", "restaurant_external_id", {}),
        ("Order ID", "platform_order_id", {"required": True}),
        ("Rating value", "rating_value", {"type": "number", "required": True}),
        ("Rating date", "rating_date", {"type": "date"}),
        ("Comment", "comment", {}),
    )),
    (PLATFORM2_SEGMENTS, "DeliveryPlatform2", ("orders", "restaurants"), (
        ("Partner Restaurant Name", "restaurant_name", {"required": True}),
        ("Order Order ID", "platform_order_id", {"required": True}),
        ("Common Business Segments  Order Date", "order_datetime", {"type": "date"}),
        ("Common Business Segments Order Minute5 of Day", "order_time", {"transform": "parseDeliveryPlatform2Time"}),
        ("Order Order Value", "order_value", {"type": "number"}),
        ("Order Auto Accept Status", "auto_accept_status", {"transform": "deliveryPlatform2AcceptStatus"}),
        ("Logistics Restaurant Wait Time (All Riders, mins)", "restaurant_wait_time_minutes", {"type": "number", "transform": "timeToMinutes"}),
        ("Order Rating", "rating_value", {"type": "number"}),
    )),
)


def seed(spark: SparkSession, platforms: DataFrame, integrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next platforms and integrations tables, with the ones above in them; seeding again changes nothing."""
    names = spark.createDataFrame(list(enumerate(PLATFORMS)), "position int, name string")
    rows = [(at, name, platform, {header: tuple({"target": target, **rule}.get(f) for f in FIELD_RULE.names) for header, target, rule in rules},
             list(tables), True) for at, (name, platform, tables, rules) in enumerate(LAYOUTS)]
    layouts = spark.createDataFrame(rows, "position int, name string, platform_name string, "
                                    f"field_mapping map<string, {FIELD_RULE.simpleString()}>, tables array<string>, is_active boolean")
    return tuple(materialize(table, "seeds") for table in upsert_dimensions(platforms, integrations, names, layouts))


def empty_warehouse(t: Tables) -> Tables:
    """The export files of ``t`` beside stored tables without any row."""
    for name, schema in EMPTY_TABLES.items():
        t = t.with_table(name, t.spark.createDataFrame([], schema))
    return t


__all__ = ["LAYOUTS", "PLATFORMS", "empty_warehouse", "seed"]
