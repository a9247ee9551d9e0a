"""Value domains and canonical schemas of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Order statuses that count as a failed order (rejections and cancellations).
FAILED_STATUSES = ("REJECTED", "REJECTED_CUSTOMER", "REJECTED_RESTAURANT",
                   "CANCELLED_CUSTOMER", "CANCELLED_RESTAURANT")

# Order statuses that count as a rejection (cancellations excluded).
REJECTED_STATUSES = ("REJECTED", "REJECTED_CUSTOMER", "REJECTED_RESTAURANT")

# The seven values of the canonical order status.
ORDER_STATUSES = ("ACCEPTED", "REJECTED", "REJECTED_CUSTOMER", "REJECTED_RESTAURANT",
                  "CANCELLED_CUSTOMER", "CANCELLED_RESTAURANT", "COMPLETED")

# The canonical delivery types.
DELIVERY_TYPES = ("DELIVERY", "COLLECTION", "PICKUP", "UNKNOWN")

# Canonical tables a layout may feed.
LAYOUT_TABLES = ("orders", "restaurants", "ratings")

# Column types a layout field may declare.
FIELD_TYPES = ("number", "boolean", "date", "enum")

# Named cell transforms a layout field may use.
TRANSFORM_NAMES = (
    "existsOrEmpty", "existsOrDefault", "parseBoolean", "parsePercentage", "timeToMinutes",
    "parseDate", "parseDeliveryPlatform2Time", "parseDeliveryPlatform2DateTime", "deliveryType",
    "deliveryPlatform1OrderStatus", "deliveryPlatform1Boolean", "deliveryPlatform1CancelledBy",
    "deliveryPlatform3OrderStatus", "deliveryPlatform2AcceptStatus",
)

# Layout names whose order status has platform-specific rules.
PLATFORM1_ORDERS = "deliveryplatform1_order_history"
PLATFORM3_ORDERS = "deliveryplatform3_total_order"
PLATFORM2_SEGMENTS = "deliveryplatform2_business_segments"

# The value columns an order merge overwrites (besides restaurant_id).
ORDER_VALUE_COLUMNS = (
    "order_status", "delivery_type", "order_value", "basket_size", "discount_amount",
    "order_datetime", "restaurant_wait_time_minutes", "total_delivery_time_minutes",
    "courier_wait_time_minutes", "prep_time_minutes", "currency_code", "auto_accept_status",
)

DURATION_COLUMNS = ("restaurant_wait_time_minutes", "total_delivery_time_minutes",
                    "courier_wait_time_minutes", "prep_time_minutes")

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)

ORDERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("platform_order_id", T.StringType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("delivery_type", T.StringType()),
    T.StructField("order_value", MONEY),
    T.StructField("basket_size", T.IntegerType()),
    T.StructField("discount_amount", MONEY),
    T.StructField("order_datetime", T.TimestampNTZType()),
    T.StructField("restaurant_wait_time_minutes", T.IntegerType()),
    T.StructField("total_delivery_time_minutes", T.IntegerType()),
    T.StructField("courier_wait_time_minutes", T.IntegerType()),
    T.StructField("prep_time_minutes", T.IntegerType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("auto_accept_status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("platform_order_id", T.StringType()),
    T.StructField("rating_value", RATING),
    T.StructField("rating_type", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("rating_date", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PLATFORMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

FIELD_RULE = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("enum_values", T.ArrayType(T.StringType())),
    T.StructField("transform", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("default", T.StringType()),
])

INTEGRATIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("field_mapping", T.MapType(T.StringType(), FIELD_RULE)),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RESTAURANTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

JOBS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("integration_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("processed_rows", T.LongType()),
    T.StructField("inserted_rows", T.LongType()),
    T.StructField("error_rows", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("integration_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_hash", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])
