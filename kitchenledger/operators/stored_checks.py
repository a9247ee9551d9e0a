"""Checks of the stored tables for what plain files do not enforce: keys, references and value ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.schemas import DURATION_COLUMNS
from kitchenledger.sources.tables import Tables

#: Columns that no two rows of a table share.
KEYS = (
    ("platforms", "duplicate_key", ("name",)),
    ("integrations", "duplicate_key", ("name",)),
    ("restaurants", "duplicate_key", ("platform_id", "name")),
    ("restaurants", "duplicate_external_id", ("platform_id", "external_id")),
    ("delivery_orders", "duplicate_key", ("platform_id", "platform_order_id")),
    ("ratings", "duplicate_key", ("platform_id", "platform_order_id", "rating_type")),
)

#: Columns that name a row of another table.
REFERENCES = (
    ("integrations", "platform_id", "platforms", "unknown_platform"),
    ("restaurants", "platform_id", "platforms", "unknown_platform"),
    ("delivery_orders", "platform_id", "platforms", "unknown_platform"),
    ("delivery_orders", "restaurant_id", "restaurants", "unknown_restaurant"),
    ("ratings", "platform_id", "platforms", "unknown_platform"),
    ("ratings", "restaurant_id", "restaurants", "unknown_restaurant"),
    ("ingestion_jobs", "integration_id", "integrations", "unknown_integration"),
    ("data_source_files", "integration_id", "integrations", "unknown_integration"),
    ("data_source_files", "job_id", "ingestion_jobs", "unknown_job"),
)


def _violation(table: str, rows: DataFrame, rule: str) -> DataFrame:
    key = F.concat_ws(":", "integration_id", "file_hash") if table == "data_source_files" else F.col("id").cast("string")
    return rows.select(F.lit(table).alias("table_name"), key.alias("row_key"), F.lit(rule).alias("rule"))


def audit_warehouse(t: Tables) -> DataFrame:
    """One row per stored row and rule that it breaks: table_name, row_key, rule.

    Every row that shares a key with another one counts; a key that contains a
    null equals no other. Null references and null values pass.
    """
    found = []
    for table, rule, key in KEYS:
        rows = t.table(table).dropna(subset=list(key))
        repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found.append(_violation(table, rows.join(repeated, list(key), "left_semi"), rule))
    for table, column, target, rule in REFERENCES:
        known = t.table(target).select(F.col("id").alias(column))
        found.append(_violation(table, t.table(table).where(F.col(column).isNotNull()).join(known, column, "left_anti"), rule))

    def below(column: str, least: int) -> Column:
        return F.coalesce(F.col(column) < least, F.lit(False))

    bad_order = reduce(Column.__or__, [below(c, 0) for c in ("order_value", "discount_amount", *DURATION_COLUMNS)], below("basket_size", 1))
    found += [_violation("delivery_orders", t.orders.where(bad_order), "bad_value"),
              _violation("ratings", t.ratings.where(~F.col("rating_value").between(0, 5)), "bad_value")]
    return reduce(DataFrame.unionByName, found)


# DuckDB statement of audit_warehouse.
AUDIT_WAREHOUSE_SQL = """
WITH duplicates AS (
  SELECT 'platforms' AS table_name, id::VARCHAR AS row_key, 'duplicate_key' AS rule, COUNT(*) OVER (PARTITION BY name) AS n
  FROM platforms WHERE name IS NOT NULL
  UNION ALL SELECT 'integrations', id::VARCHAR, 'duplicate_key', COUNT(*) OVER (PARTITION BY name) FROM integrations WHERE name IS NOT NULL
  UNION ALL SELECT 'restaurants', id::VARCHAR, 'duplicate_key', COUNT(*) OVER (PARTITION BY platform_id, name)
  FROM restaurants WHERE platform_id IS NOT NULL AND name IS NOT NULL
  UNION ALL SELECT 'restaurants', id::VARCHAR, 'duplicate_external_id', COUNT(*) OVER (PARTITION BY platform_id, external_id)
  FROM restaurants WHERE platform_id IS NOT NULL AND external_id IS NOT NULL
  UNION ALL SELECT 'delivery_orders', id::VARCHAR, 'duplicate_key', COUNT(*) OVER (PARTITION BY platform_id, platform_order_id)
  FROM delivery_orders WHERE platform_id IS NOT NULL AND platform_order_id IS NOT NULL
  UNION ALL SELECT 'ratings', id::VARCHAR, 'duplicate_key', COUNT(*) OVER (PARTITION BY platform_id, platform_order_id, rating_type)
  FROM ratings WHERE platform_id IS NOT NULL AND platform_order_id IS NOT NULL AND rating_type IS NOT NULL)
SELECT table_name, row_key, rule FROM duplicates WHERE n > 1
UNION ALL SELECT 'integrations', id::VARCHAR, 'unknown_platform' FROM integrations WHERE platform_id NOT IN (SELECT id FROM platforms)
UNION ALL SELECT 'restaurants', id::VARCHAR, 'unknown_platform' FROM restaurants WHERE platform_id NOT IN (SELECT id FROM platforms)
UNION ALL SELECT 'delivery_orders', id::VARCHAR, 'unknown_platform' FROM delivery_orders WHERE platform_id NOT IN (SELECT id FROM platforms)
UNION ALL SELECT 'delivery_orders', id::VARCHAR, 'unknown_restaurant' FROM delivery_orders WHERE restaurant_id NOT IN (SELECT id FROM restaurants)
UNION ALL SELECT 'ratings', id::VARCHAR, 'unknown_platform' FROM ratings WHERE platform_id NOT IN (SELECT id FROM platforms)
UNION ALL SELECT 'ratings', id::VARCHAR, 'unknown_restaurant' FROM ratings WHERE restaurant_id NOT IN (SELECT id FROM restaurants)
UNION ALL SELECT 'ingestion_jobs', id::VARCHAR, 'unknown_integration' FROM ingestion_jobs WHERE integration_id NOT IN (SELECT id FROM integrations)
UNION ALL SELECT 'data_source_files', integration_id || ':' || file_hash, 'unknown_integration' FROM data_source_files
  WHERE integration_id NOT IN (SELECT id FROM integrations)
UNION ALL SELECT 'data_source_files', integration_id || ':' || file_hash, 'unknown_job' FROM data_source_files
  WHERE job_id NOT IN (SELECT id FROM ingestion_jobs)
UNION ALL SELECT 'delivery_orders', id::VARCHAR, 'bad_value' FROM delivery_orders
  WHERE order_value < 0 OR discount_amount < 0 OR basket_size < 1 OR restaurant_wait_time_minutes < 0 OR total_delivery_time_minutes < 0
     OR courier_wait_time_minutes < 0 OR prep_time_minutes < 0
UNION ALL SELECT 'ratings', id::VARCHAR, 'bad_value' FROM ratings WHERE rating_value NOT BETWEEN 0 AND 5
"""
