"""Canonical and control tables, read lazily from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy, so a query only
scans the columns it projects and Catalyst pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "platforms", "integrations", "export_files", "export_lines", "restaurants",
    "delivery_orders", "ratings", "ingestion_jobs", "data_source_files",
)


@dataclass
class Tables:
    """Lazy handles on every table of one warehouse snapshot."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this snapshot with one table replaced (e.g. by a freshly merged one)."""
        other = Tables(self.spark, self.folder, dict(self._cache))
        other._cache[name] = df
        return other

    platforms = property(lambda self: self.table("platforms"))
    integrations = property(lambda self: self.table("integrations"))
    export_files = property(lambda self: self.table("export_files"))
    export_lines = property(lambda self: self.table("export_lines"))
    restaurants = property(lambda self: self.table("restaurants"))
    orders = property(lambda self: self.table("delivery_orders"))
    ratings = property(lambda self: self.table("ratings"))
    ingestion_jobs = property(lambda self: self.table("ingestion_jobs"))
    data_source_files = property(lambda self: self.table("data_source_files"))


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables stored under ``folder``."""
    return Tables(spark, folder)
