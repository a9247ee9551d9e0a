"""Runnable jobs: each takes a Spark session and a warehouse folder and returns a DataFrame.

The folder holds the tables as ``<name>.parquet``. Jobs that load exports write
their next tables to a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``) and return DataFrames read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger import seeds
from kitchenledger.operators import audit as A
from kitchenledger.operators import duplicates as D
from kitchenledger.operators import layouts as L
from kitchenledger.operators import merge as M
from kitchenledger.operators import quality as Q
from kitchenledger.operators import records as RC
from kitchenledger.operators import stored_checks as SC
from kitchenledger.operators.restaurants import restaurant_components as components
from kitchenledger.plans import backfill as B
from kitchenledger.plans import ingest as I
from kitchenledger.plans import report as R
from kitchenledger.schemas import ORDER_VALUE_COLUMNS, PLATFORM2_SEGMENTS
from kitchenledger.session import checkpoint_root, materialize, new_run_dir
from kitchenledger.sources import exports as X
from kitchenledger.sources.csv_files import read_csv_folder
from kitchenledger.sources.tables import Tables, load_tables
from kitchenledger.streaming.hourly import run_hourly_orders
from kitchenledger.streaming.ingest import run_streaming_ingest


def _t(spark: SparkSession, folder: str) -> Tables:
    checkpoint_root(spark)
    return load_tables(spark, folder)


def _batch(spark: SparkSession, folder: str) -> RC.ExportBatch:
    t = _t(spark, folder)
    return RC.ExportBatch(t.export_files, t.export_lines, t.integrations)


# --- reports --------------------------------------------------------------------------------

def daily_orders(spark, folder): return R.daily_orders(_t(spark, folder))
def order_totals(spark, folder): return R.order_totals(_t(spark, folder))
def top_restaurants(spark, folder): return R.top_restaurants(_t(spark, folder))
def worst_restaurants(spark, folder): return R.worst_restaurants(_t(spark, folder))
def platform_stats(spark, folder): return R.platform_stats(_t(spark, folder))
def order_outliers(spark, folder): return R.order_outliers(_t(spark, folder))
def hourly_pattern(spark, folder): return R.hourly_pattern(_t(spark, folder))
def problem_restaurants(spark, folder): return R.problem_restaurants(_t(spark, folder))
def rating_summary(spark, folder): return R.rating_summary(_t(spark, folder))
def restaurant_ratings(spark, folder): return R.restaurant_ratings(_t(spark, folder))
def rating_distribution(spark, folder): return R.rating_distribution(_t(spark, folder))
def platform_ratings(spark, folder): return R.platform_ratings(_t(spark, folder))
def recent_reviews(spark, folder): return R.recent_reviews(_t(spark, folder))
def rating_extremes(spark, folder): return R.rating_extremes(_t(spark, folder))
def restaurant_scorecard(spark, folder): return R.restaurant_scorecard(_t(spark, folder))
def platform_daily_revenue(spark, folder): return R.platform_daily_revenue(_t(spark, folder))
def status_breakdown(spark, folder): return R.status_breakdown(_t(spark, folder))
def revenue_by_currency(spark, folder): return R.revenue_by_currency(_t(spark, folder))
def ratings_by_order_status(spark, folder): return R.ratings_by_order_status(_t(spark, folder))
def delivery_time_stats(spark, folder): return R.delivery_time_stats(_t(spark, folder))
def orphan_ratings(spark, folder): return R.orphan_ratings(_t(spark, folder))
def approx_order_value_quantiles(spark, folder): return R.approx_order_value_quantiles(_t(spark, folder))
def approx_daily_distinct_restaurants(spark, folder): return R.approx_daily_distinct_restaurants(_t(spark, folder))
def approx_top_restaurants(spark, folder): return R.approx_top_restaurants(_t(spark, folder))
def analyse_report(spark, folder): return R.analyse_report(_t(spark, folder))
def brand_scorecard(spark, folder): return R.brand_scorecard(_t(spark, folder))
def platform_monthly_trend(spark, folder): return R.platform_monthly_trend(_t(spark, folder))
def platform_review_coverage(spark, folder): return R.platform_review_coverage(_t(spark, folder))
def failure_streaks(spark, folder): return R.failure_streaks(_t(spark, folder))


# --- layouts and files ----------------------------------------------------------------------

def active_integrations(spark, folder):
    t = _t(spark, folder)
    return L.active_integrations(t.integrations, t.platforms)


def validate_layouts(spark, folder):
    t = _t(spark, folder)
    return L.validate_layouts(t.integrations, t.platforms)


def upsert_dimensions(spark, folder):
    t = _t(spark, folder)
    platforms, integrations = L.upsert_dimensions(t.platforms, t.integrations)
    out = new_run_dir(spark, "dimensions")
    platforms.write.parquet(f"{out}/platforms.parquet")
    integrations.write.parquet(f"{out}/integrations.parquet")
    return L.layout_listing(spark.read.parquet(f"{out}/integrations.parquet"))


def csv_scan(spark, folder):
    t = _t(spark, folder)
    return X.csv_scan(t.export_files, t.export_lines)


def file_fingerprint(spark, folder):
    t = _t(spark, folder)
    return X.file_fingerprint(t.export_files, t.export_lines)


def duplicate_files(spark, folder):
    t = _t(spark, folder)
    return X.duplicate_files(t.export_files, t.export_lines)


def _headers(t: Tables) -> DataFrame:
    return X.file_headers(t.export_lines.join(t.export_files.select("file_id"), "file_id", "left_semi"))


def detect_integration(spark, folder):
    t = _t(spark, folder)
    return L.detect_integration(t.export_files, _headers(t), t.integrations)


def header_audit(spark, folder):
    t = _t(spark, folder)
    return L.header_audit(_headers(t), t.integrations)


def skip_processed_files(spark, folder):
    t = _t(spark, folder)
    detected = L.detect_integration(t.export_files, _headers(t), t.integrations)
    return A.skip_processed_files(detected, X.file_fingerprint(t.export_files, t.export_lines),
                                  t.data_source_files)


# --- record cleaning and shaping --------------------------------------------------------------

def map_fields(spark, folder): return RC.map_fields(_batch(spark, folder))
def clean_numbers(spark, folder): return RC.clean_numbers(_batch(spark, folder))
def clean_booleans(spark, folder): return RC.clean_booleans(_batch(spark, folder))
def clean_strings(spark, folder): return RC.clean_strings(_batch(spark, folder))
def clean_enums(spark, folder): return RC.clean_enums(_batch(spark, folder))
def clean_timestamps(spark, folder): return RC.clean_timestamps(_batch(spark, folder))
def clean_uk_timestamps(spark, folder): return RC.clean_uk_timestamps(_batch(spark, folder))
def combine_date_time(spark, folder): return RC.combine_date_time(_batch(spark, folder))
def durations_to_minutes(spark, folder): return RC.durations_to_minutes(_batch(spark, folder))
def normalize_delivery_type(spark, folder): return RC.normalize_delivery_type(_batch(spark, folder))
def normalize_accept_status(spark, folder): return RC.normalize_accept_status(_batch(spark, folder))
def derive_order_status(spark, folder): return RC.derive_order_status(_batch(spark, folder))
def filter_required(spark, folder): return RC.filter_required(_batch(spark, folder))
def project_orders(spark, folder): return RC.project_orders(_batch(spark, folder))
def project_ratings(spark, folder): return RC.project_ratings(_batch(spark, folder))


def check_constraints(spark, folder):
    return Q.record_violations(RC.records(_batch(spark, folder)))


def file_error_report(spark, folder):
    t = _t(spark, folder)
    b = RC.ExportBatch(t.export_files, t.export_lines, t.integrations)
    recs = RC.records(b).transform(Q.with_broken_rules).transform(materialize)
    violations = Q.record_violations(recs)
    detected = L.detect_integration(t.export_files, _headers(t), t.integrations)
    with_layout = detected.where(F.col("integration_id").isNotNull()).select("file_id")
    data_counts = (t.export_lines.where(F.col("line_no") > 1).groupBy("file_id")
                   .agg(F.count(F.lit(1)).alias("n_lines")))
    without = (t.export_files.select("file_id").join(with_layout, "file_id", "left_anti")
               .join(data_counts, "file_id", "left")
               .select("file_id", F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines")))
    return Q.file_error_report(recs, violations, without)


def late_orders(spark, folder):
    t = _t(spark, folder)
    b = RC.ExportBatch(t.export_files, t.export_lines, t.integrations)
    return Q.late_orders(RC.project_orders(b), t.export_files)


def file_arrival_lag(spark, folder):
    t = _t(spark, folder)
    return Q.file_arrival_lag(RC.project_orders(_batch(spark, folder)), t.export_files)


def restaurant_components(spark, folder):
    t = _t(spark, folder)
    checkpoint_root(spark)
    recs = RC.records(RC.ExportBatch(t.export_files, t.export_lines, t.integrations))
    named = (RC.order_records(recs).unionByName(RC.rating_records(recs).drop("rating_type"),
                                                allowMissingColumns=True)
             .where(F.col("restaurant_name").isNotNull())
             .select("platform_id", F.col("restaurant_name").alias("name"),
                     F.col("restaurant_external_id").alias("external_id")))
    known = t.restaurants.select("platform_id", "name", "external_id")
    return components(named.unionByName(known))


# --- loading --------------------------------------------------------------------------------

def _run(spark: SparkSession, folder: str, on_error: str = "fail", t: Tables | None = None,
         fingerprints: DataFrame | None = None) -> I.LoadResult:
    """Plan a load, write its tables to a fresh run folder, and re-read them from there."""
    t = t if t is not None else _t(spark, folder)
    result = I.load(t, on_error=on_error, fingerprints=fingerprints)
    out = new_run_dir(spark, "load")
    I.write_tables(result, out)
    written = result.written = load_tables(spark, out)
    result.restaurants = written.restaurants
    result.orders = written.orders
    result.ratings = written.ratings
    result.jobs = written.ingestion_jobs
    result.ledger = written.data_source_files
    if result.quarantine is not None:
        result.quarantine = spark.read.parquet(f"{out}/quarantine.parquet")
    result.outcomes = result.outcomes.transform(materialize)
    return result


def ingest_files(spark, folder):
    return _run(spark, folder).outcomes


def ingest_with_quarantine(spark, folder):
    return _run(spark, folder, on_error="quarantine").quarantine.select("file_id", "line_no", "reasons", "line")


def restart_ingest(spark, folder):
    t = _t(spark, folder)
    before = t.ingestion_jobs
    resumed = t.with_table("ingestion_jobs", I.close_interrupted(before))
    result = _run(spark, folder, t=resumed)
    return I.restart_report(before, t.export_files, result.audit)


def start_warehouse(spark, folder):
    """Seed an empty warehouse and load every export file; the resulting orders by name of platform and restaurant."""
    t = seeds.empty_warehouse(_t(spark, folder))
    platforms, integrations = seeds.seed(spark, t.platforms, t.integrations)
    after = _run(spark, folder, "quarantine", t.with_table("platforms", platforms).with_table("integrations", integrations)).written
    return (after.orders.join(after.platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform")), "platform_id")
            .join(after.restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name")), "restaurant_id", "left")
            .select("platform", "platform_order_id", "restaurant_name", *ORDER_VALUE_COLUMNS))


def explain_unloaded_files(spark, folder):
    result = _run(spark, folder)
    return A.explain_unloaded_files(_t(spark, folder).export_files, result.outcomes, result.audit)


def ingest_csv_folder(spark, folder, csv_folder, requested=None):
    """Load the CSV files of ``csv_folder`` into the tables of ``folder``; one row per file.

    ``requested`` may name layouts by file_name and requested_layout.
    """
    t = _t(spark, folder)
    files, lines, fingerprints = read_csv_folder(spark, csv_folder, requested=requested)
    result = _run(spark, folder, t=t.with_table("export_files", files).with_table("export_lines", lines), fingerprints=fingerprints)
    return (files.select("file_id", "file_name").join(fingerprints.select("file_id", "file_hash"), "file_id")
            .join(result.outcomes, "file_id").drop("file_id"))


def backfill_layout(spark, folder, layout=PLATFORM2_SEGMENTS, tables=("ratings",)):
    """Load the exports, then recover what ``layout`` left out of ``tables``: the ratings added or updated."""
    t, loaded = _t(spark, folder), _run(spark, folder).written
    t = loaded.with_table("export_files", t.export_files).with_table("export_lines", t.export_lines)
    found = B.backfill_ratings(t, layout, B.with_tables(t.integrations, layout, tables))
    out = new_run_dir(spark, "backfill")
    for name, table in (("integrations", found.integrations), ("restaurants", found.restaurants), ("ratings", found.ratings)):
        table.write.parquet(f"{out}/{name}.parquet")
    after = load_tables(spark, out)
    return (after.ratings.join(found.touched, M.RATING_KEY, "left_semi")
            .join(after.restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name")), "restaurant_id")
            .select("platform_order_id", "restaurant_name", "rating_value"))


def merge_duplicate_restaurants(spark, folder):
    """Load the exports, then merge restaurants that differ only in case or spacing; one row per restaurant that went."""
    t = _run(spark, folder, on_error="quarantine").written
    merged = D.merge_duplicate_restaurants(t.restaurants, t.orders, t.ratings)
    out = new_run_dir(spark, "merged")
    for name, table in (("restaurants", merged.restaurants), ("delivery_orders", merged.orders), ("ratings", merged.ratings)):
        table.write.parquet(f"{out}/{name}.parquet")
    return materialize(merged.removed, "merged")


def audit_warehouse(spark, folder): return SC.audit_warehouse(_t(spark, folder))


def layout_load_summary(spark, folder):
    return A.layout_load_summary(_run(spark, folder).outcomes)


def job_stats(spark, folder):
    return _run(spark, folder).audit.drop("error_message", "error")


def record_files(spark, folder):
    return _run(spark, folder).ledger


def resolve_restaurants(spark, folder):
    return _run(spark, folder).restaurants.select("id", "name", "platform_id", "external_id")


def restaurant_renames(spark, folder):
    t = _t(spark, folder)
    after = _run(spark, folder).restaurants
    return (t.restaurants.select("id", "platform_id", F.col("name").alias("old_name"))
            .join(after.select("id", F.col("name").alias("new_name"), "external_id"), "id")
            .where(F.col("old_name") != F.col("new_name"))
            .select("id", "platform_id", "external_id", "old_name", "new_name"))


def upsert_orders(spark, folder):
    return _run(spark, folder).orders


def upsert_ratings(spark, folder):
    return _run(spark, folder).ratings.select("restaurant_id", "platform_id", "platform_order_id", "rating_value",
                                              "rating_type", "comment", "rating_date")


def order_corrections(spark, folder):
    t = _t(spark, folder)
    result = _run(spark, folder)
    return M.order_corrections(t.orders, result.orders, result.incoming_orders)


def recent_jobs(spark, folder):
    return A.recent_jobs(_t(spark, folder).ingestion_jobs)


# --- streaming ------------------------------------------------------------------------------

def streaming_hourly_orders(spark, folder):
    checkpoint_root(spark)
    return run_hourly_orders(spark, f"{folder.rstrip('/')}/delivery_orders.parquet", new_run_dir(spark, "hourly"))


def streaming_ingest(spark, folder):
    checkpoint_root(spark)
    final = run_streaming_ingest(spark, folder, new_run_dir(spark, "stream"))
    return final.orders.drop("id", "created_at")
