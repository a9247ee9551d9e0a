"""The load pipeline: export files in, next canonical tables, audit rows and ledger out.

Stages (each a DataFrame job; only layout definitions ever reach the driver):

1. Fingerprint every file and detect its layout (one row per file).
2. Decide which files load: content already in the ledger for the same layout,
   and later copies within the batch, are skipped before any row is parsed.
3. Parse and shape the records of the loading files in one projection, then
   checkpoint them, so every later stage reads the shaped records once.
4. Records that break a rule of the canonical tables are left out and written
   to ``refused`` with the rule, and files with value errors fail
   (``on_error='fail'``); or all bad records are quarantined
   (``on_error='quarantine'``).
5. Resolve restaurants in row order, merge orders and ratings, append job rows
   and, last, the ledger rows of completed files.

``write_tables`` writes the result to a fresh folder, the ledger last, so a run
that stops midway never records a file it did not load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.operators import audit as A
from kitchenledger.operators import merge as M
from kitchenledger.operators import quality as Q
from kitchenledger.operators.layouts import detect_integration
from kitchenledger.operators.records import ExportBatch, order_records, rating_records, records
from kitchenledger.operators.restaurants import Resolution, resolve_restaurants
from kitchenledger.session import checkpoint_root, materialize
from kitchenledger.sources.exports import file_fingerprint, file_headers
from kitchenledger.sources.tables import Tables

OUTPUT_TABLES = ("platforms", "integrations", "restaurants", "delivery_orders", "ratings", "ingestion_jobs",
                 "data_source_files")


@dataclass
class LoadResult:
    outcomes: DataFrame         # file_id, integration_id, outcome, total_rows, processed_rows, error_rows
    restaurants: DataFrame
    orders: DataFrame
    ratings: DataFrame
    jobs: DataFrame
    ledger: DataFrame
    audit: DataFrame            # job_stats rows of this run
    resolution: Resolution
    incoming_orders: DataFrame
    quarantine: DataFrame | None = None
    platforms: DataFrame | None = None
    integrations: DataFrame | None = None
    refused: DataFrame | None = None  # source, file_id, line_no, rule of records left out of a load that does not quarantine
    written: Tables | None = None     # the next tables, once they are written

    def tables(self) -> dict[str, DataFrame]:
        return {"restaurants": self.restaurants, "delivery_orders": self.orders, "ratings": self.ratings,
                "ingestion_jobs": self.jobs, "data_source_files": self.ledger, "platforms": self.platforms,
                "integrations": self.integrations}


@dataclass
class Prepared:
    """Stages 1-3: per-file facts and the shaped records of the files that load."""

    detected: DataFrame
    fingerprints: DataFrame
    decisions: DataFrame
    recs: DataFrame             # shaped and checked records of files deciding 'load' (checkpointed)
    batch: ExportBatch


def prepare(t: Tables, stored: DataFrame | None = None) -> Prepared:
    """``stored`` has the fingerprints of all export files (``update_fingerprints``); without it, all lines are read and hashed."""
    spark = t.spark
    checkpoint_root(spark)
    files, lines, integrations = t.export_files, t.export_lines, t.integrations
    if stored is None:
        headers = file_headers(lines.join(files.select("file_id"), "file_id", "left_semi"))
        fingerprints = file_fingerprint(files, lines).transform(materialize)
    else:
        fingerprints = stored.join(files.select("file_id"), "file_id", "left_semi")
        headers = file_headers(fingerprints.where("line_count > 0").select("file_id", F.lit(1).alias("line_no"), F.col("header").alias("line")))
    detected = detect_integration(files, headers, integrations).transform(materialize)
    decisions = A.skip_processed_files(detected, fingerprints, t.data_source_files).transform(materialize)
    loading = decisions.where(F.col("decision") == "load").select("file_id")
    batch = ExportBatch(files.join(loading, "file_id", "left_semi"), lines, integrations, detected)
    recs = records(batch).transform(Q.with_broken_rules).transform(materialize, compression="zstd")
    return Prepared(detected, fingerprints, decisions, recs, batch)


def _outcomes(files: DataFrame, p: Prepared, audit: DataFrame) -> DataFrame:
    base = (files.select("file_id")
            .join(p.fingerprints.select("file_id", "line_count"), "file_id", "left")
            .join(p.detected.select("file_id", "integration_id"), "file_id", "left")
            .join(p.decisions.select("file_id", "decision"), "file_id", "left")
            .join(audit.select("file_id", "status", "total_rows", "processed_rows", "error_rows"), "file_id",
                  "left"))
    outcome = (F.when(F.coalesce(F.col("line_count"), F.lit(0)) == 0, F.lit("empty"))
               .when(F.col("integration_id").isNull(), F.lit("no_layout"))
               .when(F.col("decision") != "load", F.col("decision"))
               .otherwise(F.col("status")))
    return base.select("file_id", "integration_id", outcome.alias("outcome"), "total_rows", "processed_rows",
                       "error_rows")


def load(t: Tables, on_error: str = "fail", run_time: Column | None = None, fingerprints: DataFrame | None = None) -> LoadResult:
    """Plan one load of every export file against the current tables (nothing is written).

    With stored ``fingerprints`` of all export files, only the lines of files that load are read.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    run_time = run_time if run_time is not None else F.localtimestamp()
    p = prepare(t, fingerprints)
    recs = p.recs
    quarantine = refused = None

    if on_error == "fail":
        refused = Q.record_violations(recs)
        stats, ok_orders, ok_ratings = sound_records(recs)
        resolution = resolve_restaurants(named_records(ok_orders, ok_ratings), t.restaurants, run_time,
                                         drop_whole_file=True)
        audit = A.job_stats(p.decisions, p.fingerprints, t.export_files, stats,
                            resolution.conflict_files).transform(materialize)
        done = audit.where(F.col("status") == "completed").select("file_id")
        ok_orders = ok_orders.join(done, "file_id", "left_semi")
        ok_ratings = ok_ratings.join(done, "file_id", "left_semi")
    else:
        orders_in, ratings_in = order_records(recs), rating_records(recs)
        stats = A.line_stats(recs.withColumn("refused", F.lit(False)))
        broken = Q.record_violations(recs).select("file_id", "line_no", F.concat(F.lit("rule:"), "rule").alias("code"))
        errors = recs.where(F.col("skip_reason").isNull() & F.col("value_error")).select(
            "file_id", "line_no", F.lit("value_error").alias("code"))
        bad = broken.unionByName(errors).transform(materialize)
        ok_orders = orders_in.join(bad, ["file_id", "line_no"], "left_anti")
        ok_ratings = ratings_in.join(bad, ["file_id", "line_no"], "left_anti")
        resolution = resolve_restaurants(named_records(ok_orders, ok_ratings), t.restaurants, run_time,
                                         drop_whole_file=False)
        conflicts = resolution.conflict_records.select(
            "file_id", F.col("line_no").cast("int").alias("line_no"), F.lit("name_conflict").alias("code")).transform(materialize)
        bad = bad.unionByName(conflicts)
        ok_orders = ok_orders.join(conflicts, ["file_id", "line_no"], "left_anti")
        ok_ratings = ok_ratings.join(conflicts, ["file_id", "line_no"], "left_anti")
        reasons = (bad.groupBy("file_id", "line_no").agg(F.array_sort(F.collect_set("code")).alias("reasons"))
                   .transform(materialize))
        quarantine = (t.export_lines.join(p.batch.file_layouts.select("file_id"), "file_id")
                      .join(reasons, ["file_id", "line_no"]).select("file_id", "line_no", "reasons", "line")).transform(materialize)
        per_file = quarantine.groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined"))
        adjusted = (stats.join(per_file, "file_id", "left")
                    .select("file_id",
                            (F.col("error_rows") + F.coalesce(F.col("quarantined"), F.lit(0))).alias("error_rows"),
                            (F.col("kept_rows") - F.coalesce(F.col("quarantined"), F.lit(0))).alias("kept_rows"),
                            F.lit(0).alias("value_errors"), "first_error"))
        audit = A.job_stats(p.decisions, p.fingerprints, t.export_files, adjusted).transform(materialize)

    inc_orders = M.incoming_orders(ok_orders, resolution.assignments).transform(materialize, compression="zstd")
    inc_ratings = M.incoming_ratings(ok_ratings, resolution.assignments).transform(materialize, compression="zstd")
    next_orders = M.upsert_orders(t.orders, inc_orders, run_time)
    next_ratings = M.upsert_ratings(t.ratings, inc_ratings, run_time)
    jobs, job_ids = A.append_jobs(t.ingestion_jobs, audit, run_time)
    ledger = A.record_files(t.data_source_files, audit, p.fingerprints, job_ids, run_time)
    return LoadResult(_outcomes(t.export_files, p, audit), resolution.dimension, next_orders, next_ratings, jobs,
                      ledger, audit, resolution, inc_orders, quarantine, t.platforms, t.integrations, refused)


def sound_records(recs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Line counts per file, and the order and rating records that load.

    Records that break a rule of the canonical tables stay out, and so do all
    records of a file with a value error. ``recs`` has the rules each record
    breaks in ``broken``.
    """
    checked = recs.withColumn("refused", F.size("broken") > 0)
    stats = A.line_stats(checked)
    bad_files = stats.where(F.col("value_errors") > 0).select("file_id")
    orders, ratings = (shaped(checked.where(~F.col("refused"))).join(bad_files, "file_id", "left_anti") for shaped in (order_records, rating_records))
    return stats, orders, ratings


def named_records(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """The restaurant of each record, once for a line that feeds both tables."""
    columns = ["platform_id", "restaurant_name", "restaurant_external_id", "file_id", "line_no"]
    return orders.select(*columns).unionByName(ratings.where(~F.col("feeds_orders")).select(*columns))


def write_tables(result: LoadResult, folder: str, spark: SparkSession | None = None) -> str:
    """Write the next tables under ``folder`` (a new folder per run); the ledger goes last.

    Fact tables are written partitioned by nothing and sorted by their key so
    Parquet statistics prune lookups; readers use ``load_tables(folder)``.
    """
    tables = result.tables()
    for name in OUTPUT_TABLES:
        df = tables[name]
        if name == "delivery_orders":
            df = df.sortWithinPartitions("platform_id", "platform_order_id")
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder.rstrip('/')}/{name}.parquet")
    for name, df in (("quarantine", result.quarantine), ("refused", result.refused)):
        if df is not None:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return folder


def restart_report(jobs_before: DataFrame, export_files: DataFrame, audit: DataFrame) -> DataFrame:
    """Per job left pending by a stopped run: whether a file with its path loads in this run. A file that fails does not."""
    pending = jobs_before.where(F.col("status") == "pending").select(F.col("id").alias("job_id"), "file_path")
    loading = (audit.where(F.col("status") == "completed").select("file_id").join(export_files.select("file_id", "file_path"), "file_id")
               .select("file_path").distinct().withColumn("reloaded", F.lit(True)))
    return (pending.join(loading, "file_path", "left")
            .select("job_id", "file_path", F.coalesce(F.col("reloaded"), F.lit(False)).alias("reloaded")))


def close_interrupted(jobs: DataFrame) -> DataFrame:
    """Jobs left pending by a stopped run become 'failed' with the message 'interrupted'."""
    pending = F.col("status") == "pending"
    return jobs.select(*[
        F.when(pending, F.lit("failed")).otherwise(F.col("status")).alias("status") if c == "status" else
        F.when(pending, F.lit("interrupted")).otherwise(F.col("error_message")).alias("error_message")
        if c == "error_message" else F.col(c) for c in jobs.columns])
