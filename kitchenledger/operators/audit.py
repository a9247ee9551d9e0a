"""Load audit: which files to load, one job row per loaded file, and the processed-file ledger.

File-level jobs work on one row per file (fingerprint, layout, counts), which
is tiny next to the lines; the only line-level work is one aggregation of the
record flags per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.ids import assign_ids


#: Message of a file that lost a conflict about a restaurant's name.
NAME_CONFLICT = "Failed to process record"


def skip_processed_files(detected: DataFrame, fingerprints: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file with lines and a layout: 'already_loaded', 'copy_in_batch' or 'load'.

    Content already in the ledger for the same layout is skipped whatever its
    path; of equal (layout, content) files in the batch only the smallest
    file_id loads.
    """
    considered = (detected.where(F.col("integration_id").isNotNull())
                  .join(fingerprints.where(F.col("line_count") > 0), "file_id")
                  .select("file_id", "integration_id", "file_hash"))
    known = ledger.select("integration_id", "file_hash").distinct().withColumn("loaded", F.lit(True))
    first = Window.partitionBy("integration_id", "file_hash").orderBy("file_id")
    return (considered.join(known, ["integration_id", "file_hash"], "left")
            .withColumn("n", F.row_number().over(first))
            .select("file_id", "integration_id", "file_hash",
                    F.when(F.col("loaded"), F.lit("already_loaded"))
                    .when(F.col("n") > 1, F.lit("copy_in_batch"))
                    .otherwise(F.lit("load")).alias("decision")))


def line_stats(lines_status: DataFrame) -> DataFrame:
    """Per file: lines that were skipped or refused, the other lines, and lines with a value error.

    ``refused`` marks a line whose record breaks a rule of the canonical tables.
    ``first_error`` is the first unreadable cell: its line_no, column, value and message.
    """
    skipped = F.col("skip_reason").isNotNull()
    left_out = skipped | F.col("refused")
    return lines_status.groupBy("file_id").agg(
        F.count_if(left_out).alias("error_rows"),
        F.count_if(~left_out).alias("kept_rows"),
        F.count_if(~skipped & F.col("value_error")).alias("value_errors"),
        F.min(F.when(~skipped & F.col("value_error"), F.struct("line_no", "first_error.*"))).alias("first_error"))


def job_stats(decisions: DataFrame, fingerprints: DataFrame, export_files: DataFrame, stats: DataFrame,
              conflict_files: DataFrame | None = None) -> DataFrame:
    """One audit row per file that the run loads, with counts and status.

    total_rows = lines - 1; error_rows = data lines skipped or refused;
    processed_rows = inserted_rows = the other data lines. A file fails when a
    line that was not skipped has a value error or when it lost a restaurant name
    conflict. ``error_message`` and ``error`` (line_no, column, value) say why.
    ``conflict_files`` has the first line that lost, and its restaurant name.
    """
    loaded = (decisions.where(F.col("decision") == "load").select("file_id", "integration_id")
              .join(fingerprints.select("file_id", "line_count"), "file_id")
              .join(export_files.select("file_id", "file_path"), "file_id")
              .join(stats, "file_id", "left"))
    error = F.when(F.col("value_errors") > 0, F.col("first_error"))
    if conflict_files is not None:
        loaded = loaded.join(conflict_files, "file_id", "left")
        lost = F.struct(F.col("conflict.line_no").cast("int").alias("line_no"), F.lit(None).cast("string").alias("column"),
                        F.col("conflict.name").alias("value"), F.lit(NAME_CONFLICT).alias("message"))
        error = F.coalesce(error, F.when(F.col("conflict").isNotNull(), lost))
    loaded = loaded.withColumn("error", error)
    kept, message = F.coalesce(F.col("kept_rows"), F.lit(0)), F.col("error.message")
    return loaded.select(
        "file_id", "integration_id", "file_path",
        F.when(message.isNotNull(), "failed").otherwise("completed").alias("status"),
        (F.col("line_count") - 1).cast("bigint").alias("total_rows"),
        kept.cast("bigint").alias("processed_rows"), kept.cast("bigint").alias("inserted_rows"),
        F.coalesce(F.col("error_rows"), F.lit(0)).cast("bigint").alias("error_rows"), message.alias("error_message"),
        F.struct("error.line_no", "error.column", "error.value").alias("error"))


def append_jobs(jobs: DataFrame, audit: DataFrame, run_time: Column) -> tuple[DataFrame, DataFrame]:
    """The next ingestion_jobs table (existing rows plus one per audited file) and file_id -> job_id.

    Completed and failed jobs are stamped with the run's time.
    """
    start = jobs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    new = assign_ids(audit, "file_id", None, start, name="id")
    rows = new.select(
        "id", "integration_id", "file_path", "status", "total_rows", "processed_rows", "inserted_rows",
        "error_rows", "error_message",
        run_time.cast("timestamp_ntz").alias("started_at"),
        F.when(F.col("status").isin("completed", "failed"), run_time.cast("timestamp_ntz")).alias("completed_at"))
    return jobs.select(*rows.columns).unionByName(rows), new.select("file_id", F.col("id").alias("job_id"))


def record_files(ledger: DataFrame, audit: DataFrame, fingerprints: DataFrame, job_ids: DataFrame | None,
                 run_time: Column) -> DataFrame:
    """The next ledger: every existing row plus each completed file of the run."""
    done = (audit.where(F.col("status") == "completed")
            .join(fingerprints.select("file_id", "file_hash"), "file_id"))
    if job_ids is not None:
        done = done.join(job_ids, "file_id", "left")
    else:
        done = done.withColumn("job_id", F.lit(None).cast("bigint"))
    new = done.select("integration_id", "file_path", "file_hash", "total_rows", "job_id",
                      run_time.cast("timestamp_ntz").alias("processed_at"))
    fresh = new.join(ledger.select("integration_id", "file_hash"), ["integration_id", "file_hash"], "left_anti")
    return ledger.select(*new.columns).unionByName(fresh.dropDuplicates(["integration_id", "file_hash"]))


def explain_unloaded_files(export_files: DataFrame, outcomes: DataFrame, audit: DataFrame) -> DataFrame:
    """Why each file of a run that did not load was left out or failed, with the line and cell where there is one."""
    def said(text: str, name: str) -> Column:
        return F.concat(F.lit(text), F.col(name))

    message = (F.when(F.col("outcome") == "no_layout", F.coalesce(said("Integration not found: ", "requested_layout"),
                                                                   F.lit("Could not detect integration")))
               .when(F.col("outcome").isin("already_loaded", "copy_in_batch"), said("File already processed: ", "file_path"))
               .when(F.col("outcome") == "failed", F.col("error_message")))
    return (outcomes.where(F.col("outcome") != "completed").select("file_id", "outcome")
            .join(export_files.select("file_id", "file_path", "requested_layout"), "file_id")
            .join(audit.select("file_id", "error_message", "error"), "file_id", "left")
            .select("file_id", "outcome", message.alias("error_message"), "error.line_no", "error.column", "error.value"))


def recent_jobs(jobs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest jobs by started_at (nulls last), ties by larger id first."""
    order = [F.col("started_at").desc_nulls_last(), F.desc("id")]
    top = jobs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *jobs.columns)


def layout_load_summary(outcomes: DataFrame) -> DataFrame:
    """Per layout (null for files without one): file outcomes and row totals of a load run."""
    has_job = F.col("outcome").isin("completed", "failed")
    total = F.sum(F.when(has_job, F.col("total_rows")).otherwise(0))
    return (outcomes.groupBy("integration_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("outcome") == "completed").alias("n_completed"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
        F.count_if(F.col("outcome").isin("already_loaded", "copy_in_batch")).alias("n_skipped"),
        total.cast("bigint").alias("total_rows"),
        F.sum(F.when(has_job, F.col("processed_rows")).otherwise(0)).cast("bigint").alias("processed_rows"),
        F.sum(F.when(has_job, F.col("error_rows")).otherwise(0)).cast("bigint").alias("error_rows"))
        .withColumn("error_share", F.try_divide(F.col("error_rows").cast("double"), F.col("total_rows"))))


# DuckDB statement of recent_jobs with the default of 20 jobs.
RECENT_JOBS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY started_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank, *
FROM ingestion_jobs QUALIFY rank <= 20
"""
