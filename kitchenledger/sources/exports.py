"""Raw export files: their lines, headers, cells and byte fingerprints.

Exports arrive as two tables: ``export_files`` (one row per delivered file) and
``export_lines`` (one row per physical line; line 1 is the header). Parsing is
JVM-side: a line is split into cells by one regular expression, quotes are
resolved by two more, and cells are addressed by their header name through a
per-line map. Headers are parsed once per file and attached to the data lines
with an equi-join on ``file_id`` (AQE broadcasts the header side when it is
small and splits skewed files when it is not).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import split_csv_line


# Prefix given to the earlier of two equal header names; such slots are never looked up.
SHADOWED = "\u0000shadowed\u0000"


def file_headers(export_lines: DataFrame) -> DataFrame:
    """Per file with a header line: its trimmed header names and one map slot per position.

    ``names`` keeps every header position. ``slots`` is the same list with each
    name that appears again later renamed to a shadowed key, so a later column
    of the same name wins and the slots can key a map.
    """
    header = (export_lines.where(F.col("line_no") == 1)
              .groupBy("file_id").agg(F.min("line").alias("line"))
              .select("file_id", split_csv_line(F.col("line")).alias("names")))
    n = F.size("names")
    slots = F.transform("names", lambda name, i: F.when(
        F.array_contains(F.slice("names", i + 2, F.greatest(n - i - 1, F.lit(0))), name),
        F.concat(F.lit(SHADOWED), i.cast("string"))).otherwise(name))
    return header.select("file_id", "names", slots.alias("slots"),
                         (F.size(F.array_distinct("names")) < n).alias("has_duplicates"))


def data_lines(export_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with a ``cells`` map from header name to trimmed cell.

    A cell missing from a short row is ''; cells beyond the header are dropped.
    Columns of ``headers`` besides the header itself (such as a layout id) are
    carried along, so the lines meet their file's information in one join.
    Lines are unique per (file_id, line_no) by the table's guarantee, so no
    de-duplicating shuffle is spent on them.
    """
    lines = export_lines.where(F.col("line_no") > 1)
    extra = [c for c in headers.columns if c not in ("file_id", "names", "slots", "has_duplicates")]
    joined = lines.join(headers.select("file_id", "slots", *extra), "file_id")
    width = F.size("slots")
    padded = F.slice(F.concat(split_csv_line(F.col("line")), F.array_repeat(F.lit(""), width)), 1, width)
    parsed = joined.select("file_id", "line_no", "line", *extra,
                           F.map_from_arrays(F.col("slots"), padded).alias("cells"))
    return materialised_once(parsed)


def materialised_once(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row-per-row generator, so each column is computed once.

    Catalyst collapses adjacent projections and would copy an expensive
    expression (here the parsed cell map) into every later expression that
    reads it; a projection below a generator is never merged into one above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def csv_scan(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Every data line of every export file as header-keyed, trimmed text cells.

    One row per (file_id, line_no, column). Zero-byte and header-only files give
    no rows; a blank line gives '' in every column.
    """
    known = export_files.select("file_id")
    lines = export_lines.join(known, "file_id", "left_semi")
    rows = data_lines(lines, file_headers(lines))
    return (rows.select("file_id", "line_no", F.explode("cells").alias("column", "cell"))
            .where(~F.col("column").startswith(SHADOWED)))


FINGERPRINT_SCHEMA = pa.schema([("file_id", pa.int64()), ("file_hash", pa.string()), ("line_count", pa.int64())])


#: Consecutive lines of a file: their text end to end, each with its line feed, after the byte length of each line.
RUNS = pa.schema([("file_id", pa.int64()), ("first_no", pa.int64()), ("n_lines", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])
RUNS_DDL = "file_id long, first_no long, n_lines long, size long, packed binary"
# Shorter runs do not shrink; they are kept as they are.
LEAST_PACKED = 1000


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every run of consecutive lines in a batch; copies of a line are dropped."""
    for batch in batches:
        ids, nos = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        order = np.lexsort((nos, ids))
        ids, nos = ids[order], nos[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (nos[1:] != nos[:-1]))[:len(ids)]
        ids, nos = ids[new], nos[new]
        lines = batch.column(2).take(pa.array(order[new])).cast(pa.large_binary())
        ends = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:][:len(ids) + 1]
        lengths, text = np.diff(ends).astype(np.int32), lines.buffers()[2]
        starts = np.flatnonzero((np.diff(ids) != 0) | (np.diff(nos) != 1)) + 1
        rows = []
        for start, end in pairwise([0, *starts.tolist(), len(ids)] if len(ids) else []):
            run = lengths[start:end].tobytes() + memoryview(text)[ends[start]:ends[end]]
            packed = pa.compress(run, "zstd", asbytes=True) if len(run) >= LEAST_PACKED else run
            rows.append((int(ids[start]), int(nos[start]), end - start, len(run), packed))
        yield _batch_of(rows, RUNS)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream SHA-256 over runs of lines that arrive sorted by (file_id, first_no).

    State is one running digest, so memory stays flat however large a file is.
    A run can begin with lines that an earlier one had too; these are passed over.
    """
    current = digest = None
    count = last_no = 0
    for batch in batches:
        done = []
        for file_id, first_no, n_lines, size, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if file_id != current:
                if current is not None:
                    done.append((current, digest.hexdigest(), count))
                current, digest, count, last_no = file_id, hashlib.sha256(), 0, first_no - 1
            known = last_no - first_no + 1 if last_no >= first_no else 0
            if known < n_lines:
                run = pa.decompress(packed, size, "zstd", asbytes=True) if size >= LEAST_PACKED else packed
                skipped = int(np.frombuffer(run, np.int32, known).sum(dtype=np.int64)) if known else 0
                digest.update(memoryview(run)[4 * n_lines + skipped:])
                count, last_no = count + n_lines - known, first_no + n_lines - 1
        yield _batch_of(done, FINGERPRINT_SCHEMA)
    if current is not None:
        yield _batch_of([(current, digest.hexdigest(), count)], FINGERPRINT_SCHEMA)


def _batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def file_fingerprint(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) and line count of each export file's bytes.

    A file's bytes are its lines in line_no order, each followed by a line feed.
    SHA-256 is sequential, so each file's lines meet in one task, in order, and
    are digested as a stream; files spread over all tasks while each file's
    digest keeps constant memory. Lines that lie together are sent there as one
    compressed run, so little is shuffled and sorted where the table has them in
    order; any other order gives the same result.
    Files without lines get the digest of empty input.
    """
    lines = export_lines.select("file_id", "line_no", F.concat("line", F.lit("\n")).alias("line"))
    hashed = (lines.mapInArrow(_pack_runs, RUNS_DDL).repartition("file_id").sortWithinPartitions("file_id", "first_no")
              .mapInArrow(_hash_runs, "file_id long, file_hash string, line_count long"))
    return (export_files.select("file_id").join(hashed, "file_id", "left")
            .select("file_id",
                    F.coalesce(F.col("file_hash"), F.lit(EMPTY_SHA256)).alias("file_hash"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count")))


STORED_SCHEMA = "file_id long, file_hash string, line_count long, header string, run int"


def update_fingerprints(stored: DataFrame | None, export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """The store of file fingerprints with all export files in it; files that it holds already are not read again.

    The store keeps each file's hash, line count and header line, and the run
    that added it (1 for the first). A file is known by its file_id. New files
    usually come with higher ids, so their range is passed to the scan of the
    lines, which then skips the row groups of older files.
    """
    stored = stored if stored is not None else export_files.sparkSession.createDataFrame([], STORED_SCHEMA)
    new = export_files.select("file_id").join(stored.select("file_id"), "file_id", "left_anti")
    low, high = new.agg(F.min("file_id"), F.max("file_id")).first()
    if low is None:
        return stored
    lines = export_lines.where(F.col("file_id").between(low, high)).join(new, "file_id", "left_semi")
    header = lines.where("line_no = 1").groupBy("file_id").agg(F.min("line").alias("header"))
    run = stored.agg(F.coalesce(F.max("run"), F.lit(0)) + 1).first()[0]
    return stored.unionByName(file_fingerprint(new, lines).join(header, "file_id", "left").withColumn("run", F.lit(run)))


def duplicate_files(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Groups of export files with identical bytes: hash, count, ids and paths (by id)."""
    prints = file_fingerprint(export_files, export_lines).join(
        export_files.select("file_id", "file_path"), "file_id")
    grouped = prints.groupBy("file_hash").agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.array_sort(F.collect_list(F.struct("file_id", "file_path"))).alias("files"))
    return (grouped.where(F.col("n_files") >= 2)
            .select("file_hash", "n_files", F.col("files.file_id").alias("file_ids"),
                    F.col("files.file_path").alias("paths")))


# DuckDB statement of file_fingerprint: each file's lines joined with line feeds, hashed.
FILE_FINGERPRINT_SQL = """
SELECT f.file_id,
       sha256(COALESCE(string_agg(l.line || chr(10), '' ORDER BY l.line_no), '')) AS file_hash,
       CAST(COUNT(l.line_no) AS BIGINT) AS line_count
FROM export_files f LEFT JOIN export_lines l ON l.file_id = f.file_id
GROUP BY f.file_id
"""

# DuckDB statement of duplicate_files over the fingerprint above.
DUPLICATE_FILES_SQL = """
WITH fp AS (""" + FILE_FINGERPRINT_SQL + """)
SELECT fp.file_hash, CAST(COUNT(*) AS INTEGER) AS n_files, list(fp.file_id ORDER BY fp.file_id) AS file_ids,
       list(f.file_path ORDER BY fp.file_id) AS paths
FROM fp JOIN export_files f ON f.file_id = fp.file_id
GROUP BY fp.file_hash HAVING COUNT(*) >= 2
"""
