"""A folder of CSV files as export files, numbered lines and fingerprints.

Spark reads the files in splits at line feeds. The pieces of a file pass
through one task in order, which hashes the raw bytes and numbers the lines,
and holds one piece at a time. That is the task that reads the file, unless the
file is so large that several tasks read it; only then its pieces are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.session import matching_paths, materialize

_BOM = b"\xef\xbb\xbf"
_NUMBERED = "file_name string, line_no int, line string, file_hash string"


class _File:
    """One file while its pieces pass by."""

    def __init__(self, size: int):
        # Spark drops a byte-order mark at the start of a file, which only the file's size shows in the end.
        self.digests = {len(mark): hashlib.sha256(mark) for mark in (b"", _BOM)}
        self.size, self.seen, self.lines = size, 0, 0

    def add(self, piece: bytes) -> list[bytes]:
        """Lines of a piece. Line ends are LF, CRLF and CR."""
        for digest in self.digests.values():
            digest.update(b"\n" + piece if self.seen else piece)
        self.seen += len(piece) + 1
        return piece.removesuffix(b"\r").split(b"\r")

    def hash(self) -> str:
        rest = self.size - (self.seen - 1)      # bytes of the mark, and one for a final line feed
        digest = self.digests[len(_BOM) if rest >= len(_BOM) else 0]
        if rest in (1, len(_BOM) + 1):
            digest.update(b"\n")
        return digest.hexdigest()


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of the pieces, which come sorted by file and place, and one row with the hash after each file."""
    name, file = None, None
    for batch in batches:
        out = []
        for next_name, size, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if next_name != name:
                if file:
                    out.append((name, None, None, file.hash()))
                name, file = next_name, _File(size)
            for line in file.add(piece):
                file.lines += 1
                out.append((name, file.lines, line.decode("utf-8", "replace"), None))
        yield _rows(out)
    if file:
        yield _rows([(name, None, None, file.hash())])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    types = (pa.string(), pa.int32(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file_name", "line_no", "line", "file_hash"])


def _natural(name: str) -> list:
    """Sort key that takes runs of digits as numbers."""
    return [(0, int(part), "") if part.isdigit() else (1, 0, part) for part in re.split("([0-9]+)", name) if part]


def _pieces_in_order(spark: SparkSession, folder: str, pattern: str) -> tuple[DataFrame, DataFrame]:
    """file_name, file_size and value of every piece: those of files that one task reads whole, and those of larger files."""
    pieces = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
              .select("_metadata.file_name", "_metadata.file_size", F.col("value").cast("binary").alias("value"),
                      F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_block_length").alias("length"),
                      F.monotonically_increasing_id().alias("place")))
    whole = F.col("length") == F.col("file_size")
    shuffled = pieces.where(~whole).repartition("file_name").sortWithinPartitions("file_name", "block", "place")
    return tuple(part.select("file_name", "file_size", "value") for part in (pieces.where(whole), shuffled))


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv",
                    requested: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The UTF-8 files of a folder as the tables ``export_files``, ``export_lines`` and stored fingerprints.

    Files are numbered by name, digits in names counting as numbers. A line ends
    at LF, CRLF or CR, also inside quotes; nothing follows a final line end, and
    blank lines count. Hashes are those of the raw bytes. Empty files have no
    lines. ``requested`` may name layouts (file_name, requested_layout). A file
    that only uses CR is read as one piece, which Spark limits to 2 GB.
    """
    paths = {path.rsplit("/", 1)[-1]: path for path in matching_paths(spark, f"{folder.rstrip('/')}/{pattern}")}
    names = sorted((name for name in paths if name[0] not in "._"), key=_natural)
    files = spark.createDataFrame([(i + 1, name, paths[name]) for i, name in enumerate(names)], "file_id long, file_name string, file_path string")
    if requested is None:
        files = files.withColumn("requested_layout", F.lit(None).cast("string"))
    else:
        files = files.join(requested.select("file_name", "requested_layout"), "file_name", "left")
    files = materialize(files.withColumn("received_at", F.localtimestamp()), "csv-files")

    numbered = materialize(reduce(DataFrame.unionByName, (
        pieces.mapInArrow(_number_lines, _NUMBERED) for pieces in _pieces_in_order(spark, folder, pattern))), "csv-lines", compression="zstd")
    known = numbered.join(files.select("file_id", "file_name"), "file_name")
    lines = known.where("line_no IS NOT NULL").select("file_id", "line_no", "line")
    found = known.groupBy("file_id").agg(F.max("file_hash").alias("file_hash"), F.count("line_no").alias("line_count"),
                                         F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    prints = files.select("file_id").join(found, "file_id", "left").select(
        "file_id", F.coalesce("file_hash", F.lit(hashlib.sha256(b"").hexdigest())).alias("file_hash"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"), "header")
    return files, lines, materialize(prints, "csv-fingerprints")


__all__ = ["read_csv_folder"]
