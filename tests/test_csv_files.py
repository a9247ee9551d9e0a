"""Folders of CSV files against reading each file in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kitchenledger import jobs
from kitchenledger.sources.csv_files import _pieces_in_order, read_csv_folder
from test_ingest import FILES, build_folder


def plain_lines(data: bytes) -> list[str]:
    parts = re.split("\r\n|\n|\r", data.removeprefix(b"\xef\xbb\xbf").decode())
    return parts[:-1] if parts[-1] == "" else parts


def test_lines_and_hashes_of_any_bytes(spark, tmp_path):
    rng = random.Random(4)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", "\r", "\n\n", " ", "日"]
    files = {f"f{i}.csv": "".join(rng.choices(tokens, k=rng.randrange(1, 60))).encode() for i in range(40)}
    files |= {"a10.csv": b"", "a9.csv": b"\xef\xbb\xbfx,y\r\n1,2", "a1.csv": b"\n", "b.csv": b"\r", "c.csv": b"\xef\xbb\xbfx\n", "d.csv": b"x" * 5000 + b"\ny"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "_hidden.csv").write_bytes(b"no")
    (tmp_path / "other.txt").write_bytes(b"no")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7")
    try:
        found, lines, prints = read_csv_folder(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    names = {r.file_id: r.file_name for r in found.collect()}
    assert [names[i] for i in sorted(names)][:3] == ["a1.csv", "a9.csv", "a10.csv"] and set(names.values()) == set(files)
    got: dict = {name: {} for name in files}
    for r in lines.collect():
        got[names[r.file_id]][r.line_no] = r.line
    for name, data in files.items():
        assert [got[name][i + 1] for i in range(len(got[name]))] == plain_lines(data), (name, data)
    assert {names[r.file_id]: (r.file_hash, r.line_count) for r in prints.collect()} == {
        name: (hashlib.sha256(data).hexdigest(), len(plain_lines(data))) for name, data in files.items()}


def test_only_files_that_several_tasks_read_are_shuffled(spark, tmp_path):
    (tmp_path / "small.csv").write_bytes(b"a\nb\n")
    (tmp_path / "large.csv").write_bytes(b"some,cells\n" * 5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20")
    try:
        whole, shuffled = _pieces_in_order(spark, str(tmp_path), "*.csv")
        assert [(r.file_name, bytes(r.value)) for r in whole.collect()] == [("small.csv", b"a"), ("small.csv", b"b")]
        assert [r.file_name for r in shuffled.collect()] == ["large.csv"] * 5
        assert "Exchange" not in whole._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_line_ends_do_not_change_what_loads(spark, tmp_path, line_end):
    for file_id, lines in FILES.items():
        (tmp_path / f"{file_id}.csv").write_bytes("".join(line + line_end for line in lines).encode())
    outcomes = jobs.ingest_csv_folder(spark, build_folder(spark), str(tmp_path)).orderBy("file_name").collect()
    assert [(r.file_name, r.integration_id, r.outcome, r.total_rows, r.processed_rows, r.error_rows) for r in outcomes] == [
        ("1.csv", 1, "completed", 3, 2, 1), ("2.csv", 2, "completed", 3, 3, 0), ("3.csv", 3, "completed", 3, 2, 1), ("4.csv", 4, "completed", 2, 2, 0)]


def test_folder_without_files(spark, tmp_path):
    files, lines, prints = read_csv_folder(spark, str(tmp_path), requested=spark.createDataFrame([], "file_name string, requested_layout string"))
    assert (files.count(), lines.count(), prints.where(F.col("file_hash").isNull()).count(), prints.count()) == (0, 0, 0, 0)
