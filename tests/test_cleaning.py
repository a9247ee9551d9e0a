"""Cell rules on made-up value vectors, and the CSV scan against a plain sequential parser."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from kitchenledger.functions import cleaning as C
from kitchenledger.sources import exports as X


def run(spark, values, build):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(build(F.col("c"))).collect()]


def run_checked(spark, values, build):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    checked = build(F.col("c"))
    return [(r[0], r[1]) for r in df.select(checked.value, checked.error).collect()]


def test_clean_number(spark):
    vals = ["£1,234.50", "12,50", "1.2.3", "1e3", "(5.00)", "1-2", ".5", "-", "--5", "N/A", "", "5."]
    assert run(spark, vals, C.clean_number) == [1234.5, 1250.0, 1.2, 13.0, 5.0, 1.0, 0.5, None, None, None,
                                               None, 5.0]


def test_booleans(spark):
    vals = ["On", "TRUE", "1", "yes", ""]
    assert run(spark, vals, C.lenient_boolean) == [True, True, True, False, False]
    assert run(spark, ["1", "true", ""], C.exact_boolean) == [True, False, False]


def test_enum_fold(spark):
    assert run(spark, ["PICKUP", "drone", ""], lambda c: C.fold_enum_literal(c, ["Delivery", "Pickup"])) == [
        "Pickup", "drone", ""]


def test_free_timestamp(spark):
    vals = ["03/04/2024", "2024-03-01T10:00:00+02:00", "13/04/2024", "x", "2024-04-03", "2024-04-03 12:00:00",
            "1/25/2024 0:49", "2024-01-23T19:33:25Z", "2024-02-31", "12:30", ""]
    assert run(spark, vals, C.free_timestamp) == [
        dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 1, 8, 0), None, None, dt.datetime(2024, 4, 3),
        dt.datetime(2024, 4, 3, 12, 0), dt.datetime(2024, 1, 25, 0, 49), dt.datetime(2024, 1, 23, 19, 33, 25),
        None, None, None]


def test_uk_timestamp(spark):
    vals = ["03/04/2024 18:05:00", "03/04/2024 18:05", "31/02/2024 10:00:00", "01/13/2024 10:00:00", "x", ""]
    assert run_checked(spark, vals, C.uk_timestamp) == [
        (dt.datetime(2024, 4, 3, 18, 5), False), (dt.datetime(2024, 3, 4, 18, 5), False),
        (dt.datetime(2024, 3, 2, 10, 0), False), (None, True), (None, True), (None, False)]


def test_clock_time(spark):
    df = spark.createDataFrame([(t,) for t in ["9:05", "25:00", "09:05:00", ""]], "t string")
    day = F.lit(dt.datetime(2024, 4, 3)).cast("timestamp_ntz")
    got = [r[0] for r in df.select(C.add_clock_time(day, F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 4, 3, 9, 5), dt.datetime(2024, 4, 4, 1, 0), None, dt.datetime(2024, 4, 3)]


def test_durations(spark):
    vals = ["5.5", "5.4", "00:05:29", "00:05:30", "5:30", "25:00", "a:b", "12 min", "", "00:60", "1:2:3:4",
            "-1", "N/A"]
    assert run_checked(spark, vals, C.duration_minutes) == [
        (6, False), (5, False), (5, False), (6, False), (330, False), (1500, False), (0, False), (12, False),
        (None, False), (None, True), (None, True), (None, True), (None, True)]


def test_delivery_type_and_accept_status(spark):
    assert run(spark, ["delivery", "Collection", "PICKUP", "drone", ""], C.delivery_type) == [
        "DELIVERY", "COLLECTION", "PICKUP", "UNKNOWN", "UNKNOWN"]
    assert run(spark, ["On", "0.856", "0.285", "1", "85%", "Off", ""], C.accept_status) == [
        "accepted", "86%", "28%", "100%", "8500%", "Off", "unknown"]


def test_split_csv_line_trims_every_cell(spark):
    lines = [line for c in C.EDGE_CHARS for line in (f"{c}a,b c,d", f"a,{c}b c,d", f"a{c},b c,d", f"a,b c{c},d", f"a,b c,{c}d", f"a,b c,d{c}")]
    assert run(spark, lines, C.split_csv_line) == [["a", "b c", "d"]] * len(lines)


def test_split_csv_line(spark):
    lines = ['a,b,c', '', 'a,,b,', '"Fish, Chips",T1,"£1,234.50"', 'Said ""great""', '"Said ""great"""',
             '"a"",b', '""a', '"""x', '"a"b"c', ',', ' x , "y" ', "﻿Partner,\tB "]
    got = run(spark, lines, C.split_csv_line)
    assert got == [["a", "b", "c"], [""], ["a", "", "b", ""], ["Fish, Chips", "T1", "£1,234.50"],
                   ["Said great"], ['Said "great"'], ['a",b'], ["a"], ['"x'], ["abc"], ["", ""], ["x", "y"],
                   ["Partner", "B"]]


# Characters a cell loses at both ends: white space, Unicode spaces and the byte-order mark.
EDGE = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028,
                                 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])


def parse_line(line: str) -> list[str]:
    """Sequential CSV reader: a quote toggles quoting, "" inside quotes is one quote."""
    cells, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    cells.append("".join(cur))
    return [c.strip(EDGE) for c in cells]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_scan_matches_sequential_parser(spark, folder):
    import pandas as pd
    path = os.path.join(sf_dir(folder), "export_lines.parquet")
    lines = pd.read_parquet(path)
    files = spark.read.parquet(os.path.join(sf_dir(folder), "export_files.parquet"))
    expected = set()
    for fid, group in lines.groupby("file_id"):
        group = group.sort_values("line_no")
        header = group[group["line_no"] == 1]
        if header.empty:
            continue
        names = parse_line(header["line"].iloc[0])
        for no, text in zip(group["line_no"], group["line"]):
            if no == 1:
                continue
            cells = parse_line(text)
            row = {}
            for i, name in enumerate(names):
                row[name] = cells[i] if i < len(cells) else ""
            for name, cell in row.items():
                expected.add((int(fid), int(no), name, cell))
    scanned = X.csv_scan(files, spark.read.parquet(path)).collect()
    got = {(r.file_id, r.line_no, r.column, r.cell) for r in scanned}
    assert len(scanned) == len(got)
    assert got == expected


def test_endless_durations_do_not_stop_a_job(spark):
    frame = spark.createDataFrame([("999999999999999999:00",), ("1:30",)], "c string")
    assert [r.v.value for r in frame.select(C.duration_struct(F.col("c")).alias("v")).collect()] == [None, 90]


def test_usual_spellings_are_read_like_others_of_the_same_value(spark):
    cases = [(C.PLAIN_NUMBER, C.clean_number, "12.50", "£12.50"), (C.PLAIN_ISO, C.free_timestamp, "2024-02-29T10:05:09Z", "2024-02-29T10:05:09+00:00"),
             (C.PLAIN_US, C.free_timestamp, "2/29/2024 9:05", "02/29/2024 09:05:00"), (C.PLAIN_CLOCK, C.duration_struct, "01:07:30", "1:7:30"),
             (C.PLAIN_UK, C.uk_timestamp_struct, "05/10/2024 03:36:17", "5/10/2024 3:36:17"), (C.PLAIN_MINUTES, C.duration_struct, "4.5", "+4.5")]
    for pattern, rule, usual, other in cases:
        cells = spark.createDataFrame([(usual,), (other,)], "c string")
        (plain, value), (full, same) = cells.select(F.col("c").rlike(pattern), rule(F.col("c"))).collect()
        assert (plain, full) == (True, False) and value == same is not None


def test_files_are_hashed_across_batches_and_copied_lines_once(spark):
    """Made-up files, read two lines at a time; one line is there twice."""
    texts = {1: ["a", "", "é,b", "c", "d"], 2: ["x"], 3: ["y", "z"]}
    rows = [(f, n + 1, line) for f, lines in texts.items() for n, line in enumerate(lines)] + [(1, 4, "c")]
    files = spark.createDataFrame([(f,) for f in (1, 2, 3, 4)], "file_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = X.file_fingerprint(files, spark.createDataFrame(rows, "file_id long, line_no int, line string").coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in got} == {(f, hashlib.sha256("".join(t + "\n" for t in texts.get(f, [])).encode()).hexdigest(), len(texts.get(f, [])))
                                       for f in (1, 2, 3, 4)}


def test_lines_in_any_order_give_the_hash_of_the_file_and_travel_compressed(spark):
    """Made-up files with long lines; the lines lie in order, mixed over all partitions, or overlap in copied stretches."""
    texts = {f: [f"{n},restaurant é {n % 7},order {n * f}" * 3 for n in range(1, 400)] for f in (1, 2)}
    rows = [(f, n + 1, line) for f, lines in texts.items() for n, line in enumerate(lines)]
    files = spark.createDataFrame([(f,) for f in texts], "file_id long")
    lines = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    expected = {(f, hashlib.sha256("".join(t + "\n" for t in ls).encode()).hexdigest(), len(ls)) for f, ls in texts.items()}
    overlapping = lines.where("line_no < 250").coalesce(1).unionByName(lines.where("line_no > 100").coalesce(1)).unionByName(lines.where("line_no = 120"))
    for given in (lines.coalesce(1), lines.repartition(5, "line"), overlapping):
        assert {tuple(r) for r in X.file_fingerprint(files, given).collect()} == expected
    runs = lines.coalesce(1).mapInArrow(X._pack_runs, X.RUNS_DDL).collect()
    assert len(runs) == 2 and sum(len(r.packed) for r in runs) < sum(len(line) for _, _, line in rows) / 4
