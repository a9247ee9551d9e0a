"""Layout checks, detection thresholds, dimension upserts and quarantine, on made-up layouts and files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kitchenledger.operators import layouts as L
from kitchenledger.plans import ingest as I
from kitchenledger.sources import exports as X
from kitchenledger.sources.tables import load_tables
from test_ingest import FILES, build_folder

LAYOUT_SCHEMA = ("id bigint, name string, platform_id bigint, field_mapping map<string, struct<target: string, "
                 "type: string, enum_values: array<string>, transform: string, required: boolean, "
                 "default: string>>, tables array<string>, is_active boolean, created_at timestamp_ntz")


def rule(target, type_=None, transform=None, required=None, default=None, enum_values=None):
    return (target, type_, enum_values, transform, required, default)


def layouts(spark, rows):
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def platforms(spark):
    return spark.createDataFrame([(1, "P1", None), (2, "P2", None)], "id bigint, name string, created_at timestamp_ntz")


def test_validate_layouts(spark):
    bad = {"A": rule("restaurant_name"), "B": rule("x", transform="nope"), "C": rule("x", type_="money")}
    good = {"N": rule("restaurant_name"), "O": rule("platform_order_id")}
    df = layouts(spark, [(1, "bad", 9, bad, ["orders", "stock"], True, None), (2, "good", 1, good, ["orders"], True, None)])
    got = {(r.integration_id, r.problem, r.detail) for r in L.validate_layouts(df, platforms(spark)).collect()}
    assert got == {(1, "duplicate_target", "x"), (1, "unknown_transform", "nope"), (1, "unknown_type", "money"),
                   (1, "unknown_table", None), (1, "no_platform", None), (1, "no_order_id", None)}


def test_detection_threshold(spark):
    six = {h: rule(h.lower()) for h in ["H1", "H2", "H3", "H4", "H5", "H6"]}
    ten = {f"K{i}": rule(f"k{i}") for i in range(10)}
    df = layouts(spark, [(1, "six", 1, six, ["ratings"], True, None), (2, "ten", 1, ten, ["orders"], True, None),
                         (3, "off", 1, six, ["ratings"], False, None)])
    # Made-up header lines: 5 of 6, 4 of 6, and exactly 7 of 10 mapped names.
    lines = spark.createDataFrame([(1, 1, "H1,H2,H3,H4,H5,Extra"), (2, 1, "H1,H2,H3,H4"),
                                   (3, 1, ",".join(f"K{i}" for i in range(7)))], "file_id bigint, line_no int, line string")
    files = spark.createDataFrame([(i, f"/f{i}", dt.datetime(2024, 1, 1), None) for i in (1, 2, 3)],
                                  "file_id bigint, file_path string, received_at timestamp_ntz, requested_layout string")
    got = {r.file_id: (r.integration_id, round(r.score, 4)) for r in
           L.detect_integration(files, X.file_headers(lines), df).collect()}
    assert got == {1: (1, round(5 / 6, 4)), 2: (None, round(4 / 6, 4)), 3: (None, 0.7)}


def test_upsert_dimensions_laws(spark):
    current = layouts(spark, [(1, "a", 1, {"N": rule("restaurant_name")}, ["orders"], True, None)])
    p = platforms(spark)
    same_p, same_i = L.upsert_dimensions(p, current)
    assert sorted(map(tuple, same_p.select("id", "name").collect())) == [(1, "P1"), (2, "P2")]
    assert [(r.id, r.name, r.platform_id) for r in same_i.collect()] == [(1, "a", 1)]
    incoming = spark.createDataFrame(
        [("a", "P2", {"M": rule("restaurant_name")}, ["orders"], None), ("b", "P3", {}, ["ratings"], False)],
        "name string, platform_name string, field_mapping map<string, struct<target: string, type: string, "
        "enum_values: array<string>, transform: string, required: boolean, default: string>>, "
        "tables array<string>, is_active boolean")
    once_p, once_i = L.upsert_dimensions(p, current, incoming_layouts=incoming)
    twice_p, twice_i = L.upsert_dimensions(once_p.checkpoint(), once_i.checkpoint(), incoming_layouts=incoming)
    rows = sorted((r.id, r.name, r.platform_id, r.is_active) for r in once_i.collect())
    assert rows == [(1, "a", 2, True), (2, "b", 3, False)]
    assert rows == sorted((r.id, r.name, r.platform_id, r.is_active) for r in twice_i.collect())
    assert sorted(map(tuple, twice_p.select("id", "name").collect())) == [(1, "P1"), (2, "P2"), (3, "P3")]


def test_quarantine_keeps_good_records(spark):
    files = dict(FILES)
    # A made-up order line whose duration has 61 minutes, which the rules reject.
    files[2] = FILES[2] + ["Wok Bar,X1,A9,completed,1,,9.00,1,GBP,2024-04-03 14:00:00,00:61:00,,,,Delivery"]
    t = load_tables(spark, build_folder(spark, files))
    failing = {r.file_id: r.outcome for r in I.load(t).outcomes.collect()}
    assert failing[2] == "failed"
    result = I.load(t, on_error="quarantine")
    held = result.quarantine.collect()
    assert [(r.file_id, r.line_no, list(r.reasons)) for r in held] == [(2, 5, ["value_error"])]
    audit = {r.file_id: (r.status, r.total_rows, r.processed_rows, r.error_rows) for r in result.audit.collect()}
    assert audit[2] == ("completed", 4, 3, 1)
    ids = {r.platform_order_id for r in result.orders.where(F.col("platform_id") == 1).collect()}
    assert ids == {"A1", "A2"}
