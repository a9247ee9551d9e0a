"""Which cells each cleaning job takes, and what it makes of them, on one made-up layout and file."""

from __future__ import annotations

import datetime as dt

import pytest

from kitchenledger.operators import records as R
from kitchenledger.schemas import INTEGRATIONS_SCHEMA

# header: (type, enum_values, transform, default), then its cells on three lines
CELLS = {
    "Value": (("number", None, None, None), "£1,234.50", "N/A", ""),
    "Count": (("number", None, None, "7"), "1", "2", ""),
    "Flag": (("boolean", None, None, None), "On", "2", ""),
    "Known": (("boolean", None, None, "yes"), "TRUE", "no", ""),
    "Done?": (("boolean", None, "deliveryPlatform1Boolean", None), "1", "true", ""),
    "Note": ((None, None, None, None), "a b", "x", ""),
    "Kept": ((None, None, "existsOrEmpty", None), "k", "K", ""),
    "Else": ((None, None, "existsOrDefault", None), "e", "E", ""),
    "Fixed": ((None, None, None, "fallback"), "f", "F", ""),
    "Size": (("enum", ["Small", "LARGE", "large"], None, None), "large", "medium", ""),
    "Kind": (("enum", ["Hot"], None, "cold"), "HOT", "warm", ""),
    "When": (("date", None, None, None), "2024-04-03", "3/4/2024 10:00", "soon"),
    "At": (("date", None, "parseDate", None), "03/04/2024 18:05:00", "99/04/2024 18:05:00", ""),
    "Took": (("number", None, "timeToMinutes", None), "1:05", "99999999999999999999:05", "1:75"),
    "How": (("enum", ["Delivery"], "deliveryType", None), "delivery", "drone", ""),
    "Auto": ((None, None, "deliveryPlatform2AcceptStatus", None), "On", "0.856", ""),
}


def at(*parts):
    return dt.datetime(*parts)


EXPECTED = {
    R.clean_numbers: {"Value": [(1234.5,), (None,), (None,)]},
    R.clean_booleans: {"Flag": [(True,), (False,), (False,)], "Known": [(True,), (False,), None], "Done?": [(True,), (False,), (False,)]},
    R.clean_strings: {"Note": [("a b",), ("x",), (None,)], "Kept": [("k",), ("K",), ("",)], "Else": [("e",), ("E",), ("unknown",)]},
    R.clean_enums: {"Size": [("LARGE",), ("medium",), ("",)], "Kind": [("Hot",), ("warm",), ("cold",)]},
    R.clean_timestamps: {"When": [(at(2024, 4, 3),), (at(2024, 3, 4, 10),), (None,)]},
    R.clean_uk_timestamps: {"At": [(at(2024, 4, 3, 18, 5), False), (None, True), (None, False)]},
    R.durations_to_minutes: {"Took": [(65, False), (None, False), (None, True)]},
    R.normalize_delivery_type: {"How": [("DELIVERY",), ("UNKNOWN",), ("UNKNOWN",)]},
}


@pytest.fixture(scope="module")
def batch(spark):
    mapping = {h: (h, c[0][0], c[0][1], c[0][2], None, c[0][3]) for h, c in CELLS.items()}
    layouts = spark.createDataFrame([(9, "made_up", 1, mapping | {"Absent": ("Absent", "number", None, None, None, None)}, ["orders"], True, None)],
                                    INTEGRATIONS_SCHEMA)
    files = spark.createDataFrame([(1, "/in/x.csv", "made_up")], "file_id long, file_path string, requested_layout string")
    lines = [",".join(f'"{row[k]}"' for row in ([h, *c[1:]] for h, c in CELLS.items())) for k in range(4)]
    return R.ExportBatch(files, spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "file_id long, line_no int, line string"),
                         layouts)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_cells(batch, job):
    found = sorted(((r[2], r[1], tuple(r)[3:]) for r in job(batch).collect()), key=lambda r: r[:2])
    assert found == sorted(((header, i + 2, value) for header, values in EXPECTED[job].items() for i, value in enumerate(values) if value is not None),
                           key=lambda r: r[:2])


def test_accept_status_has_no_column(batch):
    rows = R.normalize_accept_status(batch)
    assert rows.columns == ["file_id", "line_no", "value"]
    assert sorted(map(tuple, rows.collect())) == [(1, 2, "accepted"), (1, 3, "86%"), (1, 4, "unknown")]


def test_lines_are_read_once_for_all_layouts(batch):
    plan = R.clean_numbers(batch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_from_arrays") == 1


def test_map_fields(batch):
    rows = {r.line_no: r for r in R.map_fields(batch).collect()}
    assert (rows[2].integration_id, rows[2].platform_id) == (9, 1)
    assert set(rows[2].fields) == {*CELLS, "Absent"} and rows[2].fields["Absent"] is None
    assert {h: rows[4].fields[h] for h in ("Value", "Known", "Else", "Fixed", "Kind", "How")} == {
        "Value": None, "Known": "yes", "Else": "unknown", "Fixed": "fallback", "Kind": "cold", "How": "UNKNOWN"}
