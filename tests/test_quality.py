"""Constraint checks on made-up shaped records, and the one-pass check against the two-pass one."""

from __future__ import annotations

import datetime as dt

from conftest import sf_dir
from kitchenledger.operators import quality as Q
from kitchenledger.operators import records as RC
from kitchenledger.sources.tables import load_tables

ORDER_COLS = ("file_id bigint, line_no int, platform_order_id string, restaurant_name string, "
              "restaurant_external_id string, order_value double, basket_size double, discount_amount double, "
              "restaurant_wait_time_minutes int, total_delivery_time_minutes int, courier_wait_time_minutes int, "
              "prep_time_minutes int, currency_code string, auto_accept_status string")
RATING_COLS = ("file_id bigint, line_no int, platform_order_id string, restaurant_name string, "
               "restaurant_external_id string, rating_value double")


def test_rules(spark):
    base = ["O", "R", None, 10.0, 1.0, 0.0, 1, 1, 1, 1, "GBP", None]
    cases = {
        1: {"order_value": -1.0}, 2: {"order_value": 100000000.0}, 3: {"basket_size": 0.0},
        4: {"basket_size": 2.5}, 5: {"currency_code": "EURO"}, 6: {"order_value": 0.0},
        7: {"order_value": None, "basket_size": None, "discount_amount": None}, 8: {"prep_time_minutes": -3},
        9: {"order_value": 99999999.995}, 10: {"order_value": 99999999.994},
        11: {"order_value": 1e30}, 12: {"discount_amount": -1e300},
    }
    names = [c.split()[0] for c in ORDER_COLS.split(", ")][2:]
    rows = []
    for line, change in cases.items():
        vals = dict(zip(names, base))
        vals.update(change)
        rows.append((1, line, *[vals[n] for n in names]))
    orders = spark.createDataFrame(rows, ORDER_COLS)
    ratings = spark.createDataFrame([(2, 1, "O", "R", None, 5.01), (2, 2, "O", "R", None, 5.004)], RATING_COLS)
    got = {(r.source, r.line_no, r.rule) for r in Q.check_constraints(orders, ratings).collect()}
    assert got == {("orders", 1, "order_value_range"), ("orders", 2, "order_value_range"),
                   ("orders", 3, "basket_size_range"), ("orders", 4, "basket_size_range"),
                   ("orders", 5, "currency_length"), ("orders", 8, "duration_range"),
                   ("orders", 9, "order_value_range"), ("orders", 11, "order_value_range"),
                   ("orders", 12, "discount_range"), ("ratings", 1, "rating_range")}


def test_one_pass_equals_two_pass(spark):
    t = load_tables(spark, sf_dir("sf0.01"))
    recs = RC.records(RC.ExportBatch(t.export_files, t.export_lines, t.integrations)).checkpoint()
    one = set(map(tuple, Q.record_violations(recs).collect()))
    two = set(map(tuple, Q.check_constraints(RC.order_records(recs), RC.rating_records(recs)).collect()))
    assert one == two
    assert len(one) > 0


def test_late_orders_match_plain_arithmetic(spark):
    import datetime as dt

    t = load_tables(spark, sf_dir("sf0.01"))
    orders = RC.project_orders(RC.ExportBatch(t.export_files, t.export_lines, t.integrations))
    received = {r.file_id: r.received_at for r in t.export_files.collect()}
    want = set()
    for r in orders.select("file_id", "line_no", "order_datetime").collect():
        if r.order_datetime is None:
            continue
        got_at = received[r.file_id]
        if r.order_datetime < got_at - dt.timedelta(days=30):
            want.add((r.file_id, r.line_no, (got_at - r.order_datetime).days))
    got = {(r.file_id, r.line_no, r.days_late) for r in Q.late_orders(orders, t.export_files).collect()}
    assert got == want and len(want) > 0


def test_file_arrival_lag(spark):
    """Made-up files of one platform that arrive 1, 2 and 4 days after their newest order; one order is from the future."""
    arrived = dt.datetime(2024, 4, 10)
    files = spark.createDataFrame([(i, arrived) for i in range(1, 5)], "file_id bigint, received_at timestamp_ntz")
    days = [(1, 1), (1, 3), (2, 2), (3, 4), (3, -1), (4, None)]
    orders = spark.createDataFrame([(f, 1, None if d is None else arrived - dt.timedelta(days=d)) for f, d in days],
                                   "file_id bigint, platform_id bigint, order_datetime timestamp_ntz")
    assert [tuple(r) for r in Q.file_arrival_lag(orders, files).collect()] == [(1, 3, 1.0, 2.0, 4.0, 4.0, 1)]
