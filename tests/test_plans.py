"""Plan checks: reports stay in the JVM, prune columns at the scan and take top-k before numbering."""

from __future__ import annotations

import re

import pytest

from test_report import CASES
from kitchenledger.operators import records as RC


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_reports_run_without_python(tables, query):
    plan = plan_of(query(tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_before_numbering_and_pruned_scan(tables):
    from kitchenledger.plans import report as R
    df = R.top_restaurants(tables)
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    orders_scan = [line for line in formatted.splitlines()
                   if line.startswith("ReadSchema") and "order_status" in line]
    assert orders_scan and "basket_size" not in orders_scan[0]


def test_record_shaping_stays_in_the_jvm(tables):
    batch = RC.ExportBatch(tables.export_files, tables.export_lines, tables.integrations)
    plan = plan_of(RC.records(batch))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_lines_meet_their_layout_before_they_are_split(tables):
    plan = plan_of(RC.records(RC.ExportBatch(tables.export_files, tables.export_lines, tables.integrations)))
    assert "integration_id" in plan and "Exchange hashpartitioning" not in plan
    assert not re.search(r"Filter [^\n]*integration_id[^\n]*\n[^\n]*Generate", plan)
