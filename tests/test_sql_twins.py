"""File, layout, audit and streaming jobs against their DuckDB statements."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import assert_same_rows, duck, sf_dir
from kitchenledger.operators import audit as A
from kitchenledger.operators import layouts as L
from kitchenledger.sources import exports as X
from kitchenledger.sources.tables import load_tables
from kitchenledger.streaming import hourly as H


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_jobs(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    assert_same_rows(X.file_fingerprint(t.export_files, t.export_lines).toPandas(),
                     duck(X.FILE_FINGERPRINT_SQL, sf_dir(folder)))
    assert_same_rows(X.duplicate_files(t.export_files, t.export_lines).toPandas(),
                     duck(X.DUPLICATE_FILES_SQL, sf_dir(folder)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layout_and_audit_listings(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    assert_same_rows(L.active_integrations(t.integrations, t.platforms).toPandas(),
                     duck(L.ACTIVE_INTEGRATIONS_SQL, sf_dir(folder)))
    assert_same_rows(A.recent_jobs(t.ingestion_jobs).toPandas(), duck(A.RECENT_JOBS_SQL, sf_dir(folder)))


def test_streaming_hourly_totals_and_restart(spark):
    out = tempfile.mkdtemp(prefix="kl-hourly-")
    path = os.path.join(sf_dir("sf0.01"), "delivery_orders.parquet")
    first = H.run_hourly_orders(spark, path, out).toPandas()
    assert_same_rows(first, duck(H.HOURLY_ORDERS_SQL, sf_dir("sf0.01")))
    again = H.run_hourly_orders(spark, path, out).toPandas()
    assert_same_rows(again, first)
