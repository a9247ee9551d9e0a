"""Load audit on the sample tables: row accounting and skip decisions against plain counts."""

from __future__ import annotations

from conftest import duck, sf_dir
from kitchenledger.plans import ingest as I
from kitchenledger.sources.tables import load_tables


def test_audit_rows_add_up(spark):
    folder = sf_dir("sf0.01")
    result = I.load(load_tables(spark, folder))
    lines = duck("SELECT file_id, COUNT(*) AS n FROM export_lines GROUP BY 1", folder)
    n_lines = dict(zip(lines["file_id"], lines["n"]))
    audit = result.audit.collect()
    assert audit
    for r in audit:
        assert r.total_rows == n_lines[r.file_id] - 1
        assert r.processed_rows + r.error_rows == r.total_rows
        assert r.processed_rows == r.inserted_rows
    outcomes = {r.file_id: r.outcome for r in result.outcomes.collect()}
    for fid in duck("SELECT file_id FROM export_files", folder)["file_id"]:
        assert outcomes[fid] in ("empty", "no_layout", "already_loaded", "copy_in_batch", "completed", "failed")
    copies = duck("SELECT file_id FROM export_files WHERE file_id NOT IN (SELECT file_id FROM export_lines)", folder)
    for fid in copies["file_id"]:
        assert outcomes[fid] == "empty"
    ledger_rows = result.ledger.count()
    completed = sum(1 for v in outcomes.values() if v == "completed")
    assert ledger_rows == duck("SELECT COUNT(*) AS n FROM data_source_files", folder)["n"][0] + completed
