"""Independent steps of a load run at the same time."""

from __future__ import annotations

import threading

import pytest

from tillstar.plans.loader import WarehouseLoader


def test_tables_of_a_run_are_staged_side_by_side(spark, monkeypatch, tmp_path):
    loader = WarehouseLoader(spark, "", str(tmp_path))
    both_begun = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(loader, "_compute", lambda batches: {"dim_date": None, "dim_store": None})
    monkeypatch.setattr(loader.store, "stage", lambda run, table, df: both_begun.wait())
    with pytest.raises(InterruptedError):
        loader._run([2], stop_after_writes=2)
