"""The index of ticket months: loads find re-sent tickets in their own months and read no other."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.history import WarehouseHistory, fact_changelog
from tillstar.plans.loader import WarehouseLoader

from .conftest import data_dir


@pytest.fixture(scope="module")
def loader(spark):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), uuid.uuid4().hex)
    loader = WarehouseLoader(spark, data_dir("sf0.001"), folder)
    loader.load(batches=[1])
    loader.load(batches=list(range(2, 22)), per_run=10)
    return loader


def _rows(index):
    return {(r["batch_id"], r["ticket"], tuple(r["months"]), r["is_first"]) for r in index.collect()}


def test_index_matches_the_fact(loader, monkeypatch):
    stored = loader.ticket_index()
    firsts = stored.where("is_first")
    assert firsts.count() == firsts.select("ticket").distinct().count() == stored.select("ticket").distinct().count()
    known, exists = _rows(stored), loader.store.exists
    monkeypatch.setattr(loader.store, "exists", lambda path: "ticket_months" not in path and exists(path))
    assert _rows(loader.ticket_index()) == known  # a warehouse stored before there was an index


def test_scan_reads_only_months_of_the_tickets(spark, loader):
    fact = loader.store.read("fact_sales")
    some = fact.where("month IN (202203, 202311)").select("ticket").distinct()
    months = loader.stored_months(some)
    assert {202203, 202311} <= set(months) and len(months) < fact.select("month").distinct().count()
    lines = loader.stored_lines(some)
    filters = lines._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("\n")[0]
    assert "month" in filters and "202203" in filters and "202212" not in filters
    assert lines.join(some, "ticket", "left_semi").count() == fact.join(some, "ticket", "left_semi").count()
    assert loader.stored_months(some.where("false")) == []


def test_stored_log_equals_the_history(spark, loader):
    expected = fact_changelog(jobs.history(spark, data_dir("sf0.001")), log_absent=True).where("batch_id <= 21")
    columns = ["batch_id", "ticket", "change_type", "changed_at", "old_hash", "new_hash"]
    log, expected = loader.store.read("fact_changelog").select(columns), expected.select(columns)
    assert log.exceptAll(expected).isEmpty() and expected.exceptAll(log).isEmpty()
    assert log.where(F.col("change_type") == "DELETE").count() > 0


def test_a_run_counts_its_changes_once(loader, monkeypatch):
    """Its report, the number of stored tickets and the run log share the counts."""
    calls, counts = [], WarehouseHistory.cdc_counts
    monkeypatch.setattr(WarehouseHistory, "cdc_counts", lambda self: calls.append(1) or counts(self))
    loader._compute([22])
    assert len(calls) == 1
