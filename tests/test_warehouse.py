"""The stored warehouse: constraint checks, reset, and restart after an interrupted run."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from tillstar import jobs
from tillstar.operators.constraints import check_warehouse
from tillstar.plans.loader import WarehouseLoader
from tillstar.sources.warehouse import STORE_SCHEMAS

from .conftest import data_dir


def _fresh(spark, name: str) -> str:
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_loaded_warehouse_keeps_its_guarantees(spark, root):
    rows = jobs.constraint_violations(spark, root).collect()
    assert len(rows) == 24
    assert {(r["table_name"], r["rule"]): r["violations"] for r in rows if r["violations"]} == {}


def test_constraint_checks_count_planted_violations(spark):
    # Made-up warehouse rows, each breaking one guarantee on purpose.
    d = dt.date
    tables = {t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_SCHEMAS}
    store = STORE_SCHEMAS["dim_store"]
    tables["dim_store"] = spark.createDataFrame([
        (1, 10, Decimal("5"), "A", "P", d(2020, 1, 1), d(2021, 1, 1), False, 1, 2, None),
        (2, 10, Decimal("6"), "A", "P", d(2020, 6, 1), None, True, 2, None, None),
        (2, 11, Decimal("6"), None, "P", d(2020, 6, 1), None, True, 2, None, None),
        (3, 12, Decimal("6"), "B", "P", d(2020, 6, 1), d(2020, 7, 1), False, 2, 3, None),
    ], store)
    fact = STORE_SCHEMAS["fact_sales"]
    tables["fact_sales"] = spark.createDataFrame([
        (1, 20240101, 1, 5, 7, 100, 1, Decimal("0"), Decimal("1"), Decimal("1"), Decimal("0"),
         Decimal("1"), dt.datetime(2024, 1, 2), "h", 202401, 10, "s", "c", None, None, None, 1, 0, 10, 5, 7),
    ], fact)
    tables["fact_changelog"] = spark.createDataFrame([
        (1, 2, 100, "MERGE", dt.datetime(2024, 1, 9), None, "h", "job", None)],
        STORE_SCHEMAS["fact_changelog"])
    got = {(r["table_name"], r["rule"]): r["violations"]
           for r in check_warehouse(lambda t: tables[t]).collect()}
    bad = {k: v for k, v in got.items() if v}
    assert bad == {
        ("dim_store", "not_null"): 1,
        ("dim_store", "unique_sk"): 2,
        ("dim_store", "no_overlap"): 1,
        ("dim_store", "one_current_version"): 1,
        ("fact_sales", "quantity_positive"): 1,
        ("fact_sales", "fk_date"): 1,
        ("fact_sales", "fk_product"): 1,
        ("fact_sales", "fk_customer"): 1,
        ("fact_changelog", "change_type_domain"): 1,
    }


def test_reset_of_a_new_warehouse_creates_every_table(spark, root):
    loader = WarehouseLoader(spark, root, _fresh(spark, "new"))
    counts = {r["table_name"]: r["rows"] for r in loader.reset().collect()}
    assert counts == dict.fromkeys(["dim_date", "dim_store", "dim_product", "dim_customer",
                                    "fact_sales", "customer_key_map", "product_key_map",
                                    "fact_changelog", "run_log"], 0)


def test_reset_keeps_logs_and_a_reload_gives_the_same_fact(spark, root):
    loader = WarehouseLoader(spark, root, _fresh(spark, "reset"))
    loader.load(per_run=None)
    logs = {t: loader.store.read(t).count() for t in ["fact_changelog", "run_log"]}
    first = {r["table_name"]: r["rows"] for r in loader.reset().collect()}
    second = {r["table_name"]: r["rows"] for r in loader.reset().collect()}
    assert first == second
    assert {t: first[t] for t in logs} == logs
    assert all(v == 0 for t, v in first.items() if t not in logs)
    loader.load(per_run=None)
    expected = jobs.load_all_batches(spark, root)
    got = loader.fact_by_business_keys()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.mark.parametrize("stop_after_writes", [2, 15])
def test_restart_finishes_like_an_uninterrupted_load(spark, root, stop_after_writes):
    loader = WarehouseLoader(spark, root, _fresh(spark, "restart"))
    deliveries = loader.delivered_batches()
    loader.load(batches=[1])
    per_run = len(deliveries) // 2
    with pytest.raises(InterruptedError):
        loader.load(per_run=per_run, stop_after_writes=stop_after_writes)
    loader.load(per_run=per_run)
    expected = jobs.load_all_batches(spark, root)
    got = loader.fact_by_business_keys()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    log = [r.asDict() for r in loader.store.read("run_log").collect()]
    assert Counter(r["status"] for r in log) == Counter({"EXITO": len(deliveries), "ERROR": 1})
    assert sorted(r["batch_id"] for r in log if r["status"] == "EXITO") == deliveries
    changes = loader.store.read("fact_changelog")
    assert changes.select("change_id").distinct().count() == changes.count()
    assert changes.count() == jobs.fact_changelog(spark, root).count()
    stats = loader.store.read("fact_stats").first()
    assert stats["stored_tickets"] == loader.store.read("fact_sales").select("ticket").distinct().count()


def test_running_ticket_count_matches_the_fact(spark, root):
    loader = jobs.loaded_warehouse(spark, root)
    stats = loader.store.read("fact_stats").collect()
    assert len(stats) == 1
    assert stats[0]["stored_tickets"] == loader.store.read("fact_sales").select("ticket").distinct().count()
