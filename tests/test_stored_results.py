"""What a load leaves in its tables equals the history worked out in one piece."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.loader import WarehouseLoader

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def _same(got, expected) -> None:
    expected = expected.select(got.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_fact_table(spark, root):
    h = jobs.history(spark, root)
    _same(jobs.load_all_batches(spark, root), h.final_fact)
    _same(jobs.initial_load(spark, root), h.fact_rows.where("batch_id = 1"))


@pytest.mark.parametrize("dimension", ["store", "product", "customer"])
def test_dimension_versions(spark, root, dimension):
    _same(getattr(jobs, f"scd2_{dimension}")(spark, root), jobs.history(spark, root).actions(dimension))


def test_key_maps_and_calendar(spark, root):
    h = jobs.history(spark, root)
    latest = [e.groupBy("source_id").agg(F.max_by("business_key", "batch_id").alias("business_key"),
                                         F.max("batch_id").alias("batch_id")).withColumn("map_name", F.lit(m))
              for m, e in h.key_map_entries.items()]
    _same(jobs.key_map_upsert(spark, root), latest[0].unionByName(latest[1]))
    _same(jobs.calendar_extend(spark, root), h.calendar_final())


def test_quarantine_and_reports(spark, root):
    h = jobs.history(spark, root)
    _same(jobs.quarantine_records(spark, root), jobs.clean_layer(spark, root).quarantine())
    report = jobs.incremental_load(spark, root)
    counts = h.cdc_counts().drop("unchanged_lines", "absent_tickets")
    _same(report.drop("status", "versions_opened"), counts)
    opened = sum(h.actions(d).where("action <> 'close'").count() for d in ("store", "product", "customer"))
    assert report.agg(F.sum("versions_opened")).first()[0] == opened
    log = jobs.run_audit(spark, root).orderBy("run_id").collect()
    assert [r["batch_id"] for r in log] == sorted({r["batch_id"] for r in log})
    processed = {r["batch_id"]: r["rows_processed"] for r in counts.collect()}
    assert {r["batch_id"]: r["rows_processed"] for r in log if r["batch_id"] > 1} == processed
    assert log[0]["rows_processed"] == h.fact_rows.where("batch_id = 1").count()


def test_a_failed_load_is_reported_until_it_succeeds(spark):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), uuid.uuid4().hex)
    loader = WarehouseLoader(spark, data_dir("sf0.001"), folder)
    loader.load(batches=[1])
    with pytest.raises(InterruptedError):
        loader.load(batches=[2], stop_after_writes=3)
    failed = loader.load_report().collect()
    assert [(r["batch_id"], r["status"], r["rows_processed"]) for r in failed] == [(2, "ERROR", 0)]
    loader.load(batches=[2])
    done = loader.load_report().first()
    assert done["status"] == "EXITO" and done["rows_processed"] > 0
