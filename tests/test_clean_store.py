"""A star loaded from stored clean tables equals one loaded from the feeds, with its ticket dimensions."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillstar.plans.clean import CleanBatches
from tillstar.plans.loader import WarehouseLoader
from tillstar.plans.ticket_dimensions import add_ticket_dimensions
from tillstar.sources.feeds import CLEANED_FEEDS, read_feeds

from .conftest import data_dir

BATCHES = [1, 2, 3]


@pytest.fixture(scope="module")
def folder(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"clean-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def from_feeds(spark, folder):
    loader = WarehouseLoader(spark, data_dir("sf0.001"), f"{folder}/first")
    loader.load(BATCHES, per_run=None)
    return loader


def test_ticket_dimensions_come_from_the_last_header(spark, from_feeds):
    feeds = read_feeds(spark, data_dir("sf0.001"), batches=None)
    headers = CleanBatches(read_feeds(spark, data_dir("sf0.001"), CLEANED_FEEDS)).orders_assessed.where("is_valid")
    got = add_ticket_dimensions(from_feeds.store, headers, feeds).collect()
    last = {}
    for r in headers.orderBy("batch_id", "landed_at").collect():
        last[r["order_id"]] = r
    known = {r["employee_id"] for r in feeds["employees"].collect()}
    for r in got:
        wanted = last[r["ticket"]]["employee_id"]
        assert r["employee_id"] == (wanted if wanted in known else -1)
    total = from_feeds.store.read("fact_sales").agg(F.count("*"), F.sum("net_amount")).first()
    assert (len(got), sum(r["net_amount"] for r in got)) == tuple(total)
