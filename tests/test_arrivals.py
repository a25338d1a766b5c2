"""Deliveries become ready, and are loaded, once what their manifests announce has landed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillstar.sources.feeds import feed_path, read_feed
from tillstar.streaming.arrivals import MANIFEST_SCHEMA, DeliveryArrivals, manifest_path
from tillstar.streaming.batches import DeliveryStream

from .conftest import data_dir


class Landing:
    """A landing area that receives parts of a feed store."""

    def __init__(self, spark, source: str, path: str):
        self.spark, self.source, self.path = spark, source, path

    def manifest(self, batch: int, feeds: list[str]) -> None:
        counts = {f: read_feed(self.spark, self.source, f, [batch]).count() for f in feeds}
        self.spark.createDataFrame([(batch, {f: n for f, n in counts.items() if n})], MANIFEST_SCHEMA).write.mode(
            "append").parquet(manifest_path(self.path))

    def rows(self, batch: int, feeds: list[str], part: str = "true") -> None:
        for feed in feeds:
            read_feed(self.spark, self.source, feed, [batch]).where(part).write.mode("append").parquet(
                feed_path(self.path, feed))


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def _reported(arrivals: DeliveryArrivals, checkpoint: str) -> list[int]:
    arrivals.start(checkpoint, files_per_trigger=1).awaitTermination()
    return sorted(r["batch_id"] for r in arrivals.reported().collect())


def test_a_delivery_waits_for_its_own_rows_only(spark, folder):
    land = Landing(spark, data_dir("sf0.001"), f"{folder}/landing")
    feeds = ["orders", "order_details", "stores"]
    checkpoint = f"{folder}/checkpoint"

    def reported() -> list[int]:  # a new object each time, as after a restart
        return _reported(DeliveryArrivals(spark, land.path, f"{folder}/state", feeds), checkpoint)

    for batch in (1, 2, 3):
        land.manifest(batch, feeds)
    assert "stores" not in DeliveryArrivals(spark, land.path, f"{folder}/none", feeds).spark.read.parquet(
        manifest_path(land.path)).where("batch_id = 2").first()["feeds"]
    assert reported() == []
    land.rows(1, feeds)
    assert reported() == [1]
    land.rows(3, feeds)  # whole, but ahead of delivery 2
    land.rows(2, ["orders"])
    land.rows(2, ["order_details"], "order_detail_id % 2 = 0")
    assert reported() == [1]
    land.rows(2, ["order_details"], "order_detail_id % 2 <> 0")
    assert reported() == [1, 2, 3]
    assert reported() == [1, 2, 3]


def test_a_micro_batch_taken_in_twice_counts_once(spark, folder):
    arrivals = DeliveryArrivals(spark, f"{folder}/landing", f"{folder}/state", ["orders"])
    columns = "feed string, batch_id long, announced long, landed long, last_landed timestamp_ntz"
    announced = spark.createDataFrame([("orders", 1, 2, 0, None)], columns)
    one_row = spark.createDataFrame([("orders", 1, 0, 1, None)], columns)
    arrivals.record(announced, 0)
    for _ in range(3):
        arrivals.record(one_row, 1)
    assert arrivals.reported().count() == 0
    for _ in range(2):
        arrivals.record(one_row, 2)
    assert [(r["batch_id"], r["rows"]) for r in arrivals.reported().collect()] == [(1, 2)]


def test_rows_without_a_manifest_hold_later_deliveries_back(spark, folder):
    arrivals = DeliveryArrivals(spark, f"{folder}/landing", f"{folder}/state", ["orders"])
    columns = "feed string, batch_id long, announced long, landed long, last_landed timestamp_ntz"
    arrivals.record(spark.createDataFrame([("orders", 1, 0, 5, None), ("orders", 2, 3, 3, None)], columns), 0)
    assert arrivals.ready().count() == 0


def test_the_warehouse_takes_each_delivery_in_its_own_week(spark, folder):
    source = data_dir("sf0.001")
    land = Landing(spark, source, f"{folder}/landing")
    feeds = ["customers", "products", "stores", "categories", "orders", "order_details"]
    warehouse = os.path.join(folder, "warehouse")

    def loaded() -> set[int]:
        stream = DeliveryStream(spark, land.path, warehouse)
        stream.start(f"{folder}/checkpoint").awaitTermination()
        return stream.loader.logged_batches()

    for batch in (1, 2):
        land.manifest(batch, feeds)
    land.rows(1, feeds)
    land.rows(2, [f for f in feeds if f != "order_details"])
    assert loaded() == {1}
    land.rows(2, ["order_details"])
    assert loaded() == {1, 2}
    stream = DeliveryStream(spark, land.path, warehouse)
    tickets = stream.loader.store.read("fact_sales").where(F.col("origin_batch") == 2).select("ticket").distinct()
    sold = read_feed(spark, source, "orders", [2]).select(F.col("order_id").alias("ticket"))
    assert tickets.count() > 0 and tickets.join(sold, "ticket", "left_anti").isEmpty()
