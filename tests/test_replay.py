"""Replaying deliveries: zero effects on the feeds, and the check notices a changed repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.replay import interleaved, interleaved_history, repeat_effects
from tillstar.sources.feeds import CLEANED_FEEDS, read_feeds

from .conftest import assert_same_rows, data_dir

COUNTS = ["versions_opened", "fact_rows_changed", "keymap_rows_changed", "changelog_rows", "rows_processed"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_repeating_a_delivery_changes_nothing(spark, dataset):
    root = data_dir(dataset)
    rows = [r.asDict() for r in jobs.replay_loaded_batch(spark, root).collect()]
    deltas = {r[0] for r in jobs.history(spark, root).delta_batches().collect()}
    assert {r["batch_id"] for r in rows} == deltas
    assert all(r[c] == 0 for r in rows for c in COUNTS)


def test_interleaving_keeps_every_original_delivery_result(spark):
    root = data_dir("sf0.001")
    h = interleaved_history(interleaved(read_feeds(spark, root, CLEANED_FEEDS)))
    cols = ["new_tickets", "inserted_lines", "updated_lines", "appended_lines", "rows_processed"]
    got = (h.cdc_counts().where(F.col("batch_id") % 2 == 1)
           .select(((F.col("batch_id") + 1) / 2).cast("long").alias("batch_id"), *cols))
    expected = [r.asDict() for r in jobs.history(spark, root).cdc_counts().select("batch_id", *cols).collect()]
    assert_same_rows(got, expected)


def test_a_changed_repeat_is_reported(spark):
    root = data_dir("sf0.001")
    seq = interleaved(read_feeds(spark, root, CLEANED_FEEDS))
    lines = seq["order_details"]
    target = lines.where((F.col("batch_id") % 2 == 0) & F.col("quantity").rlike("^[1-9][0-9]*\\.0$")).agg(
        F.min("batch_id")).first()[0]
    # Made-up correction: the repeat of one delivery sells one more unit on every whole-unit line.
    bumped = F.when((F.col("batch_id") == target) & F.col("quantity").rlike("^[1-9][0-9]*\\.0$"),
                    (F.col("quantity").cast("double") + 1).cast("string")).otherwise(F.col("quantity"))
    seq = {**seq, "order_details": lines.withColumn("quantity", bumped)}
    effects = {r["batch_id"]: r.asDict() for r in repeat_effects(seq).collect()}
    hit = effects[target // 2]
    assert hit["fact_rows_changed"] > 0 and hit["changelog_rows"] > 0 and hit["rows_processed"] > 0
    assert all(r["fact_rows_changed"] == 0 for b, r in effects.items() if b != target // 2)
