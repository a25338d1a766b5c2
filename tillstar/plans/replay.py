"""Re-applying every delta delivery right after it was loaded, in one set-based history.

A repeated delivery must leave the warehouse unchanged. Rather than loading the
sequence once per delivery, the deliveries are interleaved with their own
repeats: delivery ``b`` becomes ``2b - 1`` and its repeat ``2b``, so the repeat of
``b`` meets exactly the warehouse as it stood after ``b`` (every rule orders
deliveries by id and never assumes consecutive ids). One history over the
interleaved sequence then yields, for every repeat at once, the versions it
opens, the fact lines it inserts, updates or appends, the key-map entries it
changes and the change-log rows it writes.

The run dates of the interleaved ids are not the deliveries' run dates; none of
the counted effects depends on them (version changes compare attributes, fact
changes compare hashes of the measures, key maps and survivors follow delivery
order), so only counts are reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feeds import CLEANED_FEEDS
from .clean import CleanBatches
from .history import WarehouseHistory, fact_changelog


def interleaved(feeds: dict[str, DataFrame], initial_batch: int = 1) -> dict[str, DataFrame]:
    """Each delivery ``b`` as ``2b - 1``, each delivery after the initial one repeated as ``2b``
    (the cleaned feeds, read from ``feeds`` by name)."""
    out = {}
    for name in CLEANED_FEEDS:
        df = feeds[name]
        first = df.withColumn("batch_id", F.col("batch_id") * 2 - 1)
        again = df.where(F.col("batch_id") > initial_batch).withColumn("batch_id", F.col("batch_id") * 2)
        out[name] = first.unionByName(again)
    return out


def interleaved_history(sequence: dict[str, DataFrame], initial_batch: int = 1) -> WarehouseHistory:
    return WarehouseHistory(CleanBatches(sequence), 2 * initial_batch - 1)


def _per_repeat(df: DataFrame, name: str) -> DataFrame:
    return (df.where(F.col("batch_id") % 2 == 0)
            .groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias(name)))


def replay_effects(feeds: dict[str, DataFrame], initial_batch: int = 1) -> DataFrame:
    """Per delta delivery: what repeating it right after its load would change (all zero
    for an idempotent load) and the rows its repeat would report as processed."""
    return repeat_effects(interleaved(feeds, initial_batch), initial_batch)


def repeat_effects(sequence: dict[str, DataFrame], initial_batch: int = 1) -> DataFrame:
    """The effects of every even delivery ``2b`` of an interleaved ``sequence``, per ``b``."""
    h = interleaved_history(sequence, initial_batch)
    opened = reduce(DataFrame.unionByName, [
        h.actions(dim).where(F.col("action").isin("insert", "open")).select("batch_id")
        for dim in ("store", "product", "customer")])
    changed_lines = h.delta_classified().where(F.col("action").isin("insert", "update", "append"))
    # Per source id, at most one entry per delivery: the window is bounded by the calendar.
    w = Window.partitionBy("source_id").orderBy("batch_id")
    keymap = reduce(DataFrame.unionByName, [
        e.withColumn("_prev", F.lag("business_key").over(w))
         .withColumn("_had", F.lag("batch_id").over(w).isNotNull())
         .where(~F.col("_had") | ~F.col("business_key").eqNullSafe(F.col("_prev")))
         .select("batch_id")
        for e in h.key_map_entries.values()])
    log = fact_changelog(h).select("batch_id")
    processed = h.cdc_counts().select("batch_id", "rows_processed")
    repeats = h.delta_batches().where(F.col("batch_id") % 2 == 0)
    out = repeats
    for name, part in (("versions_opened", opened), ("fact_rows_changed", changed_lines),
                       ("keymap_rows_changed", keymap), ("changelog_rows", log)):
        out = out.join(_per_repeat(part, name), "batch_id", "left")
    out = out.join(processed, "batch_id", "left")
    counts = ["versions_opened", "fact_rows_changed", "keymap_rows_changed", "changelog_rows",
              "rows_processed"]
    return out.select((F.col("batch_id") / 2).cast("long").alias("batch_id"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
