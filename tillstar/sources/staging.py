"""Staging: land every delivered feed unchanged, as text, and report what was landed.

Deliveries arrive as CSV files (one per feed) or as tables of delivered rows. The
staging layer keeps every value exactly as delivered (all columns text, nulls and
blanks untouched, no row dropped or deduplicated) in one table per feed,
partitioned by delivery, so a later step can re-read any delivery on its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FEED_NAMES, feed_columns, staging_schema

LOADED, SKIPPED, FAILED = "loaded", "skipped", "failed"


def as_staged(df: DataFrame, feed: str) -> DataFrame:
    """A delivered feed with every feed column as text (values unchanged)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in feed_columns(feed)],
                     "batch_id", "landed_at")


def stage_feeds(spark: SparkSession, read: Callable[[str], DataFrame], staging_root: str) -> DataFrame:
    """Write one staging table per feed, partitioned by delivery, and report per
    (delivery, feed) the rows landed: 'loaded' when some, 'skipped' when none,
    'failed' when the feed could not be read or written (the others carry on).
    ``read`` opens the delivered feed of a given name.
    """
    outcomes = []
    for feed in FEED_NAMES:
        path = os.path.join(staging_root, f"stg_{feed}")
        try:
            staged = as_staged(read(feed), feed)
            # Rebalance on the delivery: few files per delivery, while AQE splits a
            # delivery larger than the advisory size (the initial extract holds about
            # half of all sales) over several writers instead of one task.
            (staged.hint("rebalance", "batch_id").write.mode("overwrite")
             .partitionBy("batch_id").parquet(path))
            counts = (spark.read.schema(staging_schema(feed)).parquet(path)
                      .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("feed", F.lit(feed)).withColumn("_failed", F.lit(False)))
        except Exception:  # a broken feed is reported, the others still land
            counts = spark.createDataFrame([(feed,)], "feed string").select(
                F.lit(None).cast("long").alias("batch_id"), F.lit(0).cast("long").alias("rows"),
                "feed", F.lit(True).alias("_failed"))
        outcomes.append(counts)
    landed = outcomes[0]
    for o in outcomes[1:]:
        landed = landed.unionByName(o)
    batches = landed.where(F.col("batch_id").isNotNull()).select("batch_id").distinct()
    failed = landed.where("_failed").select("feed").distinct().withColumn("_f", F.lit(True))
    grid = batches.select("batch_id", F.explode(F.array(*[F.lit(f) for f in FEED_NAMES])).alias("feed"))
    out = (grid.join(landed.where(~F.col("_failed")).select("batch_id", "feed", "rows"),
                     ["batch_id", "feed"], "left")
           .join(F.broadcast(failed), "feed", "left"))
    status = (F.when(F.col("_f"), F.lit(FAILED))
              .when(F.coalesce("rows", F.lit(0)) > 0, F.lit(LOADED)).otherwise(F.lit(SKIPPED)))
    return out.select("batch_id", "feed", status.alias("status"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
