"""Row choice, as-of lookups over batches, surrogate keys and key maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

DELIVERED = "_delivered"


def delivered_order(feed_cols: list[str]) -> Column:
    """The ordering the last-row rule uses: landing time, then the delivered values in
    feed order. Struct comparison puts NULL first, so the greatest struct wins."""
    return F.struct(F.col("landed_at"), *[F.col(c) for c in feed_cols]).alias(DELIVERED)


def last_row(df: DataFrame, keys: list[str], order_col: str = DELIVERED) -> DataFrame:
    """One row per key: the row whose ``order_col`` is greatest (exact repeats count once).

    An aggregation, not a window: partial aggregation runs before the shuffle, so a
    key holding a large share of the rows does not land whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others if c != order_col])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_p"))
    return picked.select(*keys, F.col("_p._o").alias(order_col),
                         *[F.col(f"_p.{c}").alias(c) for c in others if c != order_col])


def batch_intervals(entries: DataFrame, key: str, batch_col: str = "batch_id") -> DataFrame:
    """Turn per-(key, batch) entries into validity intervals [from_batch, to_batch).

    The window is partitioned by the key and holds at most one row per delivery for
    it, so its size is bounded by the batch calendar, not by data volume.
    """
    w = Window.partitionBy(key).orderBy("from_batch")
    return (entries.withColumnRenamed(batch_col, "from_batch")
            .withColumn("to_batch", F.lead("from_batch").over(w)))


def as_of_batch_join(df: DataFrame, intervals: DataFrame, key: str,
                     batch_col: str = "batch_id", how: str = "left") -> DataFrame:
    """Attach the interval of ``key`` that covers each row's batch (the latest entry at
    or before it). An equi-join on the key with a range residual on the batch."""
    iv = intervals.withColumnRenamed(key, "_iv_key")
    cond = ((df[key] == iv["_iv_key"]) & (df[batch_col] >= iv["from_batch"])
            & (iv["to_batch"].isNull() | (df[batch_col] < iv["to_batch"])))
    return df.join(iv, cond, how).drop("_iv_key", "from_batch", "to_batch")


def assign_surrogate_keys(df: DataFrame, order_cols: list[str], sk_col: str,
                          start: int | Column = 0, num_partitions: int | None = None
                          ) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in the stated total order.

    A global ``row_number()`` would run in a single task. Instead the rows are
    range-partitioned on the order, sorted and numbered in each partition, and stored
    with these numbers (range bounds are sampled, so the layout must not change between
    the two passes); a tiny per-partition count table supplies the running offsets. The result does not depend on partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = stored(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = local.withColumn("_rn", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this window is over the partition count, not the data.
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(sk_col, (base + F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_pid", "_mid", "_rn", "_off"))
