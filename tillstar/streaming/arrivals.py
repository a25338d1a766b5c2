"""Which deliveries are complete, followed while their files land.

A delivery comes with a manifest: how many rows of which feeds it holds. It is complete
once all those rows have landed, and ready to load once every delivery of a lower number
is complete too. A feed that a manifest doesn't name is never waited for, so a delivery
never depends on what a later one brings.

Manifests and feeds are read as one stream. A ledger keeps, for each delivery and feed, the
rows announced and landed so far. Each micro-batch writes the ledger anew under its own
number, starting from the one before, so a micro-batch that is run again after a restart
counts nothing twice. The order in which files land makes no difference, with one condition:
a manifest must land before any manifest or row of a later delivery, else the later delivery
can be ready first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import FEED_NAMES, feed_schema
from ..sources.feeds import feed_path
from ..sources.warehouse import ParquetWarehouse

MANIFEST_SCHEMA = "batch_id bigint, feeds map<string, bigint>"
LEDGER_SCHEMA = "feed string, batch_id bigint, announced bigint, landed bigint, last_landed timestamp_ntz"
READY_SCHEMA = "batch_id bigint, feeds array<string>, rows bigint, completed_at timestamp_ntz, ready_at timestamp_ntz"


def manifest_path(landing: str) -> str:
    return f"{landing.rstrip('/')}/delivery_manifests"


class DeliveryArrivals:
    """Follows the ``feeds`` landing below ``landing``; keeps its ledger and reports below ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, feeds: list[str] | None = None):
        self.spark = spark
        self.landing = landing
        self.feeds = feeds or FEED_NAMES
        self._files = ParquetWarehouse(spark, root)

    def stream(self, files_per_trigger: int | None = None) -> DataFrame:
        """Manifests and landed rows, each as rows announced or landed of a delivery's feed.

        Manifests are small and always read at once, ahead of the files they announce. A feed
        of which nothing has landed yet gets an empty folder, so that it can be watched.
        """
        for path in [manifest_path(self.landing), *[feed_path(self.landing, feed) for feed in self.feeds]]:
            if not self._files.exists(path):
                self._files._mkdirs(path)
        manifests = self.spark.readStream.schema(MANIFEST_SCHEMA).parquet(manifest_path(self.landing))
        parts = [manifests.select("batch_id", F.explode("feeds").alias("feed", "announced"))
                 .where(F.col("feed").isin(self.feeds))
                 .select("feed", "batch_id", "announced", F.lit(0).cast("long").alias("landed"),
                         F.lit(None).cast("timestamp_ntz").alias("last_landed"))]
        for feed in self.feeds:
            reader = self.spark.readStream.schema(feed_schema(feed))
            if files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", files_per_trigger)
            parts.append(reader.parquet(feed_path(self.landing, feed)).select(
                F.lit(feed).alias("feed"), "batch_id", F.lit(0).cast("long").alias("announced"),
                F.lit(1).cast("long").alias("landed"), F.col("landed_at").alias("last_landed")))
        return reduce(DataFrame.unionByName, parts)

    def _epochs(self, table: str) -> list[int]:
        names = self._files._children(self._files.path(table))
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("epoch="))

    def ledger(self, before: int | None = None) -> DataFrame:
        """The ledger after the last micro-batch, or after the last one below ``before``."""
        epochs = [e for e in self._epochs("ledger") if before is None or e < before]
        if not epochs:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self._files.path('ledger')}/epoch={epochs[-1]}")

    def record(self, micro_batch: DataFrame, epoch: int) -> None:
        """Add a micro-batch to the ledger and report the deliveries that it made ready."""
        counted = self.ledger(before=epoch).unionByName(micro_batch).groupBy("feed", "batch_id").agg(
            F.sum("announced").alias("announced"), F.sum("landed").alias("landed"),
            F.max("last_landed").alias("last_landed"))
        counted.coalesce(1).write.mode("overwrite").parquet(f"{self._files.path('ledger')}/epoch={epoch}")
        known = self.reported(before=epoch).select("batch_id")
        (self.ready().join(known, "batch_id", "left_anti").coalesce(1)
         .write.mode("overwrite").parquet(f"{self._files.path('ready')}/epoch={epoch}"))

    def ready(self) -> DataFrame:
        """The deliveries that are complete together with all lower ones.

        ``rows`` counts landed rows, exact repeats included; ``completed_at`` is the latest
        landing time among them and ``ready_at`` the latest among those and all lower
        deliveries'. Rows without a manifest keep their delivery, and all higher ones, waiting.
        """
        complete = (F.col("announced") > 0) & (F.col("landed") >= F.col("announced"))
        deliveries = self.ledger().where("announced > 0 OR landed > 0").groupBy("batch_id").agg(
            F.array_sort(F.collect_list("feed")).alias("feeds"), F.sum("landed").alias("rows"),
            F.max("last_landed").alias("completed_at"), F.bool_and(complete).alias("complete"))
        # One row for each delivery ever made: a short list.
        so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (deliveries.withColumn("ready_at", F.max("completed_at").over(so_far))
                .withColumn("all_complete", F.bool_and("complete").over(so_far)).where("all_complete")
                .select("batch_id", "feeds", "rows", "completed_at", "ready_at"))

    def reported(self, before: int | None = None) -> DataFrame:
        """Every delivery reported ready, once each, as it stood when it became ready."""
        paths = [f"{self._files.path('ready')}/epoch={e}" for e in self._epochs("ready") if before is None or e < before]
        return self.spark.read.schema(READY_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], READY_SCHEMA)

    def start(self, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start following; ``available_now`` takes in what has landed, then stops."""
        return follow(self.stream(files_per_trigger), self.record, checkpoint, available_now)


def follow(stream: DataFrame, record, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``record``, keeping the place in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "5 minutes"}
    return writer.trigger(**trigger).start()
