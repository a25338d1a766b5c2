"""Loading each delivery exactly once, in order, as soon as it has completely landed.

:class:`~tillstar.streaming.arrivals.DeliveryArrivals` tells from the deliveries' manifests
which of them are ready. After each micro-batch the warehouse loader loads the ready ones
that it hasn't loaded yet, so a delivery without stores or categories is loaded in its own
week, and one whose order lines are late waits for them.

Exactly once: the loader skips deliveries whose run-log row says they were
loaded, republishes a run that stopped after staging, and always loads in
delivery order; the stream checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.loader import WarehouseLoader
from ..sources.feeds import CLEANED_FEEDS
from .arrivals import DeliveryArrivals, follow


class DeliveryStream:
    """Watches ``landing`` and loads ready deliveries into the warehouse at ``warehouse_root``."""

    def __init__(self, spark: SparkSession, landing: str, warehouse_root: str):
        self.loader = WarehouseLoader(spark, landing, warehouse_root)
        self.arrivals = DeliveryArrivals(spark, landing, f"{warehouse_root.rstrip('/')}/_loader/arrivals", CLEANED_FEEDS)

    def record(self, micro_batch: DataFrame, epoch: int) -> None:
        """Take in a micro-batch's arrivals and load what is ready."""
        self.arrivals.record(micro_batch, epoch)
        self.load_ready()

    def load_ready(self) -> list[int]:
        """Load, in order, the ready deliveries not loaded yet; returns their numbers."""
        # One number for each delivery: a short list.
        ready = sorted(r[0] for r in self.arrivals.ready().select("batch_id").collect())
        return self.loader.load(batches=ready, per_run=None) if ready else []

    def start(self, checkpoint: str, files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Start watching; ``available_now`` processes what has landed, then stops."""
        return follow(self.arrivals.stream(files_per_trigger), self.record, checkpoint, available_now)
