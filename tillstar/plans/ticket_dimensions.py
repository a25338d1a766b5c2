"""Employee, payment method and promotion as dimensions of the stored star.

The star's own dimensions come with each line or its store and customer; these three
come with the ticket's header, so all lines of a ticket share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_surrogate_keys, delivered_order, last_row
from ..schemas import feed_columns
from ..sources.warehouse import ParquetWarehouse

UNKNOWN = -1
TICKET_DIMENSIONS = {"employee": "employees", "payment_method": "payment_methods", "promotion": "promotions"}


def add_ticket_dimensions(store: ParquetWarehouse, headers: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Write the three dimensions and a fact table with keys to all seven.

    ``headers`` are valid order headers. A ticket takes its codes from its last header of the
    latest delivery. A code that is null or was never delivered points to the unknown member, -1;
    when a code was delivered makes no difference. Writes ``dim_employee``,
    ``dim_payment_method``, ``dim_promotion`` and ``fact_sales_seven`` beside the star and
    returns the fact by business keys. Lines and amounts are those of ``fact_sales``.
    """
    columns = feed_columns("orders")
    order = F.struct("batch_id", "landed_at", *columns).alias("_order")
    codes = [f"{d}_id" for d in TICKET_DIMENSIONS]
    last = last_row(headers.select("order_id", *codes, order), ["order_id"], "_order").select(F.col("order_id").alias("ticket"), *codes)
    fact = store.read("fact_sales").join(last, "ticket", "left")
    for name, feed in TICKET_DIMENSIONS.items():
        key, *others = feed_columns(feed)
        members = last_row(feeds[feed].select(key, *others, delivered_order([key, *others])), [key]).select(key, *others)
        members = assign_surrogate_keys(members, [key], f"{name}_sk")
        unknown = store.spark.createDataFrame([(UNKNOWN, UNKNOWN)], f"{name}_sk bigint, {key} bigint")
        members.unionByName(unknown, allowMissingColumns=True).write.parquet(store.path(f"dim_{name}"))
        keys = store.spark.read.parquet(store.path(f"dim_{name}")).select(key, f"{name}_sk")
        fact = fact.join(keys, key, "left").drop(key).withColumn(f"{name}_sk", F.coalesce(f"{name}_sk", F.lit(UNKNOWN)))
    fact.hint("rebalance", "month").write.partitionBy("month").parquet(store.path("fact_sales_seven"))
    fact = store.spark.read.parquet(store.path("fact_sales_seven"))
    for name in TICKET_DIMENSIONS:
        fact = fact.join(store.spark.read.parquet(store.path(f"dim_{name}")).select(f"{name}_sk", f"{name}_id"), f"{name}_sk")
    return fact.select("ticket", "line_seq", "date_sk", "store_id", "sku", "customer_code", *codes, "net_amount")
