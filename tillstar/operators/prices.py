"""What each product sold before and after every change of its list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_from_sk


def price_changes(versions: DataFrame) -> DataFrame:
    """Product versions whose list price differs from the version before: both prices and the day."""
    # At most one version per delivery and product.
    history = Window.partitionBy("sku").orderBy("valid_from", F.col("valid_to").asc_nulls_last(), "start_batch")
    compared = versions.select("sku", F.col("valid_from").alias("changed_on"), F.col("list_price").alias("new_price"),
                               F.lag("list_price").over(history).alias("old_price"),
                               F.row_number().over(history).alias("version_no"))
    return compared.where((F.col("version_no") > 1) & ~F.col("new_price").eqNullSafe(F.col("old_price"))).select(
        "sku", "changed_on", "old_price", "new_price")


def price_change_effect(fact: DataFrame, versions: DataFrame, days: int = 28) -> DataFrame:
    """Quantity and net sales in the ``days`` before each price change and in those that begin with it.

    Sales are summed per product and day before they meet the changes, so a product on many
    lines brings one row for each day. A change without sales shows zeros.
    """
    changes = price_changes(versions)
    daily = fact.groupBy("sku", "date_sk").agg(F.sum("quantity").alias("quantity"), F.sum("net_amount").alias("net"))
    daily = daily.select(F.col("sku").alias("sold_sku"), date_from_sk("date_sk").alias("sold_on"), "quantity", "net")
    near = changes.join(daily, (F.col("sku") == F.col("sold_sku"))
                        & (F.col("sold_on") >= F.date_sub("changed_on", days))
                        & (F.col("sold_on") < F.date_add("changed_on", days)), "left")
    after = F.col("sold_on") >= F.col("changed_on")

    def total(column: str, when, kind: str):
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast(kind)

    return near.groupBy("sku", "changed_on", "old_price", "new_price").agg(
        total("quantity", ~after, "decimal(20,2)").alias("quantity_before"),
        total("quantity", after, "decimal(20,2)").alias("quantity_after"),
        total("net", ~after, "decimal(22,2)").alias("net_before"),
        total("net", after, "decimal(22,2)").alias("net_after"))
