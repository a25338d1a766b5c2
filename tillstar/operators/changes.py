"""Differences between deliveries, and between a ticket's header and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import run_date
from ..schemas import feed_columns
from .keys import delivered_order, last_row
from .quality import rule_reason, with_parsed

NEW_RECORD = "NUEVO REGISTRO"
CODES = {"customers": ("customer", "customer_code"), "products": ("product", "sku"), "stores": ("store", "store_name")}


def master_data_changes(rows: DataFrame, feed: str) -> DataFrame:
    """Every attribute that a delivery changed on a customer, product or store.

    An id's last row in a delivery is compared with its last row in the latest earlier
    delivery that has one, column by column, as text without edge spaces; blank is null.
    A change is an 'UPDATE', or 'DEACTIVATE' when the active flag goes from Y to N; an id that was
    never delivered before is one 'INSERT'. The first delivery has no changes. A window
    holds one row of an id for each delivery.
    """
    entity, code = CODES[feed]
    key, *others = feed_columns(feed)
    latest = last_row(rows.select("batch_id", *feed_columns(feed), delivered_order(feed_columns(feed))), ["batch_id", key])
    text = {c: F.nullif(F.trim(F.col(c).cast("string")), F.lit("")) for c in others}
    now = F.array(*(F.struct(F.lit(c).alias("field"), v.alias("value")) for c, v in text.items()))
    before = F.lag("now").over(Window.partitionBy(key).orderBy("batch_id"))
    differences = F.filter(F.zip_with("before", "now", lambda old, new: F.struct(
        new["field"].alias("field"), old["value"].alias("old_value"), new["value"].alias("new_value"))),
        lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    nothing = F.lit(None).cast("string")
    first = F.array(F.struct(F.lit(NEW_RECORD).alias("field"), nothing.alias("old_value"), nothing.alias("new_value")))
    changed = (latest.withColumn("now", now).withColumn("before", before).where("batch_id > 1")
               .withColumn("d", F.explode(F.when(F.col("before").isNull(), first).otherwise(differences))))
    action = (F.when(F.col("before").isNull(), "INSERT")
              .when((F.col("d.field") == "active_flag") & (F.col("d.old_value") == "Y") & (F.col("d.new_value") == "N"), "DEACTIVATE")
              .otherwise("UPDATE"))
    return changed.select("batch_id", F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), F.col(code).alias("entity_code"),
                          run_date("batch_id").alias("effective_date"), action.alias("action"), "d.field", "d.old_value", "d.new_value")


def ticket_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each ticket's header total beside the sum of its lines.

    Rows that fail their value checks are left out. Of a header or line that came
    several times the last row of the latest delivery counts. A ticket with only a header
    or only lines is listed too.
    """

    def latest(rows: DataFrame, feed: str) -> DataFrame:
        columns = feed_columns(feed)
        valid = with_parsed(rows, feed).where(rule_reason(feed).isNull())
        order = F.struct("batch_id", "landed_at", *columns).alias("_order")
        return last_row(valid.select(*columns, F.col("p_net_amount").alias("net"), order), [columns[0]], "_order")

    headers = latest(orders, "orders").select("order_id", F.col("net").alias("header_net"))
    sums = latest(lines, "order_details").groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("net").alias("lines_net"))
    both = headers.join(sums, "order_id", "full").withColumns({
        "lines": F.coalesce("lines", F.lit(0)).cast("long"),
        "lines_net": F.coalesce("lines_net", F.lit(0)).cast("decimal(22,2)")})
    return both.select("order_id", "header_net", "lines", "lines_net",
                       (F.col("header_net") - F.col("lines_net")).cast("decimal(22,2)").alias("difference"))
