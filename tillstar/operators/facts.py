"""Fact rows: joining lines to headers, translating keys and resolving dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import END_OF_TIME, date_sk
from ..functions.hashing import gross_amount, row_hash
from .keys import as_of_batch_join

DIMENSION_KEYS = {"store": "store_id", "product": "sku", "customer": "customer_code"}
# The fact's columns for the ids a line was delivered with, known or not.
DELIVERED_IDS = {"store": "delivered_store_id", "product": "delivered_product_id", "customer": "delivered_customer_id"}
UNKNOWN_KEYS = {"store": -1, "product": "N/A", "customer": "N/A"}


def order_line_join(clean_lines: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Lines paired with their header of the same delivery; orphans and undated headers drop.

    An exactly repeated header doubles its lines, as an inner join does.
    """
    lines = clean_lines.select("batch_id", "order_id", "order_detail_id", "product_id",
                               "quantity", "unit_price", "discount_amount", "net_amount")
    return lines.join(dated_headers(clean_orders), ["batch_id", "order_id"])


def dated_headers(clean_orders: DataFrame) -> DataFrame:
    """The headers that sales can have, with what their lines need of them and any added columns."""
    return clean_orders.where(F.col("order_date").isNotNull()).drop("net_amount", "loaded_at")


def mark_sent_again(headers: DataFrame, stored_tickets: DataFrame | None = None) -> DataFrame:
    """Add ``sent_again``: whether the ticket came in several deliveries or is stored already."""
    of_ticket = Window.partitionBy("order_id")
    again = F.min("batch_id").over(of_ticket) != F.max("batch_id").over(of_ticket)
    if stored_tickets is None:
        return headers.withColumn("sent_again", again)
    known = stored_tickets.groupBy(F.col("ticket").alias("order_id")).agg(F.lit(True).alias("_known"))
    return headers.join(known, "order_id", "left").withColumn(
        "sent_again", F.col("_known").isNotNull() | again).drop("_known")


def key_map_entries(clean: DataFrame, source_id: str, business_key: str) -> DataFrame:
    """(source_id, batch_id, business_key): one per id and delivery, last-row rule inside it."""
    from .keys import last_row
    picked = last_row(clean.select("batch_id", source_id, business_key, "_delivered"),
                      ["batch_id", source_id])
    return picked.select(F.col(source_id).alias("source_id"), "batch_id",
                         F.col(business_key).alias("business_key"))


def translate_keys(sales: DataFrame, customer_intervals: DataFrame,
                   product_intervals: DataFrame) -> DataFrame:
    """Add ``customer_code`` and ``sku`` from the key maps in force for each delivery."""
    cust = customer_intervals.select(F.col("source_id").alias("customer_id"), "from_batch",
                                     "to_batch", F.col("business_key").alias("customer_code"))
    prod = product_intervals.select(F.col("source_id").alias("product_id"), "from_batch",
                                    "to_batch", F.col("business_key").alias("sku"))
    out = as_of_batch_join(sales, cust, "customer_id")
    return as_of_batch_join(out, prod, "product_id")


def versions_by_id(vers: DataFrame, dimension: str, intervals: DataFrame | None = None) -> DataFrame:
    """A dimension's versions by delivered id: ``_id`` and the deliveries in which it meant their key.

    Stores are delivered with their key; customers and products are translated by ``intervals``
    of their key map. Translating the versions instead of the sales spares the sales a join.
    """
    key = DIMENSION_KEYS[dimension]
    if intervals is None:
        return vers.withColumns({"_id": F.col(key), "_from": F.lit(None).cast("long"), "_to": F.lit(None).cast("long")})
    ids = intervals.select(F.col("source_id").alias("_id"), F.col("from_batch").alias("_from"),
                           F.col("to_batch").alias("_to"), F.col("business_key").alias("_meant"))
    reached = F.col("_to").isNull() | (F.col("start_batch") < F.col("_to"))
    return vers.join(ids, (F.col(key) == F.col("_meant")) & reached).drop("_meant")


def resolve_versions(sales: DataFrame, vers: DataFrame, dimension: str,
                     initial_batch: int = 1, intervals: DataFrame | None = None) -> DataFrame:
    """Attach the version of one dimension each sale points to.

    Sales of the initial delivery take the key's current version, ignoring dates.
    Later sales take the version valid on the order date as the delivery saw the
    dimension: opened at or before it, with ``valid_from <= date < valid_to`` and
    a version closed by a later delivery still open. No version gives the
    unknown member. Sales are looked up by their delivered id (:func:`versions_by_id`),
    so order headers can be given for what a header decides. Adds ``<dim>_key`` (business
    key or the unknown key), ``<dim>_valid_from``, ``<dim>_start`` (the version's opening
    delivery) and, where versions have them, their surrogate keys.
    """
    key, sk = DIMENSION_KEYS[dimension], f"{dimension}_sk"
    v = versions_by_id(vers, dimension, intervals).select(
        "_id", "_from", "_to", F.col(key).alias("_vk"), F.col("start_batch").alias("_vs"),
        F.col("close_batch").alias("_vc"), F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"), *([sk] if sk in vers.columns else []))
    b, d = F.col("batch_id"), F.col("order_date")
    visible = v["_vs"] <= b
    still_open = v["_vc"].isNull() | (v["_vc"] > b)
    eff_to = F.when(still_open, F.lit(END_OF_TIME)).otherwise(v["_vt"])
    dated = (v["_vf"] <= d) & (d < eff_to)
    meant = (v["_from"].isNull() | (v["_from"] <= b)) & (v["_to"].isNull() | (b < v["_to"]))
    cond = ((sales[f"{dimension}_id"] == v["_id"]) & meant & visible
            & F.when(b == initial_batch, still_open).otherwise(dated))
    joined = sales.join(v, cond, "left")
    unknown = F.lit(UNKNOWN_KEYS[dimension])
    return (joined
            .withColumn(f"{dimension}_key", F.when(F.col("_vk").isNotNull(), F.col("_vk")).otherwise(unknown))
            .withColumn(f"{dimension}_valid_from", F.col("_vf"))
            .withColumn(f"{dimension}_start", F.col("_vs"))
            .drop("_id", "_from", "_to", "_vk", "_vs", "_vc", "_vf", "_vt"))


def with_measures(sales: DataFrame) -> DataFrame:
    """Fact measures: gross recomputed from quantity and price, discount NULL as 0, hash."""
    out = sales.withColumns({
        "gross_amount": gross_amount("quantity", "unit_price"),
        "discount_amount": F.coalesce(F.col("discount_amount"), F.lit(0)).cast("decimal(12,2)"),
        "quantity": F.col("quantity").cast("decimal(10,2)"),
        "unit_price": F.col("unit_price").cast("decimal(12,2)"),
        "net_amount": F.col("net_amount").cast("decimal(12,2)"),
    })
    return out.withColumn("row_hash", row_hash())


def fact_shape(sales: DataFrame) -> DataFrame:
    """Rename to the fact's vocabulary: ticket, line_seq, date key and business keys."""
    return sales.select(
        "batch_id", F.col("order_id").alias("ticket"),
        F.col("order_detail_id").alias("line_seq"), date_sk("order_date").alias("date_sk"),
        F.col("store_key").cast("bigint").alias("store_id"), F.col("product_key").alias("sku"),
        F.col("customer_key").alias("customer_code"),
        F.col("store_valid_from"), F.col("product_valid_from"), F.col("customer_valid_from"),
        "store_start", "product_start", "customer_start", "sent_again",
        *[c for c in ("repeated", "store_sk", "product_sk", "customer_sk") if c in sales.columns],
        *[F.col(f"{d}_id").alias(c) for d, c in DELIVERED_IDS.items()],
        "quantity", "unit_price", "gross_amount", "discount_amount", "net_amount", "row_hash")
