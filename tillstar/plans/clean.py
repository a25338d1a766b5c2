"""Cleaning of deliveries: validation, quarantine and conforming, for many batches at once.

Each delivery is cleaned on its own terms (every rule is scoped by ``batch_id``),
but all deliveries in the input are processed by one plan: the work is a set of
joins and aggregations keyed by batch, so it grows with the data and not with the
number of deliveries. Two facts carry across deliveries, as in a batch-by-batch
load: the survivor map of merged customers, and each product's unit of sale.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import run_time
from ..functions.parsing import parse_iso_date
from ..operators import conform, quality
from ..operators.keys import delivered_order
from ..schemas import feed_columns

CLEAN_TABLES = ["clean_products", "clean_stores", "clean_customers", "clean_orders", "clean_order_lines"]


class CleanBatches:
    """The clean layer for every delivery present in ``feeds``.

    ``feeds`` maps feed names to delivered tables. ``stored_survivors`` and
    ``stored_units`` optionally seed the cross-delivery state with what earlier
    runs learned (customer_id, survivor_id, batch_id) and (product_id, batch_id,
    by_weight, has_unit).
    """

    def __init__(self, feeds: dict[str, DataFrame], stored_survivors: DataFrame | None = None,
                 stored_units: DataFrame | None = None):
        self.feeds = feeds
        self.stored_survivors = stored_survivors
        self.stored_units = stored_units

    def _assessed(self, feed: str) -> DataFrame:
        df = self.feeds[feed]
        return quality.assess(df, feed).withColumn(
            "_delivered", delivered_order(feed_columns(feed)))

    # ---- validation -------------------------------------------------------------

    @cached_property
    def products_assessed(self) -> DataFrame:
        return self._assessed("products")

    @cached_property
    def stores_assessed(self) -> DataFrame:
        return self._assessed("stores")

    @cached_property
    def customers_assessed(self) -> DataFrame:
        return self._assessed("customers")

    @cached_property
    def orders_assessed(self) -> DataFrame:
        return self._assessed("orders")

    @cached_property
    def lines_assessed(self) -> DataFrame:
        return self._assessed("order_details")

    def bad_date_report(self) -> DataFrame:
        return (quality.bad_dates(self.feeds["stores"], "stores")
                .unionByName(quality.bad_dates(self.feeds["customers"], "customers"))
                .unionByName(quality.bad_dates(self.feeds["orders"], "orders")))

    def quarantine(self) -> DataFrame:
        """Every rejected row of every delivery, with reasons and the raw row as JSON."""
        parts = [quality.rejected_rows(self.products_assessed, "products"),
                 quality.rejected_rows(self.stores_assessed, "stores"),
                 quality.rejected_rows(self.customers_assessed, "customers"),
                 quality.rejected_rows(self.orders_assessed, "orders"),
                 quality.rejected_rows(self.lines_assessed, "order_details")]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---- products ---------------------------------------------------------------

    @cached_property
    def products_enriched(self) -> DataFrame:
        return conform.category_enrich(self.products_assessed, self.feeds["categories"])

    @cached_property
    def clean_products(self) -> DataFrame:
        p = self.products_enriched.where("is_valid")
        return p.select(
            "product_id", "batch_id", "sku", "product_name", "category_id", "category_name",
            "brand", "supplier_id", "unit",
            F.col("p_unit_cost").alias("unit_cost"), F.col("p_list_price").alias("list_price"),
            F.when(F.col("active_flag") == "Y", 1).otherwise(0).alias("active_flag"),
            run_time("batch_id").alias("loaded_at"), "_delivered")

    # ---- stores -----------------------------------------------------------------

    @cached_property
    def clean_stores(self) -> DataFrame:
        s = self.stores_assessed.where("is_valid")
        return s.select("store_id", "batch_id", "city", "province",
                        F.col("p_surface_m2").alias("surface_m2"),
                        parse_iso_date("opening_date").alias("opening_date"),
                        run_time("batch_id").alias("loaded_at"), "region", "_delivered")

    # ---- customers --------------------------------------------------------------

    @cached_property
    def customers_dated(self) -> DataFrame:
        """Customers without a bad date: the input of duplicate matching."""
        return self.customers_assessed.where(F.col("date_reason").isNull())

    @cached_property
    def survivor_groups(self) -> DataFrame:
        return conform.survivor_groups(self.customers_dated)

    @cached_property
    def survivor_map(self) -> DataFrame:
        return conform.customer_survivor_map(self.customers_dated, self.survivor_groups)

    @cached_property
    def customers_kept(self) -> DataFrame:
        return conform.customer_dedup(self.customers_dated, self.survivor_groups)

    @cached_property
    def survivor_intervals(self) -> DataFrame:
        return conform.accumulated_survivor_intervals(self.survivor_map, self.stored_survivors)

    @cached_property
    def orders_remapped(self) -> DataFrame:
        return conform.order_customer_remap(self.orders_assessed, self.survivor_intervals)

    @cached_property
    def first_purchases(self) -> DataFrame:
        return conform.first_purchase(self.orders_remapped)

    @cached_property
    def customers_repaired(self) -> DataFrame:
        return conform.registration_date_repair(self.customers_kept, self.first_purchases)

    @cached_property
    def clean_customers(self) -> DataFrame:
        c = conform.gender_resolution(self.customers_repaired)
        return c.select(
            "customer_id", "batch_id", "customer_code", "customer_name",
            F.col("gender").alias("gender_code"), F.col("gender_label").alias("gender"),
            parse_iso_date("birth_date").alias("birth_date"), "city", "province", "region",
            "customer_type", F.col("repaired_registration").alias("registration_date"),
            run_time("batch_id").alias("loaded_at"), "_delivered")

    # ---- orders and lines -------------------------------------------------------

    @cached_property
    def clean_orders(self) -> DataFrame:
        o = self.orders_remapped.where("is_valid")
        return o.select("order_id", "batch_id",
                        parse_iso_date("order_date").alias("order_date"), "store_id",
                        F.col("mapped_customer_id").alias("customer_id"),
                        F.col("p_net_amount").alias("net_amount"),
                        run_time("batch_id").alias("loaded_at"))

    @cached_property
    def unit_entries(self) -> DataFrame:
        """Whether each product of each delivery is sold by weight."""
        return conform.product_unit_entries(self.feeds["products"])

    @cached_property
    def unit_intervals(self) -> DataFrame:
        entries = self.unit_entries
        if self.stored_units is not None:
            entries = self.stored_units.select(*entries.columns).unionByName(entries)
        from ..operators.keys import batch_intervals
        return batch_intervals(entries, "product_id")

    @cached_property
    def lines_rounded(self) -> DataFrame:
        valid = self.lines_assessed.where("is_valid")
        return conform.quantity_unit_rounding(valid, self.unit_intervals, "p_quantity")

    @cached_property
    def clean_order_lines(self) -> DataFrame:
        return self.lines_rounded.select(
            "order_detail_id", "batch_id", "order_id", "product_id",
            F.col("rounded_quantity").alias("quantity"),
            F.col("p_unit_price").alias("unit_price"),
            F.col("p_discount_pct").alias("discount_pct"),
            F.col("p_gross_amount").alias("gross_amount"),
            F.col("p_discount_amount").alias("discount_amount"),
            F.col("p_net_amount").alias("net_amount"),
            run_time("batch_id").alias("loaded_at"))

    # ---- accounting -------------------------------------------------------------

    def summary(self) -> DataFrame:
        """Rows in, clean, rejected and merged per (batch, feed); in = clean + rejected + merged."""
        def counts(df: DataFrame, feed: str) -> DataFrame:
            return df.groupBy("batch_id").agg(
                F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("rows_in"),
                F.count_if(~F.col("is_valid")).alias("rows_rejected"))

        def clean_count(df: DataFrame) -> DataFrame:
            return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_clean"))

        pieces = [
            (counts(self.products_assessed, "products"), clean_count(self.clean_products)),
            (counts(self.stores_assessed, "stores"), clean_count(self.clean_stores)),
            (counts(self.customers_assessed, "customers"), clean_count(self.clean_customers)),
            (counts(self.orders_assessed, "orders"), clean_count(self.clean_orders)),
            (counts(self.lines_assessed, "order_details"), clean_count(self.clean_order_lines)),
        ]
        out = None
        for ins, cleans in pieces:
            part = (ins.join(cleans, "batch_id", "left")
                    .withColumn("rows_clean", F.coalesce("rows_clean", F.lit(0)).cast("long"))
                    .withColumn("rows_merged", (F.col("rows_in") - F.col("rows_clean")
                                                - F.col("rows_rejected")).cast("long")))
            out = part if out is None else out.unionByName(part)
        return out.select("batch_id", "feed", "rows_in", "rows_clean", "rows_rejected",
                          "rows_merged")
