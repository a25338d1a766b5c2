"""Reports over the loaded fact table.

Each report aggregates before anything meets: partial aggregation shrinks the
fact to one row per group before the shuffle, and dimension attributes are
joined by (business key, opening delivery), the identity of a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dimensions import UNKNOWN_TEXT

SUM2 = "decimal(22,2)"
QTY2 = "decimal(20,2)"


def with_category(fact: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Add the category of the product version each line points to ('Desconocido' if unknown)."""
    cats = product_versions.select(F.col("sku").alias("_sku"), F.col("start_batch").alias("_ps"),
                                   F.col("category_name"))
    joined = fact.join(cats, (fact["sku"] == cats["_sku"]) & (fact["product_start"] == cats["_ps"]),
                       "left")
    return (joined.withColumn("category_name", F.coalesce("category_name", F.lit(UNKNOWN_TEXT)))
            .drop("_sku", "_ps"))


def month_of(date_sk_col: str = "date_sk"):
    return (F.col(date_sk_col) / 100).cast("int")


def sales_by_month_store_category(fact: DataFrame, product_versions: DataFrame) -> DataFrame:
    f = with_category(fact, product_versions).withColumn("month", month_of())
    return f.groupBy("month", "store_id", "category_name").agg(
        F.sum("quantity").cast(QTY2).alias("quantity"),
        F.sum("gross_amount").cast(SUM2).alias("gross_amount"),
        F.sum("discount_amount").cast(SUM2).alias("discount_amount"),
        F.sum("net_amount").cast(SUM2).alias("net_amount"),
        F.count_distinct("ticket").alias("tickets"))


def sales_by_season_category(fact: DataFrame, product_versions: DataFrame,
                             calendar: DataFrame) -> DataFrame:
    f = with_category(fact, product_versions).join(
        calendar.select("date_sk", "year", "season"), "date_sk")
    return f.groupBy("year", "season", "category_name").agg(
        F.sum("net_amount").cast(SUM2).alias("net_amount"),
        F.count_distinct("ticket").alias("tickets"))


def daily_store_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_sk", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(SUM2).alias("net_amount"),
        F.count_distinct("ticket").alias("tickets"))


def store_regions(feed_stores: DataFrame) -> DataFrame:
    """Each store's region from its latest delivery (last-row rule inside that delivery)."""
    from ..operators.keys import delivered_order
    from ..schemas import feed_columns
    latest = (feed_stores.withColumn("_delivered", delivered_order(feed_columns("stores")))
              .groupBy("store_id").agg(F.max(F.struct("batch_id", "_delivered", "region")).alias("r")))
    return latest.select("store_id", F.col("r.region").alias("region"))


def product_rank_by_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    per = (fact.join(regions, "store_id", "left")
           .groupBy("region", "sku").agg(F.sum("net_amount").cast(SUM2).alias("net_amount")))
    # One row per (region, product) after aggregation: a region's window holds its
    # products, bounded by the product master.
    w = Window.partitionBy("region").orderBy(F.col("net_amount").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def avg_ticket_by_customer(fact: DataFrame) -> DataFrame:
    tickets = fact.groupBy("customer_code", "ticket").agg(F.sum("net_amount").alias("v"))
    return tickets.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("v").cast(SUM2).alias("total_net"),
        (F.sum("v") / F.count(F.lit(1))).cast("double").alias("avg_ticket"))


def discount_impact(fact: DataFrame) -> DataFrame:
    level = F.when(F.col("gross_amount") != 0, F.round(
        F.col("discount_amount") * 100 / F.col("gross_amount"), 0).cast("int"))
    return fact.withColumn("discount_level", level).groupBy("discount_level").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast(QTY2).alias("quantity"),
        F.sum("gross_amount").cast(SUM2).alias("gross_amount"),
        F.sum("discount_amount").cast(SUM2).alias("discount_amount"),
        F.sum("net_amount").cast(SUM2).alias("net_amount"))


def unknown_member_sales(fact: DataFrame) -> DataFrame:
    f = fact.withColumn("month", month_of())
    unknown = {"store": F.col("store_id") == -1, "product": F.col("sku") == "N/A",
               "customer": F.col("customer_code") == "N/A"}
    per_month = f.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count_if(cond).alias(f"{d}_lines") for d, cond in unknown.items()],
        *[F.sum(F.when(cond, F.col("net_amount"))).alias(f"{d}_net") for d, cond in unknown.items()])
    stacked = per_month.select("month", "total_lines", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_lines").alias("unknown_lines"),
                 F.coalesce(F.col(f"{d}_net"), F.lit(0)).cast(SUM2).alias("unknown_net"))
        for d in unknown])).alias("u"))
    return stacked.select("month", "u.dimension", F.col("u.unknown_lines").cast("long").alias("unknown_lines"),
                          "u.unknown_net", F.col("total_lines").cast("long").alias("total_lines"))


def ticket_corrections(updates: DataFrame, appends: DataFrame, stored: DataFrame) -> DataFrame:
    """Per sale month: lines updated and appended by later deliveries and the net they moved.

    ``updates`` carry the identity of the stored line they changed and its previous
    net; the stored line's date decides the month.
    """
    target_dates = stored.select(F.col("ticket").alias("_t"), F.col("batch_id").alias("_tb"),
                                 F.col("line_seq").alias("_ts"), F.col("dup").alias("_td"),
                                 F.col("date_sk").alias("_date_sk"))
    u = updates.join(target_dates, (updates["ticket"] == target_dates["_t"])
                     & (updates["target_batch"] == target_dates["_tb"])
                     & (updates["line_seq"] == target_dates["_ts"])
                     & (updates["target_dup"] == target_dates["_td"]))
    u = u.select(month_of("_date_sk").alias("month"), F.lit(1).alias("upd"), F.lit(0).alias("app"),
                 (F.col("net_amount") - F.col("old_net")).alias("chg"))
    a = appends.select(month_of().alias("month"), F.lit(0).alias("upd"), F.lit(1).alias("app"),
                       F.col("net_amount").alias("chg"))
    return u.unionByName(a).groupBy("month").agg(
        F.sum("upd").cast("long").alias("updated_lines"),
        F.sum("app").cast("long").alias("appended_lines"),
        F.sum("chg").cast(SUM2).alias("net_change"))


def approx_distinct_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per (month, store); known customers only."""
    f = fact.where(F.col("customer_code") != "N/A").withColumn("month", month_of())
    return f.groupBy("month", "store_id").agg(
        F.approx_count_distinct("customer_code", rsd).cast("double").alias("customers_estimate"))


def approx_ticket_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store: ticket count and approximate 50th/90th/99th percentile ticket value.

    ``percentile_approx`` keeps a bounded summary per store (rank error about
    1/accuracy), merged across partitions; it returns values that occur.
    """
    tickets = fact.groupBy("store_id", "ticket").agg(F.sum("net_amount").cast(SUM2).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return tickets.groupBy("store_id").agg(F.count(F.lit(1)).alias("tickets"), q.alias("q")).select(
        "store_id", "tickets", F.col("q")[0].cast(SUM2).alias("p50"),
        F.col("q")[1].cast(SUM2).alias("p90"), F.col("q")[2].cast(SUM2).alias("p99"))


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    One scan of the lines: the per-product counts are combined map-side, and the
    total is taken from those counts rather than from a second pass.
    """
    from ..session import materialize
    counts = materialize(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(total * share))
            .select("product_id", F.col("n").cast("double").alias("lines_estimate")))
