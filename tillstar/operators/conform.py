"""Conforming operators: categories, gender, duplicate customers, remapping, dates, units.

All of them work on whole tables holding any number of deliveries at once; every
batch-scoped rule groups or joins on ``batch_id`` so deliveries never mix unless a
rule says so (the survivor map and product units carry over to later deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import resolve_gender
from ..functions.parsing import is_missing, parse_iso_date
from .keys import as_of_batch_join, batch_intervals, last_row

NO_CATEGORY = "Sin Categoría"
GROUP_KEYS = ["customer_name", "city", "province"]


def category_enrich(products: DataFrame, categories: DataFrame,
                    default: str = NO_CATEGORY) -> DataFrame:
    """Fill a missing or blank category name from the same delivery's category feed.

    Several names for one id in a delivery resolve to the smallest by code point; a
    delivery without that id gives ``default``. Categories are a short code list, so
    the lookup is pre-aggregated to one row per (delivery, id) before the join.
    """
    lookup = (categories.groupBy("batch_id", "category_id")
              .agg(F.min("category_name").alias("_cat_name")))
    joined = products.join(lookup, ["batch_id", "category_id"], "left")
    filled = F.when(~is_missing("category_name"), F.col("category_name")).otherwise(
        F.coalesce(F.col("_cat_name"), F.lit(default)))
    return joined.withColumn("category_name", filled).drop("_cat_name")


def gender_resolution(customers: DataFrame) -> DataFrame:
    """Add ``gender``: the name dictionary's label, else the code's, else 'No Informado'."""
    return customers.withColumn("gender_label", resolve_gender("customer_name", "gender"))


def survivor_groups(customers: DataFrame) -> DataFrame:
    """Per (batch, name, city, province) with no NULL part: the survivor and group sizes.

    The survivor is the member with the earliest parsed birth date (missing dates
    last), ties going to the smallest id. One aggregation with partial aggregation,
    so even a very large group is combined map-side.
    """
    keyed = customers.where(F.col("customer_name").isNotNull() & F.col("city").isNotNull()
                            & F.col("province").isNotNull())
    birth = parse_iso_date("birth_date")
    rank = F.struct(birth.isNull().alias("n"), birth.alias("b"), F.col("customer_id").alias("i"))
    return (keyed.groupBy("batch_id", *GROUP_KEYS)
            .agg(F.min(rank)["i"].alias("survivor_id"),
                 F.count_distinct("customer_id").alias("ids"),
                 F.count(F.lit(1)).alias("rows")))


def customer_survivor_map(customers: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Every id of every group mapped to its group's survivor (self-maps included)."""
    groups = groups if groups is not None else survivor_groups(customers)
    members = customers.select("batch_id", *GROUP_KEYS, "customer_id").distinct()
    return (members.join(groups.select("batch_id", *GROUP_KEYS, "survivor_id"),
                         ["batch_id", *GROUP_KEYS])
            .select("batch_id", *GROUP_KEYS, "customer_id", "survivor_id"))


def customer_dedup(customers: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Keep one row per duplicate group, a row of its survivor, attributes unmerged.

    Rows with a NULL name, city or province belong to no group and are all kept.
    Among a survivor's rows in its group the last-row rule picks the one kept.
    """
    groups = groups if groups is not None else survivor_groups(customers)
    keyed_cond = (F.col("customer_name").isNotNull() & F.col("city").isNotNull()
                  & F.col("province").isNotNull())
    loose = customers.where(~keyed_cond)
    survivors = (customers.where(keyed_cond)
                 .join(groups.select("batch_id", *GROUP_KEYS, "survivor_id"),
                       ["batch_id", *GROUP_KEYS])
                 .where(F.col("customer_id") == F.col("survivor_id")).drop("survivor_id"))
    kept = last_row(survivors, ["batch_id", *GROUP_KEYS])
    return loose.unionByName(kept.select(*loose.columns))


def accumulated_survivor_intervals(survivor_map: DataFrame,
                                   stored_map: DataFrame | None = None) -> DataFrame:
    """Per customer id, which survivor applies from which delivery on.

    A delivery that maps an id to several survivors contributes the smallest. A
    stored map (id, survivor_id, batch_id) from earlier runs seeds the history.
    """
    entries = (survivor_map.groupBy("customer_id", "batch_id")
               .agg(F.min("survivor_id").alias("survivor_id")))
    if stored_map is not None:
        entries = stored_map.select("customer_id", "batch_id", "survivor_id").unionByName(entries)
        entries = entries.groupBy("customer_id", "batch_id").agg(
            F.min("survivor_id").alias("survivor_id"))
    return batch_intervals(entries, "customer_id")


def order_customer_remap(orders: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``mapped_customer_id``: the survivor in force for the order's delivery, else
    the delivered id. Chains are not followed."""
    joined = as_of_batch_join(orders, intervals.select("customer_id", "from_batch", "to_batch",
                                                       "survivor_id"), "customer_id")
    return (joined.withColumn("mapped_customer_id",
                              F.coalesce(F.col("survivor_id"), F.col("customer_id")))
            .drop("survivor_id"))


def first_purchase(remapped_orders: DataFrame) -> DataFrame:
    """Earliest parsed order date per (batch, mapped customer), rejected amounts included."""
    d = parse_iso_date("order_date")
    return (remapped_orders.where(F.col("mapped_customer_id").isNotNull() & d.isNotNull())
            .groupBy("batch_id", F.col("mapped_customer_id").alias("customer_id"))
            .agg(F.min(d).alias("first_purchase")))


def registration_date_repair(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add parsed ``registration`` plus ``first_purchase`` and ``repaired_registration``.

    Registration moves back to the first purchase when that came earlier; a missing
    registration stays missing.
    """
    reg = parse_iso_date("registration_date")
    joined = (customers.withColumn("registration", reg)
              .join(purchases, ["batch_id", "customer_id"], "left"))
    repaired = F.when(F.col("registration").isNotNull() & F.col("first_purchase").isNotNull()
                      & (F.col("first_purchase") < F.col("registration")),
                      F.col("first_purchase")).otherwise(F.col("registration"))
    return joined.withColumn("repaired_registration", repaired)


def product_unit_entries(products: DataFrame) -> DataFrame:
    """Per (product, delivery): whether any row says kg (any case) and whether any unit is given."""
    return (products.groupBy("product_id", "batch_id")
            .agg(F.max(F.lower(F.col("unit")).contains("kg")).alias("by_weight"),
                 F.max(F.col("unit").isNotNull()).alias("has_unit")))


def quantity_unit_rounding(lines: DataFrame, unit_intervals: DataFrame,
                           quantity_col: str = "quantity") -> DataFrame:
    """Add ``rounded_quantity``: max(ceil(q), 1) unless the product sells by weight or
    its unit is unknown. The unit comes from the line's delivery, else the latest
    earlier delivery that sent the product."""
    joined = as_of_batch_join(lines, unit_intervals.select(
        "product_id", "from_batch", "to_batch", "by_weight", "has_unit"), "product_id")
    q = F.col(quantity_col)
    keep = F.col("by_weight").isNull() | F.col("by_weight") | ~F.col("has_unit")
    rounded = F.when(keep, q).otherwise(F.greatest(F.ceil(q), F.lit(1)).cast("decimal(10,2)"))
    return joined.withColumn("rounded_quantity", rounded.cast("decimal(10,2)")).drop(
        "by_weight", "has_unit")


def latest_survivor_map(survivor_map: DataFrame) -> DataFrame:
    """Per customer id, the survivor of the latest delivery that mapped it (smallest if several)."""
    per = (survivor_map.groupBy("customer_id", "batch_id")
           .agg(F.min("survivor_id").alias("survivor_id")))
    return per.groupBy("customer_id").agg(
        F.max_by("survivor_id", "batch_id").alias("survivor_id"))


def resolve_survivor_chains(mapping: DataFrame) -> DataFrame:
    """Follow id -> survivor links to the final survivor by pointer doubling.

    Each round joins the map with itself, doubling the distance every pointer covers,
    so a map of n ids is settled after log2(n) rounds unless it has loops; a round is a
    join of the bounded id map, never a per-id loop on the driver. Every id whose links
    lead into a loop resolves to the loop's smallest id. ``hops`` counts the links
    followed to the final survivor.
    """
    from ..session import materialize
    state = materialize(mapping.select(
        "customer_id", F.col("survivor_id").alias("ptr"),
        (F.col("customer_id") != F.col("survivor_id")).cast("int").alias("hops"),
        F.least("customer_id", "survivor_id").alias("low")))
    moving = True
    # Pointers then reach further than there are ids: those still moving go round a loop.
    for _ in range(state.count().bit_length() + 1):
        nxt = state.select(F.col("customer_id").alias("_id"), F.col("ptr").alias("_ptr"),
                           F.col("hops").alias("_hops"), F.col("low").alias("_low"))
        state = materialize(
            state.drop("moved").join(nxt, state["ptr"] == nxt["_id"], "left")
            .select("customer_id", F.coalesce("_ptr", "ptr").alias("ptr"),
                    (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                    F.least("low", F.coalesce("_low", "low")).alias("low"),
                    F.coalesce(F.col("_hops") > 0, F.lit(False)).alias("moved")))
        moving = not state.where("moved").isEmpty()
        if not moving:
            break
    if not moving:
        return state.select("customer_id", F.col("ptr").alias("final_survivor"), F.col("hops").cast("int").alias("hops"))
    # Seen from inside a loop, the smallest id passed is the loop's smallest: end the loop there.
    inside = state.where("moved").select(F.col("ptr").alias("customer_id")).distinct()
    ends = state.join(inside, "customer_id").select(F.col("low").alias("_end")).distinct()
    cut = mapping.join(ends, mapping["customer_id"] == ends["_end"], "left").select(
        "customer_id", F.coalesce("_end", "survivor_id").alias("survivor_id"))
    return resolve_survivor_chains(cut)
