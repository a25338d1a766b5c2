"""Type 2 slowly changing dimensions: initial versions, unknown members and history.

History is computed as a fold per business key. Each key contributes at most one
row per delivery (chosen by the last-row rule), so a key's sequence is bounded by
the delivery calendar however large the tables grow. The fold runs JVM-side with
``aggregate`` over the key's rows sorted by delivery and returns the deliveries
that opened a version: the first appearance, and every delivery whose tracked
attributes differ from the version then current. Because the comparison is
against the *current version* rather than the previous row, tolerance rules (a
price change of at most 0.01 is no change) accumulate correctly.

A stored dimension seeds the fold: its current version enters the key's
sequence as the first element, so one delivery at a time and all deliveries at
once give the same versions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import BEGINNING_OF_TIME, age_by_days, age_calendar, run_date
from .keys import last_row

UNKNOWN_TEXT = "Desconocido"
NOT_INFORMED = "No Informado"


@dataclass
class DimensionSpec:
    """How one dimension is versioned.

    ``tracked`` are the attribute columns whose change opens a version;
    ``changed(cur, new)`` compares two structs of them. ``initial_from`` and
    ``insert_from`` give the valid_from of a key's first version when it arrives
    in the initial delivery or later (``None`` meaning the run date).
    """
    name: str
    key: str
    key_type: str
    attributes: list[str]
    tracked: list[str]
    changed: Callable[[Column, Column], Column]
    initial_from: Callable[[], Column]
    insert_from: Callable[[], Column] | None
    unknown_key: object = None
    extra: dict = field(default_factory=dict)


def _differs_null_safe(cols: list[str]) -> Callable[[Column, Column], Column]:
    def changed(cur: Column, new: Column) -> Column:
        out = None
        for c in cols:
            d = ~cur[c].eqNullSafe(new[c])
            out = d if out is None else (out | d)
        return out
    return changed


def _product_changed(cur: Column, new: Column) -> Column:
    def money_diff(c: str) -> Column:
        return F.abs(F.coalesce(new[c], F.lit(0)) - F.coalesce(cur[c], F.lit(0))) > F.lit(0.01)
    cat = ~F.trim(cur["category_name"]).eqNullSafe(F.trim(new["category_name"]))
    return money_diff("unit_cost") | money_diff("list_price") | cat


STORE = DimensionSpec(
    name="store", key="store_id", key_type="bigint",
    attributes=["surface_m2", "city", "province", "opening_date"],
    tracked=["surface_m2", "city", "province"],
    changed=_differs_null_safe(["surface_m2", "city", "province"]),
    initial_from=lambda: F.coalesce(F.col("opening_date"), F.lit(BEGINNING_OF_TIME)),
    insert_from=lambda: F.coalesce(F.col("opening_date"), F.lit(BEGINNING_OF_TIME)),
    unknown_key=-1)

PRODUCT = DimensionSpec(
    name="product", key="sku", key_type="string",
    attributes=["product_name", "brand", "category_name", "unit_cost", "list_price"],
    tracked=["unit_cost", "list_price", "category_name"],
    changed=_product_changed,
    initial_from=lambda: F.lit(BEGINNING_OF_TIME),
    insert_from=None,
    unknown_key="N/A")

CUSTOMER = DimensionSpec(
    name="customer", key="customer_code", key_type="string",
    attributes=["gender", "customer_type", "city", "province", "birth_date", "registration_date"],
    tracked=["city", "province"],
    changed=_differs_null_safe(["city", "province"]),
    initial_from=lambda: F.coalesce(F.col("registration_date"), F.lit(BEGINNING_OF_TIME)),
    insert_from=lambda: F.coalesce(F.col("registration_date"), F.lit(BEGINNING_OF_TIME)),
    unknown_key="N/A")

SPECS = {"store": STORE, "product": PRODUCT, "customer": CUSTOMER}


def store_rows(clean_stores: DataFrame) -> DataFrame:
    """One store row per (delivery, store_id) with the dimension's defaults applied."""
    rows = last_row(clean_stores, ["batch_id", "store_id"])
    return rows.select("batch_id", "store_id", "surface_m2",
                       F.coalesce("city", F.lit(UNKNOWN_TEXT)).alias("city"),
                       F.coalesce("province", F.lit(UNKNOWN_TEXT)).alias("province"),
                       "opening_date")


def product_rows(clean_products: DataFrame) -> DataFrame:
    rows = last_row(clean_products, ["batch_id", "sku"])
    return rows.select("batch_id", "sku",
                       F.coalesce("product_name", F.lit(UNKNOWN_TEXT)).alias("product_name"),
                       F.coalesce("brand", F.lit(UNKNOWN_TEXT)).alias("brand"),
                       F.coalesce("category_name", F.lit(UNKNOWN_TEXT)).alias("category_name"),
                       "unit_cost", "list_price")


def customer_rows(clean_customers: DataFrame) -> DataFrame:
    rows = last_row(clean_customers, ["batch_id", "customer_code"])
    return rows.select("batch_id", "customer_code", "gender",
                       F.coalesce("customer_type", F.lit(UNKNOWN_TEXT)).alias("customer_type"),
                       F.coalesce("city", F.lit(NOT_INFORMED)).alias("city"),
                       F.coalesce("province", F.lit(NOT_INFORMED)).alias("province"),
                       "birth_date", "registration_date")


def version_starts(rows: DataFrame, spec: DimensionSpec,
                   seed: DataFrame | None = None) -> DataFrame:
    """(key, batch_id) of every delivery that opens a version of the key.

    ``seed`` holds (key, batch_id, tracked...) of stored current versions; they
    start the fold but are not reported again.
    """
    elem = F.struct(F.col("batch_id").alias("b"), F.lit(False).alias("seeded"),
                    *[F.col(c) for c in spec.tracked])
    seq = rows.select(spec.key, elem.alias("e"))
    if seed is not None:
        seeded = F.struct(F.col("batch_id").alias("b"), F.lit(True).alias("seeded"),
                          *[F.col(c) for c in spec.tracked])
        seq = seed.select(spec.key, seeded.alias("e")).unionByName(seq)
    per_key = seq.groupBy(spec.key).agg(F.array_sort(F.collect_list("e")).alias("seq"))
    schema = rows.select(*spec.tracked).schema
    init = F.struct(
        *[F.lit(None).cast(schema[c].dataType).alias(c) for c in spec.tracked],
        F.lit(False).alias("has"),
        F.array().cast("array<bigint>").alias("starts"))

    def step(acc: Column, x: Column) -> Column:
        opens = ~acc["has"] | spec.changed(acc, x)
        report = opens & ~x["seeded"]
        return F.struct(
            *[F.when(opens, x[c]).otherwise(acc[c]).alias(c) for c in spec.tracked],
            F.lit(True).alias("has"),
            F.when(report, F.concat(acc["starts"], F.array(x["b"]))).otherwise(
                acc["starts"]).alias("starts"))

    folded = per_key.select(spec.key, F.aggregate("seq", init, step)["starts"].alias("starts"))
    return folded.select(spec.key, F.explode("starts").alias("batch_id"))


def versions(rows: DataFrame, spec: DimensionSpec, initial_batch: int = 1,
             stored: DataFrame | None = None) -> DataFrame:
    """All versions of every key from per-delivery rows, after any ``stored`` versions.

    Columns: key, attributes, start_batch, close_batch (NULL while current),
    valid_from, valid_to (NULL while current) and ``is_first``. Stored versions
    (same columns) seed the fold with their current version; a stored current
    version superseded by these deliveries is returned closed.
    """
    seed = None
    if stored is not None:
        seed = (stored.where(F.col("close_batch").isNull())
                .select(spec.key, F.col("start_batch").alias("batch_id"), *spec.tracked))
    starts = version_starts(rows, spec, seed)
    opened = rows.join(starts, [spec.key, "batch_id"])
    w = Window.partitionBy(spec.key).orderBy("batch_id")
    opened = (opened.withColumn("close_batch", F.lead("batch_id").over(w))
              .withColumn("is_first", F.row_number().over(w) == 1)
              .withColumnRenamed("batch_id", "start_batch"))
    if stored is not None:
        known = stored.select(spec.key).distinct().withColumn("_known", F.lit(True))
        opened = (opened.join(known, spec.key, "left")
                  .withColumn("is_first", F.col("is_first") & F.col("_known").isNull())
                  .drop("_known"))
    insert_from = spec.insert_from() if spec.insert_from else run_date("start_batch")
    first_from = F.when(F.col("start_batch") == initial_batch, spec.initial_from()).otherwise(insert_from)
    valid_from = F.when(F.col("is_first"), first_from).otherwise(run_date("start_batch"))
    valid_to = F.when(F.col("close_batch").isNotNull(), run_date("close_batch"))
    out = opened.withColumns({"valid_from": valid_from, "valid_to": valid_to})
    if spec.name == "customer":
        age = F.when(F.col("start_batch") == initial_batch,
                     age_calendar("birth_date", run_date("start_batch"))).otherwise(
            age_by_days("birth_date", run_date("start_batch")))
        out = out.withColumn("age", age)
    if stored is None:
        return out
    first_new = opened.groupBy(spec.key).agg(F.min("start_batch").alias("_first_new"))
    closing = F.col("close_batch").isNull() & F.col("_first_new").isNotNull()
    kept = (stored.join(first_new, spec.key, "left")
            .withColumn("valid_to", F.when(closing, run_date("_first_new")).otherwise(F.col("valid_to")))
            .withColumn("close_batch", F.when(closing, F.col("_first_new")).otherwise(F.col("close_batch")))
            .withColumn("is_first", F.lit(False))
            .drop("_first_new"))
    return kept.unionByName(out, allowMissingColumns=True)


def scd2_actions(vers: DataFrame, spec: DimensionSpec, initial_batch: int = 1) -> DataFrame:
    """Per delivery after the initial one: 'insert', 'close' and 'open' actions.

    A close reports the closed version with its new valid_to; insert and open
    report the new version, still open at that point.
    """
    later = vers.where(F.col("start_batch") > initial_batch)
    inserts = later.where("is_first").withColumn("action", F.lit("insert")).withColumn(
        "batch_id", F.col("start_batch")).withColumn("valid_to", F.lit(None).cast("date"))
    opens = later.where(~F.col("is_first")).withColumn("action", F.lit("open")).withColumn(
        "batch_id", F.col("start_batch")).withColumn("valid_to", F.lit(None).cast("date"))
    closes = vers.where(F.col("close_batch").isNotNull()).withColumn(
        "action", F.lit("close")).withColumn("batch_id", F.col("close_batch"))
    return inserts.unionByName(opens).unionByName(closes)


def as_of(vers: DataFrame, at_batch: str | Column) -> Column:
    """Condition: the version is visible to a delivery (opened at or before it)."""
    b = F.col(at_batch) if isinstance(at_batch, str) else at_batch
    return F.col("start_batch") <= b


def unknown_member(spec: DimensionSpec) -> dict:
    """Literal values of the unknown member (surrogate key -1)."""
    from decimal import Decimal
    if spec.name == "store":
        return {"store_sk": -1, "store_id": -1, "surface_m2": Decimal("0.00"),
                "city": UNKNOWN_TEXT, "province": UNKNOWN_TEXT}
    if spec.name == "product":
        return {"product_sk": -1, "sku": "N/A", "product_name": UNKNOWN_TEXT,
                "brand": UNKNOWN_TEXT, "category_name": UNKNOWN_TEXT,
                "unit_cost": Decimal("0.00"), "list_price": Decimal("0.00")}
    return {"customer_sk": -1, "customer_code": "N/A", "gender": NOT_INFORMED, "age": None,
            "customer_type": UNKNOWN_TEXT, "city": UNKNOWN_TEXT, "province": UNKNOWN_TEXT}
