"""Validation rules, bad-date detection and the quarantine of rejected rows.

Rules are data: a list of (label, failing predicate) per feed. A row's rejection
reason lists every failed rule in rule order joined by ' | ', with 'Fecha inválida'
last when one of its dates is present but not a real ISO date. Rows are never
dropped silently: each input row ends up either clean or in the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import run_time
from ..functions.parsing import is_bad_date, parse_decimal
from ..schemas import feed_columns

REASON_SEPARATOR = " | "
BAD_DATE_REASON = "Fecha inválida"

# Rejection labels, one per rule.
COST_RULE = "Costo<0/Nulo"
PRICE_RULE = "Precio<0/Nulo"
SURFACE_RULE = "Superficie<=0/Nula"
ORDER_NET_RULE = "Monto Neto<0/Nulo"
QUANTITY_RULE = "Cantidad<=0"
LINE_PRICE_RULE = "Precio<0"
DISCOUNT_RULE = "Descuento<0"
LINE_NET_RULE = "Neto<0"

# The date columns checked in each feed.
DATE_COLUMNS = {
    "stores": ["opening_date"],
    "customers": ["birth_date", "registration_date"],
    "orders": ["order_date"],
}

# Parsed numeric columns per feed: (column, precision, scale).
NUMERIC_COLUMNS = {
    "products": [("unit_cost", 12, 2), ("list_price", 12, 2)],
    "stores": [("surface_m2", 10, 2)],
    "orders": [("net_amount", 12, 2)],
    "order_details": [("quantity", 10, 2), ("unit_price", 12, 2), ("discount_pct", 5, 2),
                      ("gross_amount", 12, 2), ("discount_amount", 12, 2),
                      ("net_amount", 12, 2)],
}


@dataclass(frozen=True)
class Rule:
    label: str
    fails: Column


def _rules(feed: str) -> list[Rule]:
    """Each feed's rules over its parsed columns (prefixed ``p_``). NULL fails every rule."""
    def p(c: str) -> Column:
        return F.col(f"p_{c}")

    if feed == "products":
        return [Rule(COST_RULE, p("unit_cost").isNull() | (p("unit_cost") < 0)),
                Rule(PRICE_RULE, p("list_price").isNull() | (p("list_price") < 0))]
    if feed == "stores":
        return [Rule(SURFACE_RULE, p("surface_m2").isNull() | (p("surface_m2") <= 0))]
    if feed == "orders":
        return [Rule(ORDER_NET_RULE, p("net_amount").isNull() | (p("net_amount") < 0))]
    if feed == "order_details":
        return [Rule(QUANTITY_RULE, p("quantity").isNull() | (p("quantity") <= 0)),
                Rule(LINE_PRICE_RULE, p("unit_price").isNull() | (p("unit_price") < 0)),
                Rule(DISCOUNT_RULE, p("discount_pct").isNull() | (p("discount_pct") < 0)),
                Rule(LINE_NET_RULE, p("net_amount").isNull() | (p("net_amount") < 0))]
    return []


def join_reasons(labels: list[Column]) -> Column:
    """Failed labels joined in order; NULL when nothing failed."""
    if not labels:
        return F.lit(None).cast("string")
    joined = F.concat_ws(REASON_SEPARATOR, *labels)
    return F.when(joined != "", joined)


def with_parsed(df: DataFrame, feed: str) -> DataFrame:
    """Add ``p_<col>`` typed columns for the feed's numeric text columns."""
    return df.withColumns({f"p_{c}": parse_decimal(c, prec, scale)
                           for c, prec, scale in NUMERIC_COLUMNS.get(feed, [])})


def rule_reason(feed: str) -> Column:
    """Labels of the feed's failed value rules (dates excluded)."""
    return join_reasons([F.when(r.fails, F.lit(r.label)) for r in _rules(feed)])


def date_reason(feed: str) -> Column:
    cols = DATE_COLUMNS.get(feed, [])
    if not cols:
        return F.lit(None).cast("string")
    any_bad = None
    for c in cols:
        any_bad = is_bad_date(c) if any_bad is None else (any_bad | is_bad_date(c))
    return F.when(any_bad, F.lit(BAD_DATE_REASON))


def assess(df: DataFrame, feed: str) -> DataFrame:
    """Add parsed columns plus ``rule_reason``, ``error_reason`` (all reasons) and ``is_valid``.

    ``rule_reason`` covers only the value rules; ``error_reason`` adds the bad-date
    reason last. ``is_valid`` means no reason at all.
    """
    parsed = with_parsed(df, feed)
    parsed = parsed.withColumns({"rule_reason": rule_reason(feed),
                                 "date_reason": date_reason(feed)})
    reason = join_reasons([F.col("rule_reason"), F.col("date_reason")])
    return (parsed.withColumn("error_reason", reason)
            .withColumn("is_valid", F.col("error_reason").isNull()))


def validate(df: DataFrame, feed: str, key_cols: list[str]) -> DataFrame:
    """Value-rule validation report: one row per input row, parsed values and reasons."""
    parsed = with_parsed(df, feed)
    value_cols = [F.col(f"p_{c}").alias(c) for c, _, _ in NUMERIC_COLUMNS[feed]
                  if c not in ("gross_amount", "discount_amount")]
    return (parsed.withColumn("error_reason", rule_reason(feed))
            .select(*key_cols, "batch_id", *value_cols,
                    F.col("error_reason").isNull().alias("is_valid"), "error_reason"))


def validate_products(products: DataFrame) -> DataFrame:
    return validate(products, "products", ["product_id"])


def validate_stores(stores: DataFrame) -> DataFrame:
    return validate(stores, "stores", ["store_id"])


def validate_orders(orders: DataFrame) -> DataFrame:
    return validate(orders, "orders", ["order_id"])


def validate_order_lines(lines: DataFrame) -> DataFrame:
    return validate(lines, "order_details", ["order_detail_id", "order_id"])


def bad_dates(df: DataFrame, feed: str) -> DataFrame:
    """One row per (row, date column) whose text is present but not a real ISO date."""
    key = feed_columns(feed)[0]
    cols = DATE_COLUMNS[feed]
    unpivoted = df.select(
        F.col(key).alias("row_id"), "batch_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(c).alias("raw_value"),
                                     is_bad_date(c).alias("bad")) for c in cols])).alias("d"))
    return (unpivoted.where("d.bad")
            .select(F.lit(feed).alias("table_name"), "row_id", "batch_id",
                    "d.column_name", "d.raw_value"))


def raw_payload(feed: str) -> Column:
    """The delivered row as one JSON object, text as delivered and nulls explicit."""
    return F.to_json(F.struct(*[F.col(c) for c in feed_columns(feed)]),
                     {"ignoreNullFields": "false"})


def rejected_rows(assessed: DataFrame, feed: str, **run_kw) -> DataFrame:
    """Quarantine rows (table, batch, reasons, raw JSON, rejection time) of an assessed feed."""
    return (assessed.where(~F.col("is_valid"))
            .select(F.lit(feed).alias("table_name"), "batch_id", "error_reason",
                    raw_payload(feed).alias("raw_data"),
                    run_time("batch_id", **run_kw).alias("rejection_time")))


def rejection_summary(quarantine: DataFrame, rows_in: DataFrame) -> DataFrame:
    """Rejected rows per (batch, table, reason) with their share of the feed's rows.

    ``rows_in`` holds (batch_id, table_name, rows_in). Both sides are aggregated
    before they meet, so the join is between two small summaries.
    """
    rejected = (quarantine.groupBy("batch_id", "table_name", "error_reason")
                .agg(F.count(F.lit(1)).alias("rejected")))
    return (rejected.join(rows_in, ["batch_id", "table_name"], "left")
            .select("batch_id", "table_name", "error_reason", "rejected", "rows_in",
                    (F.col("rejected") / F.col("rows_in")).cast("double").alias("share")))


def orphans(clean_orders: DataFrame, clean_lines: DataFrame, **run_kw) -> DataFrame:
    """Clean headers without clean lines and clean lines without a header, per batch."""
    heads = clean_orders.select("batch_id", "order_id").distinct()
    lines = clean_lines.select("batch_id", "order_id").distinct()
    lonely_heads = (heads.join(lines, ["batch_id", "order_id"], "left_anti")
                    .select("batch_id", F.lit("clean_orders").alias("source_table"),
                            F.col("order_id").alias("identifier"),
                            F.lit("Orden sin detalle en el lote").alias("reason")))
    lonely_lines = (lines.join(heads, ["batch_id", "order_id"], "left_anti")
                    .select("batch_id", F.lit("clean_order_details").alias("source_table"),
                            F.col("order_id").alias("identifier"),
                            F.lit("Detalle sin cabecera en el lote").alias("reason")))
    return (lonely_heads.unionByName(lonely_lines)
            .withColumn("detected_at", run_time("batch_id", **run_kw)))
