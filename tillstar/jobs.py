"""Jobs over a feed store: each takes (spark, feeds_root) and returns a DataFrame.

``feeds_root`` is a folder holding one Parquet table per feed (``feed_customers``,
``feed_products`` ...). Where a job's result can be stated in SQL, the statement
sits beside it as ``<NAME>_SQL``; it reads the feed tables as views of the same
names and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import dimensions, quality, reports
from .operators.keys import assign_surrogate_keys
from .plans.clean import CleanBatches
from .plans.history import WarehouseHistory
from .plans.loader import WarehouseLoader
from .sources.feeds import CLEANED_FEEDS, read_feed, read_feeds

_log = logging.getLogger(__name__)


def clean_layer(spark: SparkSession, root: str) -> CleanBatches:
    return CleanBatches(read_feeds(spark, root, CLEANED_FEEDS))


# ---- validation ---------------------------------------------------------------------

def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Cost and list price checks per product row, with parsed values and reasons."""
    return quality.validate_products(read_feed(spark, root, "products"))


def validate_stores(spark: SparkSession, root: str) -> DataFrame:
    """Surface check per store row."""
    return quality.validate_stores(read_feed(spark, root, "stores"))


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Net amount check per order header."""
    return quality.validate_orders(read_feed(spark, root, "orders"))


def validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, price, discount and net checks per order line, all failures listed."""
    return quality.validate_order_lines(read_feed(spark, root, "order_details"))


_NUM = "CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim({c}, ' ') AS DECIMAL({p},2)) END"
_DATE = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN TRY_CAST(trim({c}, ' ') AS DATE) END")
_BAD = "({c} IS NOT NULL AND trim({c}, ' ') <> '' AND ({d}) IS NULL)"


def _num(c: str, p: int) -> str:
    return _NUM.format(c=c, p=p)


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _bad(c: str) -> str:
    return _BAD.format(c=c, d=_date(c))


def _reasons(*pairs: tuple[str, str]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for cond, label in pairs)
    return f"NULLIF(concat_ws(' | ', {parts}), '')"


def _validated(feed: str) -> str:
    """A feed with parsed values (``p_<col>``) and its value-rule reasons (``rule_reason``)."""
    table = f"feed_{feed}"
    if feed == "products":
        parsed = f"{_num('unit_cost', 12)} AS p_unit_cost, {_num('list_price', 12)} AS p_list_price"
        reasons = _reasons(("p_unit_cost IS NULL OR p_unit_cost < 0", "Costo<0/Nulo"),
                           ("p_list_price IS NULL OR p_list_price < 0", "Precio<0/Nulo"))
    elif feed == "stores":
        parsed = f"{_num('surface_m2', 10)} AS p_surface_m2"
        reasons = _reasons(("p_surface_m2 IS NULL OR p_surface_m2 <= 0", "Superficie<=0/Nula"))
    elif feed == "orders":
        parsed = f"{_num('net_amount', 12)} AS p_net_amount"
        reasons = _reasons(("p_net_amount IS NULL OR p_net_amount < 0", "Monto Neto<0/Nulo"))
    elif feed == "order_details":
        parsed = (f"{_num('quantity', 10)} AS p_quantity, {_num('unit_price', 12)} AS p_unit_price, "
                  f"{_num('discount_pct', 5)} AS p_discount_pct, {_num('gross_amount', 12)} AS p_gross_amount, "
                  f"{_num('discount_amount', 12)} AS p_discount_amount, {_num('net_amount', 12)} AS p_net_amount")
        reasons = _reasons(("p_quantity IS NULL OR p_quantity <= 0", "Cantidad<=0"),
                           ("p_unit_price IS NULL OR p_unit_price < 0", "Precio<0"),
                           ("p_discount_pct IS NULL OR p_discount_pct < 0", "Descuento<0"),
                           ("p_net_amount IS NULL OR p_net_amount < 0", "Neto<0"))
    else:
        return f"(SELECT *, CAST(NULL AS VARCHAR) AS rule_reason FROM {table})"
    return f"(SELECT *, {reasons} AS rule_reason FROM (SELECT *, {parsed} FROM {table}))"


VALIDATE_PRODUCTS_SQL = f"""
SELECT product_id, batch_id, p_unit_cost AS unit_cost, p_list_price AS list_price,
       rule_reason IS NULL AS is_valid, rule_reason AS error_reason
FROM {_validated('products')}
"""

VALIDATE_STORES_SQL = f"""
SELECT store_id, batch_id, p_surface_m2 AS surface_m2, rule_reason IS NULL AS is_valid, rule_reason AS error_reason
FROM {_validated('stores')}
"""

VALIDATE_ORDERS_SQL = f"""
SELECT order_id, batch_id, p_net_amount AS net_amount, rule_reason IS NULL AS is_valid, rule_reason AS error_reason
FROM {_validated('orders')}
"""

VALIDATE_ORDER_LINES_SQL = f"""
SELECT order_detail_id, order_id, batch_id, p_quantity AS quantity, p_unit_price AS unit_price,
       p_discount_pct AS discount_pct, p_net_amount AS net_amount,
       rule_reason IS NULL AS is_valid, rule_reason AS error_reason
FROM {_validated('order_details')}
"""


def bad_date_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every present date that is not a real yyyy-mm-dd date, per row and column."""
    return CleanBatches(read_feeds(spark, root, CLEANED_FEEDS)).bad_date_report()


BAD_DATE_QUARANTINE_SQL = f"""
SELECT 'stores' AS table_name, store_id AS row_id, batch_id, 'opening_date' AS column_name, opening_date AS raw_value
FROM feed_stores WHERE {_bad('opening_date')}
UNION ALL
SELECT 'customers', customer_id, batch_id, 'birth_date', birth_date FROM feed_customers WHERE {_bad('birth_date')}
UNION ALL
SELECT 'customers', customer_id, batch_id, 'registration_date', registration_date FROM feed_customers WHERE {_bad('registration_date')}
UNION ALL
SELECT 'orders', order_id, batch_id, 'order_date', order_date FROM feed_orders WHERE {_bad('order_date')}
"""


# ---- quarantine ---------------------------------------------------------------------

def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored quarantine of a full load: each rejected row's table, all reasons, raw JSON row, time."""
    return loaded_warehouse(spark, root).store.read("rejected_records").select(
        "table_name", "batch_id", "error_reason", "raw_data", "rejection_time")


def rejection_summary_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per (batch, table, reason) with their share of the table's rows."""
    layer = clean_layer(spark, root)
    rows_in = None
    for feed in ["products", "stores", "customers", "orders", "order_details"]:
        part = (layer.feeds[feed].groupBy("batch_id")
                .agg(F.lit(feed).alias("table_name"), F.count(F.lit(1)).alias("rows_in")))
        rows_in = part if rows_in is None else rows_in.unionByName(part)
    return quality.rejection_summary(layer.quarantine(), rows_in)


def _run_ts(col: str = "batch_id") -> str:
    return f"CAST(DATE '2024-01-02' + CAST(7 * ({col} - 1) AS INTEGER) AS TIMESTAMP)"


def _json(cols: list[str]) -> str:
    return "to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in cols) + "))"


_DATE_REASON = {
    "stores": _bad("opening_date"),
    "customers": f"({_bad('birth_date')} OR {_bad('registration_date')})",
    "orders": _bad("order_date"),
}

_DATE_CHECKED = {"stores", "customers", "orders"}


def _assessed(feed: str) -> str:
    """A feed with parsed values and ``error_reason``: value rules, then 'Fecha inválida'."""
    if feed in _DATE_CHECKED:
        reason = (f"NULLIF(concat_ws(' | ', rule_reason, "
                  f"CASE WHEN {_DATE_REASON[feed]} THEN 'Fecha inválida' END), '')")
    else:
        reason = "rule_reason"
    return f"(SELECT *, {reason} AS error_reason FROM {_validated(feed)})"


def _quarantine_sql() -> str:
    from .schemas import feed_columns
    parts = []
    for feed in ["products", "stores", "customers", "orders", "order_details"]:
        parts.append(f"SELECT '{feed}' AS table_name, batch_id, error_reason, "
                     f"{_json(feed_columns(feed))} AS raw_data, {_run_ts()} AS rejection_time "
                     f"FROM {_assessed(feed)} WHERE error_reason IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


QUARANTINE_RECORDS_SQL = _quarantine_sql()

REJECTION_SUMMARY_BY_BATCH_SQL = f"""
WITH q AS ({QUARANTINE_RECORDS_SQL}),
ins AS (
  SELECT batch_id, 'products' AS table_name, count(*) AS rows_in FROM feed_products GROUP BY 1
  UNION ALL SELECT batch_id, 'stores', count(*) FROM feed_stores GROUP BY 1
  UNION ALL SELECT batch_id, 'customers', count(*) FROM feed_customers GROUP BY 1
  UNION ALL SELECT batch_id, 'orders', count(*) FROM feed_orders GROUP BY 1
  UNION ALL SELECT batch_id, 'order_details', count(*) FROM feed_order_details GROUP BY 1)
SELECT q.batch_id, q.table_name, q.error_reason, count(*) AS rejected, any_value(ins.rows_in) AS rows_in,
       count(*) / any_value(ins.rows_in) AS share
FROM q JOIN ins USING (batch_id, table_name)
GROUP BY 1, 2, 3
"""


# ---- conforming ---------------------------------------------------------------------

def category_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each product row's category name, filled from the same delivery's category feed."""
    return clean_layer(spark, root).products_enriched.select(
        "product_id", "batch_id", "category_id", "category_name")


CATEGORY_ENRICH_SQL = """
SELECT p.product_id, p.batch_id, p.category_id,
       CASE WHEN p.category_name IS NOT NULL AND trim(p.category_name, ' ') <> '' THEN p.category_name
            ELSE coalesce(c.name, 'Sin Categoría') END AS category_name
FROM feed_products p
LEFT JOIN (SELECT batch_id, category_id, min(category_name) AS name FROM feed_categories GROUP BY 1, 2) c
  USING (batch_id, category_id)
"""


def gender_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Gender label per customer row: name dictionary first, then the delivered code."""
    from .operators import conform
    return conform.gender_resolution(read_feed(spark, root, "customers")).select(
        "customer_id", "batch_id", "customer_name", F.col("gender").alias("gender_code"),
        F.col("gender_label").alias("gender"))


def _dictionary_values() -> str:
    from .functions.names import name_dictionary
    return ", ".join(f"({r}, '{k}', '{lbl}')" for r, k, lbl in name_dictionary())


_GENDER_EXPR = """coalesce(
  (SELECT arg_max(d.label, d.rank) FROM name_dictionary d WHERE contains(lower(c.customer_name), d.key)),
  CASE WHEN c.gender = 'F' THEN 'Femenino' WHEN c.gender = 'M' THEN 'Masculino' END, 'No Informado')"""

GENDER_RESOLUTION_SQL = f"""
WITH name_dictionary(rank, key, label) AS (VALUES {_dictionary_values()})
SELECT c.customer_id, c.batch_id, c.customer_name, c.gender AS gender_code, {_GENDER_EXPR} AS gender
FROM feed_customers c
"""

# Customers without a bad date, duplicate groups, their survivors and the accumulated map.
_CUSTOMER_CTES = f"""
cust_ok AS (SELECT * FROM feed_customers WHERE NOT {_DATE_REASON['customers']}),
grp AS (
  SELECT batch_id, customer_name, city, province,
         arg_min(customer_id, ({_date('birth_date')} IS NULL, {_date('birth_date')}, customer_id)) AS survivor_id,
         count(DISTINCT customer_id) AS ids
  FROM cust_ok WHERE customer_name IS NOT NULL AND city IS NOT NULL AND province IS NOT NULL
  GROUP BY 1, 2, 3, 4),
smap AS (
  SELECT DISTINCT c.batch_id, c.customer_name, c.city, c.province, c.customer_id, g.survivor_id
  FROM cust_ok c JOIN grp g USING (batch_id, customer_name, city, province)),
map_entries AS (SELECT customer_id, batch_id, min(survivor_id) AS survivor_id FROM smap GROUP BY 1, 2),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY c.batch_id, c.customer_name, c.city, c.province
      ORDER BY c.landed_at DESC, c.customer_id DESC NULLS LAST, c.customer_code DESC NULLS LAST,
               c.customer_name DESC NULLS LAST, c.gender DESC NULLS LAST, c.birth_date DESC NULLS LAST,
               c.city DESC NULLS LAST, c.province DESC NULLS LAST, c.region DESC NULLS LAST,
               c.customer_type DESC NULLS LAST, c.registration_date DESC NULLS LAST) AS rn
    FROM cust_ok c JOIN grp g USING (batch_id, customer_name, city, province)
    WHERE c.customer_id = g.survivor_id)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM cust_ok WHERE customer_name IS NULL OR city IS NULL OR province IS NULL),
remapped AS (
  SELECT o.*, coalesce((SELECT arg_max(m.survivor_id, m.batch_id) FROM map_entries m
                        WHERE m.customer_id = o.customer_id AND m.batch_id <= o.batch_id),
                       o.customer_id) AS mapped_customer_id
  FROM {_assessed('orders')} o),
purchases AS (
  SELECT batch_id, mapped_customer_id AS customer_id, min({_date('order_date')}) AS first_purchase
  FROM remapped WHERE mapped_customer_id IS NOT NULL AND {_date('order_date')} IS NOT NULL
  GROUP BY 1, 2),
repaired AS (
  SELECT k.*, {_date('k.registration_date')} AS reg, p.first_purchase,
         CASE WHEN p.first_purchase < {_date('k.registration_date')} THEN p.first_purchase
              ELSE {_date('k.registration_date')} END AS repaired_registration
  FROM kept k LEFT JOIN purchases p USING (batch_id, customer_id))
"""


def customer_survivor_map(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery, every id of a (name, city, province) group mapped to its oldest member."""
    return clean_layer(spark, root).survivor_map


CUSTOMER_SURVIVOR_MAP_SQL = f"WITH {_CUSTOMER_CTES} SELECT * FROM smap"


def customer_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per duplicate group, the survivor's, per delivery."""
    return clean_layer(spark, root).customers_kept.select(
        "batch_id", "customer_id", "customer_name", "city", "province")


CUSTOMER_DEDUP_SQL = f"WITH {_CUSTOMER_CTES} SELECT batch_id, customer_id, customer_name, city, province FROM kept"


def order_customer_remap(spark: SparkSession, root: str) -> DataFrame:
    """Each order pointed at its customer's survivor under the accumulated map."""
    return clean_layer(spark, root).orders_remapped.select(
        "order_id", "batch_id", "customer_id", "mapped_customer_id")


ORDER_CUSTOMER_REMAP_SQL = f"WITH {_CUSTOMER_CTES} SELECT order_id, batch_id, customer_id, mapped_customer_id FROM remapped"


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's earliest order date per delivery, rejected amounts included."""
    return clean_layer(spark, root).first_purchases


FIRST_PURCHASE_SQL = f"WITH {_CUSTOMER_CTES} SELECT * FROM purchases"


def registration_date_repair(spark: SparkSession, root: str) -> DataFrame:
    """Registration moved back to the first purchase when the customer bought earlier."""
    return clean_layer(spark, root).customers_repaired.select(
        "batch_id", "customer_id", F.col("registration").alias("registration_date"),
        "first_purchase", F.col("repaired_registration").alias("repaired_registration_date"))


REGISTRATION_DATE_REPAIR_SQL = f"""WITH {_CUSTOMER_CTES}
SELECT batch_id, customer_id, reg AS registration_date, first_purchase, repaired_registration AS repaired_registration_date
FROM repaired"""

_UNIT_CTES = f"""
unit_entries AS (
  SELECT product_id, batch_id, bool_or(contains(lower(unit), 'kg')) AS by_weight,
         bool_or(unit IS NOT NULL) AS has_unit
  FROM feed_products GROUP BY 1, 2),
rounded AS (
  SELECT l.*, u.by_weight, u.has_unit,
         CASE WHEN u.by_weight IS NULL OR u.by_weight OR NOT u.has_unit THEN l.p_quantity
              ELSE CAST(greatest(ceil(l.p_quantity), 1) AS DECIMAL(10,2)) END AS rounded_quantity
  FROM {_validated('order_details')} l
  LEFT JOIN LATERAL (SELECT * FROM unit_entries e WHERE e.product_id = l.product_id AND e.batch_id <= l.batch_id
                     ORDER BY e.batch_id DESC LIMIT 1) u ON TRUE
  WHERE l.rule_reason IS NULL)
"""


def quantity_unit_rounding(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines with quantities rounded up to whole units unless sold by weight."""
    return clean_layer(spark, root).lines_rounded.select(
        "order_detail_id", "batch_id", "product_id", F.col("p_quantity").alias("quantity"),
        "rounded_quantity")


QUANTITY_UNIT_ROUNDING_SQL = f"""
WITH {_UNIT_CTES}
SELECT order_detail_id, batch_id, product_id, p_quantity AS quantity, rounded_quantity FROM rounded
"""


# ---- clean tables -------------------------------------------------------------------

def _public(df: DataFrame) -> DataFrame:
    return df.drop("_delivered", "region") if "_delivered" in df.columns else df


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Valid product rows per delivery with typed money, filled category and 1/0 flag."""
    return _public(clean_layer(spark, root).clean_products)


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    """Valid store rows per delivery: surface and opening date typed."""
    return _public(clean_layer(spark, root).clean_stores)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers per delivery: bad dates out, duplicates merged, gender and registration fixed."""
    return clean_layer(spark, root).clean_customers.drop("_delivered")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid order headers per delivery, customer pointed at its survivor."""
    return clean_layer(spark, root).clean_orders


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid order lines per delivery, typed, quantities rounded by unit."""
    return clean_layer(spark, root).clean_order_lines


def clean_batch(spark: SparkSession, root: str) -> DataFrame:
    """Row accounting of the cleaning of every delivery: in = clean + rejected + merged."""
    return clean_layer(spark, root).summary()


CLEAN_PRODUCTS_SQL = f"""
SELECT p.product_id, p.batch_id, p.sku, p.product_name, p.category_id,
       CASE WHEN p.category_name IS NOT NULL AND trim(p.category_name, ' ') <> '' THEN p.category_name
            ELSE coalesce(c.name, 'Sin Categoría') END AS category_name,
       p.brand, p.supplier_id, p.unit, p.p_unit_cost AS unit_cost, p.p_list_price AS list_price,
       CASE WHEN p.active_flag = 'Y' THEN 1 ELSE 0 END AS active_flag, {_run_ts('p.batch_id')} AS loaded_at
FROM {_validated('products')} p
LEFT JOIN (SELECT batch_id, category_id, min(category_name) AS name FROM feed_categories GROUP BY 1, 2) c
  USING (batch_id, category_id)
WHERE p.rule_reason IS NULL
"""

CLEAN_STORES_SQL = f"""
SELECT store_id, batch_id, city, province, p_surface_m2 AS surface_m2, {_date('opening_date')} AS opening_date,
       {_run_ts()} AS loaded_at
FROM {_assessed('stores')} WHERE error_reason IS NULL
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH name_dictionary(rank, key, label) AS (VALUES {_dictionary_values()}), {_CUSTOMER_CTES}
SELECT c.customer_id, c.batch_id, c.customer_code, c.customer_name, c.gender AS gender_code,
       {_GENDER_EXPR} AS gender, {_date('c.birth_date')} AS birth_date, c.city, c.province, c.region,
       c.customer_type, c.repaired_registration AS registration_date, {_run_ts('c.batch_id')} AS loaded_at
FROM repaired c
"""

CLEAN_ORDERS_SQL = f"""
WITH {_CUSTOMER_CTES}
SELECT order_id, batch_id, {_date('order_date')} AS order_date, store_id, mapped_customer_id AS customer_id,
       p_net_amount AS net_amount, {_run_ts()} AS loaded_at
FROM remapped WHERE error_reason IS NULL
"""

CLEAN_ORDER_LINES_SQL = f"""
WITH {_UNIT_CTES}
SELECT order_detail_id, batch_id, order_id, product_id, rounded_quantity AS quantity, p_unit_price AS unit_price,
       p_discount_pct AS discount_pct, p_gross_amount AS gross_amount, p_discount_amount AS discount_amount,
       p_net_amount AS net_amount, {_run_ts()} AS loaded_at
FROM rounded
"""

CLEAN_BATCH_SQL = f"""
WITH {_CUSTOMER_CTES},
acc AS (
  SELECT batch_id, 'products' AS feed, count(*) AS rows_in, count(*) FILTER (WHERE error_reason IS NOT NULL) AS rows_rejected,
         count(*) FILTER (WHERE error_reason IS NULL) AS rows_clean FROM {_assessed('products')} GROUP BY 1
  UNION ALL
  SELECT batch_id, 'stores', count(*), count(*) FILTER (WHERE error_reason IS NOT NULL),
         count(*) FILTER (WHERE error_reason IS NULL) FROM {_assessed('stores')} GROUP BY 1
  UNION ALL
  SELECT batch_id, 'orders', count(*), count(*) FILTER (WHERE error_reason IS NOT NULL),
         count(*) FILTER (WHERE error_reason IS NULL) FROM {_assessed('orders')} GROUP BY 1
  UNION ALL
  SELECT batch_id, 'order_details', count(*), count(*) FILTER (WHERE error_reason IS NOT NULL),
         count(*) FILTER (WHERE error_reason IS NULL) FROM {_assessed('order_details')} GROUP BY 1
  UNION ALL
  SELECT f.batch_id, 'customers', count(*), count(*) FILTER (WHERE {_DATE_REASON['customers']}),
         any_value(coalesce(k.n, 0))
  FROM feed_customers f LEFT JOIN (SELECT batch_id, count(*) AS n FROM kept GROUP BY 1) k USING (batch_id)
  GROUP BY 1)
SELECT batch_id, feed, rows_in, rows_clean, rows_rejected, rows_in - rows_clean - rows_rejected AS rows_merged FROM acc
"""


# ---- customer-level reports -----------------------------------------------------------

def customer_age(spark: SparkSession, root: str) -> DataFrame:
    """Age at the run date two ways: completed calendar years, and days over 365.25."""
    from .functions.calendar import age_by_days, age_calendar, run_date
    from .functions.parsing import parse_iso_date
    c = read_feed(spark, root, "customers").withColumn("birth", parse_iso_date("birth_date"))
    return (c.where(F.col("birth").isNotNull())
            .select("customer_id", "batch_id", F.col("birth").alias("birth_date"),
                    age_calendar("birth", run_date("batch_id")).alias("age_calendar"),
                    age_by_days("birth", run_date("batch_id")).alias("age_by_days")))


CUSTOMER_AGE_SQL = f"""
SELECT customer_id, batch_id, b AS birth_date,
       CAST(year(r) - year(b) - CASE WHEN (month(r), day(r)) < (month(b), day(b)) THEN 1 ELSE 0 END AS INTEGER) AS age_calendar,
       CAST(trunc((r - b) / 365.25) AS INTEGER) AS age_by_days
FROM (SELECT *, {_date('birth_date')} AS b, CAST(DATE '2024-01-02' + CAST(7 * (batch_id - 1) AS INTEGER) AS DATE) AS r
      FROM feed_customers)
WHERE b IS NOT NULL
"""


def customer_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate-customer merging per delivery: groups, merged ids, rows removed, largest group."""
    layer = clean_layer(spark, root)
    groups = layer.survivor_groups
    merged = (layer.survivor_map.where(F.col("customer_id") != F.col("survivor_id"))
              .groupBy("batch_id").agg(F.count_distinct("customer_id").alias("merged_ids")))
    per_group = groups.groupBy("batch_id").agg(
        F.count_if(F.col("ids") >= 2).alias("groups"), F.max("ids").alias("largest_group"))
    dated = layer.customers_dated.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_dated"))
    kept = layer.customers_kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_kept"))
    batches = layer.feeds["customers"].select("batch_id").distinct()
    out = (batches.join(per_group, "batch_id", "left").join(merged, "batch_id", "left")
           .join(dated, "batch_id", "left").join(kept, "batch_id", "left"))
    return out.select(
        "batch_id", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
        F.coalesce("merged_ids", F.lit(0)).cast("long").alias("merged_ids"),
        (F.coalesce("_dated", F.lit(0)) - F.coalesce("_kept", F.lit(0))).cast("long").alias("rows_removed"),
        F.coalesce("largest_group", F.lit(1)).cast("long").alias("largest_group"))


CUSTOMER_MERGE_AUDIT_SQL = f"""
WITH {_CUSTOMER_CTES}
SELECT b.batch_id,
       coalesce((SELECT count(*) FROM grp g WHERE g.batch_id = b.batch_id AND g.ids >= 2), 0) AS groups,
       coalesce((SELECT count(DISTINCT customer_id) FROM smap s WHERE s.batch_id = b.batch_id
                 AND s.customer_id <> s.survivor_id), 0) AS merged_ids,
       (SELECT count(*) FROM cust_ok c WHERE c.batch_id = b.batch_id)
         - (SELECT count(*) FROM kept k WHERE k.batch_id = b.batch_id) AS rows_removed,
       coalesce((SELECT max(ids) FROM grp g WHERE g.batch_id = b.batch_id), 1) AS largest_group
FROM (SELECT DISTINCT batch_id FROM feed_customers) b
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delta delivery, clean orders by how many weeks after the sale they arrived."""
    from .functions.calendar import run_date
    o = clean_layer(spark, root).clean_orders.where(
        (F.col("batch_id") >= 2) & F.col("order_date").isNotNull())
    lag = F.floor(F.datediff(run_date("batch_id"), F.col("order_date")) / 7).cast("int")
    return (o.withColumn("lag_weeks", lag).groupBy("batch_id", "lag_weeks")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("order_id").alias("distinct_orders")))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL})
SELECT batch_id, CAST(floor((CAST(DATE '2024-01-02' + CAST(7 * (batch_id - 1) AS INTEGER) AS DATE) - order_date) / 7) AS INTEGER) AS lag_weeks,
       count(*) AS orders, count(DISTINCT order_id) AS distinct_orders
FROM o WHERE batch_id >= 2 AND order_date IS NOT NULL GROUP BY 1, 2
"""


# ---- the star and its history ---------------------------------------------------------

_HISTORIES: dict[tuple, WarehouseHistory] = {}


def history(spark: SparkSession, root: str) -> WarehouseHistory:
    """The warehouse history of a feed store, computed once per session and feed state.

    Its stages live in the checkpoint folder, so reports over the same feeds share
    one computation; a change to any feed file starts a new one.
    """
    from .sources.feeds import feeds_signature
    key = (spark.sparkContext.applicationId, feeds_signature(spark, root, CLEANED_FEEDS))
    if key not in _HISTORIES:
        _HISTORIES.clear()
        _HISTORIES[key] = WarehouseHistory(clean_layer(spark, root))
    return _HISTORIES[key]


def forget_histories() -> None:
    """Drop remembered histories (their checkpoint files stay until the session ends)."""
    _HISTORIES.clear()


def _versions_public(h: WarehouseHistory, dim: str, initial_only: bool) -> DataFrame:
    v = h.versions[dim]
    if initial_only:
        v = v.where(F.col("start_batch") == h.initial_batch)
    return v


def dim_store_initial(spark: SparkSession, root: str) -> DataFrame:
    """The first store dimension: one current version per store of the initial delivery."""
    v = _versions_public(history(spark, root), "store", True)
    v = assign_surrogate_keys(v, ["store_id"], "store_sk")
    return v.select("store_sk", "store_id", "surface_m2", "city", "province", "valid_from",
                    F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))


def dim_product_initial(spark: SparkSession, root: str) -> DataFrame:
    """The first product dimension: one current version per SKU, valid since 1900-01-01."""
    v = _versions_public(history(spark, root), "product", True)
    v = assign_surrogate_keys(v, ["sku"], "product_sk")
    return v.select("product_sk", "sku", "product_name", "brand", "category_name", "unit_cost",
                    "list_price", "valid_from", F.lit(None).cast("date").alias("valid_to"),
                    F.lit(True).alias("is_current"))


def dim_customer_initial(spark: SparkSession, root: str) -> DataFrame:
    """The first customer dimension: one current version per customer code, with age."""
    v = _versions_public(history(spark, root), "customer", True)
    v = assign_surrogate_keys(v, ["customer_code"], "customer_sk")
    return v.select("customer_sk", "customer_code", "gender", "age", "customer_type", "city",
                    "province", "valid_from", F.lit(None).cast("date").alias("valid_to"),
                    F.lit(True).alias("is_current"))


def key_map_seed(spark: SparkSession, root: str) -> DataFrame:
    """Source id to business key maps seeded from the initial delivery."""
    h = history(spark, root)
    parts = [h.key_map_entries[m].where(F.col("batch_id") == h.initial_batch)
             .select(F.lit(m).alias("map_name"), "source_id", "business_key")
             for m in ("customer", "product")]
    return parts[0].unionByName(parts[1])


def key_map_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored key maps after every delivery: per id, the latest delivery's business key."""
    store = loaded_warehouse(spark, root).store
    parts = [store.read(f"{m}_key_map").select(F.lit(m).alias("map_name"), "source_id", "business_key", "batch_id")
             for m in ("customer", "product")]
    return parts[0].unionByName(parts[1])


def _scd2(spark: SparkSession, root: str, dim: str, cols: list[str]) -> DataFrame:
    spec = dimensions.SPECS[dim]
    actions = dimensions.scd2_actions(loaded_warehouse(spark, root).versions(dim), spec)
    return actions.select("batch_id", spec.key, "action", "valid_from", "valid_to", *cols)


def scd2_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer history actions per delivery: insert, and close/open on a city or province change."""
    return _scd2(spark, root, "customer", ["city", "province"])


def scd2_product(spark: SparkSession, root: str) -> DataFrame:
    """Product history actions per delivery: insert at the run date, version on cost, price or category."""
    return _scd2(spark, root, "product", ["unit_cost", "list_price"])


def scd2_store(spark: SparkSession, root: str) -> DataFrame:
    """Store history actions per delivery: insert from opening, version on surface, city or province."""
    return _scd2(spark, root, "store", ["surface_m2", "city", "province"])


def _dimension_versions(h: WarehouseHistory) -> DataFrame:
    parts = []
    for dim, key in (("store", "store_id"), ("product", "sku"), ("customer", "customer_code")):
        parts.append(h.versions[dim].select(
            F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("business_key"),
            "start_batch", "valid_from", "valid_to", F.col("close_batch").isNull().alias("is_current"),
            *([F.col("city"), F.col("province")] if dim == "customer" else
              [F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("province")])))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the store, product and customer dimensions after all deliveries."""
    from pyspark.sql import Window
    v = _dimension_versions(history(spark, root))
    # A key's versions: at most one per delivery, so the window is bounded.
    w = Window.partitionBy("dimension", "business_key").orderBy(
        "valid_from", F.col("valid_to").asc_nulls_last(), "start_batch")
    return v.select("dimension", "business_key", F.row_number().over(w).cast("int").alias("version_no"),
                    "valid_from", "valid_to", "is_current")


def dimension_as_of(spark: SparkSession, root: str, as_of: str = "2025-06-30") -> DataFrame:
    """The customer dimension as it stood on a date: the version valid that day per customer."""
    from .functions.calendar import END_OF_TIME
    v = history(spark, root).versions["customer"]
    d = F.lit(as_of).cast("date")
    return (v.where((F.col("valid_from") <= d) & (d < F.coalesce("valid_to", F.lit(END_OF_TIME))))
            .select("customer_code", "city", "province", "valid_from"))


def dimension_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Inserted keys and closed/opened versions per delivery and dimension, zeros included."""
    h = history(spark, root)
    batches = h.delta_batches()
    grid = batches.select("batch_id", F.explode(F.array(F.lit("store"), F.lit("product"),
                                                        F.lit("customer"))).alias("dimension"))
    acts = None
    for dim in ("store", "product", "customer"):
        a = h.actions(dim).groupBy("batch_id").agg(
            F.lit(dim).alias("dimension"),
            F.count_if(F.col("action") == "insert").alias("inserted"),
            F.count_if(F.col("action") == "close").alias("closed"),
            F.count_if(F.col("action") == "open").alias("opened"))
        acts = a if acts is None else acts.unionByName(a)
    out = grid.join(acts, ["batch_id", "dimension"], "left")
    return out.select("batch_id", "dimension",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserted", "closed", "opened")])


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive keys 1..n for the initial delivery's clean lines in (order, line) order."""
    h = history(spark, root)
    lines = h.clean.clean_order_lines.where(F.col("batch_id") == h.initial_batch).select(
        "order_id", "order_detail_id")
    return assign_surrogate_keys(lines, ["order_id", "order_detail_id"], "sale_sk")


def order_line_join(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines paired with their clean headers of the same delivery."""
    return history(spark, root).sales.select(
        "batch_id", "order_id", "order_detail_id", "order_date", "store_id", "customer_id",
        "product_id", "quantity", "unit_price", "discount_amount", "net_amount")


def current_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Initial-delivery sales with the business keys of the current versions they point to."""
    h = history(spark, root)
    f = h.fact_rows.where(F.col("batch_id") == h.initial_batch)
    return f.select(F.col("ticket").alias("order_id"), F.col("line_seq").alias("order_detail_id"),
                    "store_id", "sku", "customer_code")


def business_key_translate(spark: SparkSession, root: str) -> DataFrame:
    """Delta sales with customer code and SKU from the key maps in force for their delivery."""
    h = history(spark, root)
    return h.translated.where(F.col("batch_id") > h.initial_batch).select(
        "batch_id", "order_id", "order_detail_id", "customer_code", "sku")


def as_was_join(spark: SparkSession, root: str) -> DataFrame:
    """Delta sales linked to the dimension versions valid on their order date."""
    h = history(spark, root)
    return h.fact_delta().select(
        "batch_id", F.col("ticket").alias("order_id"), F.col("line_seq").alias("order_detail_id"),
        "store_id", "store_valid_from", "sku", "product_valid_from", "customer_code",
        "customer_valid_from")


def fact_row_hash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each joined line's five measures, every delivery."""
    return history(spark, root).fact_rows.select(
        "batch_id", F.col("line_seq").alias("order_detail_id"), "quantity", "unit_price",
        "gross_amount", "discount_amount", "net_amount", "row_hash")


FACT_COLUMNS = ["ticket", "line_seq", "date_sk", "store_id", "sku", "customer_code",
                "store_valid_from", "product_valid_from", "customer_valid_from", "quantity",
                "unit_price", "gross_amount", "discount_amount", "net_amount", "row_hash"]


def fact_delta(spark: SparkSession, root: str) -> DataFrame:
    """Fact-shaped rows of every delta delivery."""
    return history(spark, root).fact_delta().select("batch_id", *FACT_COLUMNS)


def calendar_build(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension: every day between the initial delivery's first and last sale."""
    return history(spark, root).calendar_initial()


def calendar_extend(spark: SparkSession, root: str) -> DataFrame:
    """The stored date dimension after all deliveries: later sale dates it lacked added, gaps left."""
    return loaded_warehouse(spark, root).store.read("dim_date")


def ticket_split(spark: SparkSession, root: str) -> DataFrame:
    """Per delta delivery, its tickets as new or already stored, with stored line counts."""
    return history(spark, root).ticket_split()


def cdc_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every delta line's CDC action: insert, append, update or unchanged."""
    return history(spark, root).delta_classified().select(
        "batch_id", "ticket", "line_seq", "action", "row_hash")


def ticket_insert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per new ticket of each delta delivery: its line count and first line's hash."""
    return history(spark, root).ticket_insert_summary()


def cdc_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per delta delivery: new tickets, line actions and stored tickets it does not mention."""
    return history(spark, root).cdc_counts()


def cdc_insert_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows appended for new tickets, with their new surrogate keys."""
    return history(spark, root).new_fact_rows("insert").select(
        "batch_id", "sale_sk", "ticket", "line_seq", "date_sk", "sku", "net_amount",
        "row_hash", "last_updated")


def cdc_append_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows added to known tickets for lines matching no stored line."""
    return history(spark, root).new_fact_rows("append").select(
        "batch_id", "sale_sk", "ticket", "line_seq", "date_sk", "sku", "net_amount",
        "row_hash", "last_updated")


def cdc_update_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines whose re-sent version changed: old and new hash and the new net."""
    return history(spark, root).update_lines().select(
        "batch_id", "ticket", "line_seq", "old_hash", "new_hash", "net_amount")


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """The run log of a full load: a row for each delivery with status, rows processed and message."""
    return loaded_warehouse(spark, root).store.read("run_log").select(
        "run_id", "batch_id", "logged_at", "job", "status", "rows_processed", "message")


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries into a stored warehouse and report on each later one."""
    return loaded_warehouse(spark, root).load_report()


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Build a stored star from the initial delivery alone; returns its fact by business keys."""
    loader = WarehouseLoader(spark, root, _work_dir(spark, "initial"))
    loader.load(batches=[loader.initial_batch])
    return loader.fact_by_business_keys().drop(
        "store_valid_from", "product_valid_from", "customer_valid_from", "last_updated")


def load_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries into a stored warehouse; returns its fact by business keys and versions."""
    return loaded_warehouse(spark, root).fact_by_business_keys()


# ---- reports over the loaded fact ------------------------------------------------------




def _final(spark: SparkSession, root: str) -> tuple[WarehouseHistory, DataFrame]:
    h = history(spark, root)
    return h, h.final_fact


def sales_by_month_store_category(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, gross, discount, net and tickets by month, store and product category."""
    h, f = _final(spark, root)
    return reports.sales_by_month_store_category(f, h.versions["product"])


def sales_by_season_category(spark: SparkSession, root: str) -> DataFrame:
    """Net sales and tickets by year, southern-hemisphere season and category."""
    h, f = _final(spark, root)
    return reports.sales_by_season_category(f, h.versions["product"], h.calendar_final())


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, lines and tickets per day and store."""
    return reports.daily_store_sales(_final(spark, root)[1])


def product_rank_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by net sales within each store region."""
    h, f = _final(spark, root)
    return reports.product_rank_by_region(f, reports.store_regions(h.clean.feeds["stores"]))


def avg_ticket_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and mean ticket value per customer, across the customer's versions."""
    return reports.avg_ticket_by_customer(_final(spark, root)[1])


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Volume and revenue by discount level."""
    return reports.discount_impact(_final(spark, root)[1])


def unknown_member_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per month, lines and net pointing to an unknown store, product or customer."""
    return reports.unknown_member_sales(_final(spark, root)[1])


def ticket_corrections_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sale month, lines updated and appended by later deliveries and net moved."""
    h = history(spark, root)
    return reports.ticket_corrections(h.update_lines(), h.new_fact_rows("append"), h.stored_lines)


def approx_distinct_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per store and month (HyperLogLog++)."""
    return reports.approx_distinct_customers(_final(spark, root)[1])


def approx_ticket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket value per store."""
    return reports.approx_ticket_quantiles(_final(spark, root)[1])


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of all delivered order lines, with line counts."""
    return reports.frequent_products(read_feed(spark, root, "order_details"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every known customer scored by how recently, how often and for how much they bought."""
    from .operators import customers
    return customers.customer_segments(_final(spark, root)[1])


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """What each product sold in the four weeks before and after every change of its list price."""
    from .operators import prices
    h, f = _final(spark, root)
    return prices.price_change_effect(f, h.versions["product"])


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's weekly net sales per category, forecast for the quarter after a cutoff.

    The forecasts are stored with their errors beside those of repeating the last week.
    """
    from .operators import forecast
    h, f = _final(spark, root)
    sales = reports.with_category(f, h.versions["product"])
    work = _work_dir(spark, "forecast")
    forecast.forecast_sales(sales).write.parquet(f"{work}/sales_forecast")
    forecasts = spark.read.parquet(f"{work}/sales_forecast")
    forecast.forecast_errors(sales, forecasts).write.parquet(f"{work}/forecast_errors")
    _log.info("squared errors: %s", spark.read.parquet(f"{work}/forecast_errors").first())
    return forecasts


# ---- change log, absent tickets, orphans, survivor chains ----------------------------

def fact_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The stored log of a full load: every fact change, and absent tickets as informational deletes."""
    return loaded_warehouse(spark, root).store.read("fact_changelog").select(
        "change_id", "batch_id", "ticket", "change_type", "changed_at", "old_hash", "new_hash", "job", "detail")


def absent_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Per delta delivery, the ten smallest stored tickets it does not mention."""
    from .plans.history import absent_tickets as absent
    return absent(history(spark, root))


def orphan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The stored orphans of a full load: clean headers without clean lines and lines without a header."""
    return loaded_warehouse(spark, root).store.read("orphan_records").select(
        "batch_id", "source_table", "identifier", "reason", "detected_at")


def survivor_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every merged customer id resolved transitively to its final survivor."""
    from .operators import conform
    layer = clean_layer(spark, root)
    return conform.resolve_survivor_chains(conform.latest_survivor_map(layer.survivor_map))


# ---- staging ---------------------------------------------------------------------------

def _work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the shared checkpoint folder."""
    import uuid

    from .session import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/tillstar-{name}-{uuid.uuid4().hex[:12]}"


def stage_batch_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivery's ten feeds as text staging tables and report per feed what landed."""
    from .sources.feeds import read_feed
    from .sources.staging import stage_feeds
    return stage_feeds(spark, lambda feed: read_feed(spark, root, feed), _work_dir(spark, "staging"))


STAGE_BATCH_FEEDS_SQL = """
WITH counts AS (
  SELECT batch_id, 'customers' AS feed, count(*) AS n FROM feed_customers GROUP BY 1
  UNION ALL SELECT batch_id, 'products', count(*) FROM feed_products GROUP BY 1
  UNION ALL SELECT batch_id, 'stores', count(*) FROM feed_stores GROUP BY 1
  UNION ALL SELECT batch_id, 'categories', count(*) FROM feed_categories GROUP BY 1
  UNION ALL SELECT batch_id, 'orders', count(*) FROM feed_orders GROUP BY 1
  UNION ALL SELECT batch_id, 'order_details', count(*) FROM feed_order_details GROUP BY 1
  UNION ALL SELECT batch_id, 'employees', count(*) FROM feed_employees GROUP BY 1
  UNION ALL SELECT batch_id, 'payment_methods', count(*) FROM feed_payment_methods GROUP BY 1
  UNION ALL SELECT batch_id, 'promotions', count(*) FROM feed_promotions GROUP BY 1
  UNION ALL SELECT batch_id, 'suppliers', count(*) FROM feed_suppliers GROUP BY 1),
feeds(feed) AS (VALUES ('customers'), ('products'), ('stores'), ('categories'), ('orders'),
  ('order_details'), ('employees'), ('payment_methods'), ('promotions'), ('suppliers'))
SELECT b.batch_id, f.feed, CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       coalesce(c.n, 0) AS rows
FROM (SELECT DISTINCT batch_id FROM counts) b CROSS JOIN feeds f
LEFT JOIN counts c ON c.batch_id = b.batch_id AND c.feed = f.feed
"""


# ---- the stored warehouse: loading, reset, restart and its guarantees -----------------

_WAREHOUSES: dict[tuple, WarehouseLoader] = {}


def loaded_warehouse(spark: SparkSession, root: str) -> WarehouseLoader:
    """A stored warehouse with every delivery loaded, built once per session and feed state.

    It lives in a fresh folder under the shared checkpoint folder. The deltas are
    applied in one run (the history is set-based, so one run over many deliveries
    is one set of joins rather than one job chain per delivery).
    """
    from .sources.feeds import feeds_signature
    key = (spark.sparkContext.applicationId, feeds_signature(spark, root, CLEANED_FEEDS))
    if key not in _WAREHOUSES:
        loader = WarehouseLoader(spark, root, _work_dir(spark, "warehouse"))
        loader.load(per_run=None)
        _WAREHOUSES.clear()
        _WAREHOUSES[key] = loader
    return _WAREHOUSES[key]


def star_schema_reset(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivery into a new warehouse, then reset it twice; row counts per table.

    The seven star and key-map tables come back empty with their schemas; the change
    log and run log keep their rows. The second reset must report what the first did.
    """
    loader = WarehouseLoader(spark, root, _work_dir(spark, "reset"))
    loader.load(per_run=None)
    first = loader.reset().collect()
    second = loader.reset()
    if sorted(first) != sorted(second.collect()):
        raise RuntimeError("resetting twice changed the warehouse")
    return second


def restart_after_failure(spark: SparkSession, root: str, stop_after_writes: int = 7,
                          runs: int = 3) -> DataFrame:
    """Load with a crash part-way through a run's writes, restart, and return the final fact.

    The initial delivery is loaded, then the deltas in ``runs`` runs; the first delta
    run is interrupted after ``stop_after_writes`` table writes. Starting the load
    again publishes what that run had staged (or redoes it when its staging was
    incomplete) and continues, so the result equals an uninterrupted load.
    """
    loader = WarehouseLoader(spark, root, _work_dir(spark, "restart"))
    deliveries = loader.delivered_batches()
    loader.load(batches=[loader.initial_batch])
    per_run = max(1, -(-(len(deliveries) - 1) // runs))
    try:
        loader.load(per_run=per_run, stop_after_writes=stop_after_writes)
    except InterruptedError:
        pass
    loader.load(per_run=per_run)
    return loader.fact_by_business_keys()


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of violated warehouse guarantees after loading every delivery; all zero when sound."""
    from .operators.constraints import check_warehouse
    return check_warehouse(loaded_warehouse(spark, root).store.read)


# ---- learned gender ---------------------------------------------------------------------

def gender_from_name_model(spark: SparkSession, root: str) -> DataFrame:
    """Gender per customer row from a first-name model trained on the delivered codes,
    used where the fixed dictionary has no entry."""
    from .operators import gender_model
    customers = read_feed(spark, root, "customers")
    model = gender_model.train(gender_model.labelled(customers))
    return gender_model.resolve_with_model(customers, model)


def duplicate_customer_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored against the lowest id sharing their folded name and province,
    across every delivery; duplicates are flagged at the score threshold."""
    from .operators.matching import match_duplicates
    return match_duplicates(read_feed(spark, root, "customers"))


def match_signup_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each hand-typed sign-up card with the known customer it most likely belongs to."""
    from .operators.signups import match_cards
    signups, reviews = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("customer_signups", "duplicate_reviews"))
    return match_cards(signups, read_feed(spark, root, "customers"), reviews)


def replay_loaded_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per delta delivery, what re-applying it right after its load changes: all zero
    when loading is idempotent."""
    from .plans.replay import replay_effects
    return replay_effects(read_feeds(spark, root, CLEANED_FEEDS))


# ---- CSV deliveries, the clean layer, ticket dimensions --------------------------------

def load_csv_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """The fact table of a warehouse loaded from a landing area of CSV delivery folders.

    What became of every file is in the table ``staging_report`` beside the staged feeds.
    """
    from .sources.csv_deliveries import CsvLanding
    work = _work_dir(spark, "csv")
    CsvLanding(spark, landing, f"{work}/staging").stage().write.parquet(f"{work}/staging/staging_report")
    loader = WarehouseLoader(spark, f"{work}/staging", f"{work}/warehouse")
    loader.load(per_run=None)
    return loader.fact_by_business_keys()


def rebuild_from_clean_layer(spark: SparkSession, root: str) -> DataFrame:
    """Store all clean tables, load the star from them, empty it and load it from them again.

    Returns each warehouse table's rows after either load. The logs keep the first load's rows.
    """
    from .plans.clean_store import CleanLayerLoader, StoredClean
    work = _work_dir(spark, "clean")
    layer = clean_layer(spark, root)
    StoredClean(spark, f"{work}/clean").write(layer, _delivered(layer))
    loader = CleanLayerLoader(spark, f"{work}/clean", f"{work}/warehouse")
    counts = []
    for _ in range(2):
        loader.load(per_run=None)
        counts.append(loader.store.row_counts())
        if len(counts) == 1:
            loader.reset()
    return spark.createDataFrame([(t, n, counts[1][t]) for t, n in counts[0].items()],
                                 "table_name string, rows_first bigint, rows_rebuilt bigint")


def _delivered(layer: CleanBatches) -> DataFrame:
    """The deliveries that brought any of the cleaned feeds."""
    ids = None
    for feed in CLEANED_FEEDS:
        part = layer.feeds[feed].select("batch_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def seven_dimension_star(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with employee, payment method and promotion of each ticket's header."""
    from .plans.ticket_dimensions import add_ticket_dimensions
    loader = WarehouseLoader(spark, root, _work_dir(spark, "seven"))
    loader.load(per_run=None)
    return add_ticket_dimensions(loader.store, clean_layer(spark, root).orders_assessed.where("is_valid"),
                                 read_feeds(spark, root))


def late_dimension_repair(spark: SparkSession, root: str) -> DataFrame:
    """Sales of a full load whose store, product or customer became known only afterwards."""
    loader = WarehouseLoader(spark, root, _work_dir(spark, "repair"))
    loader.load(per_run=None)
    return loader.repair_unknown_members().select(
        "ticket", "line_seq", "date_sk", "dimension", "business_key", "valid_from", "net_amount")


# ---- baskets, master data changes, ticket totals ----------------------------------------

def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """All sets of products that customers often buy on one ticket, of any size."""
    from .operators.baskets import bought_together
    return bought_together(_final(spark, root)[1])


def master_data_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute that a later delivery changed on a customer, product or store."""
    from .operators.changes import master_data_changes
    parts = [master_data_changes(read_feed(spark, root, feed), feed) for feed in ("customers", "products", "stores")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _changes_sql(feed: str, entity: str, code: str) -> str:
    from .schemas import feed_columns
    key, *others = feed_columns(feed)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["landed_at", key, *others])
    values = ", ".join(f"{{'field': '{c}', 'value': nullif(trim(CAST({c} AS VARCHAR), ' '), '')}}" for c in others)
    return f"""
SELECT batch_id, '{entity}' AS entity, {key} AS entity_id, {code} AS entity_code, was, now
FROM (SELECT *, lag(now) OVER (PARTITION BY {key} ORDER BY batch_id) AS was
      FROM (SELECT *, [{values}] AS now, row_number() OVER (PARTITION BY batch_id, {key} ORDER BY {order}) AS place
            FROM feed_{feed}) WHERE place = 1)
WHERE batch_id > 1"""


MASTER_DATA_CHANGE_LOG_SQL = f"""
WITH compared AS ({_changes_sql('customers', 'customer', 'customer_code')}
UNION ALL {_changes_sql('products', 'product', 'sku')}
UNION ALL {_changes_sql('stores', 'store', 'store_name')}),
columns AS (SELECT *, unnest(range(1, 12)) AS i FROM compared),
found AS (
  SELECT *, now[i].field AS field, was[i].value AS old_value, now[i].value AS new_value
  FROM columns WHERE was IS NOT NULL AND i <= len(now)
  UNION ALL SELECT *, 0, 'NUEVO REGISTRO', NULL, NULL FROM compared WHERE was IS NULL)
SELECT batch_id, entity, entity_id, entity_code, CAST({_run_ts()} AS DATE) AS effective_date,
       CASE WHEN field = 'NUEVO REGISTRO' THEN 'INSERT'
            WHEN field = 'active_flag' AND old_value = 'Y' AND new_value = 'N' THEN 'DEACTIVATE' ELSE 'UPDATE' END AS action,
       field, old_value, new_value
FROM found WHERE field = 'NUEVO REGISTRO' OR old_value IS DISTINCT FROM new_value
"""


def ticket_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket's header total compared with the sum of its lines."""
    from .operators.changes import ticket_totals
    return ticket_totals(read_feed(spark, root, "orders"), read_feed(spark, root, "order_details"))


def _last_valid_sql(feed: str) -> str:
    from .schemas import feed_columns
    columns = feed_columns(feed)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["batch_id", "landed_at", *columns])
    return (f"SELECT * FROM {_validated(feed)} WHERE rule_reason IS NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {columns[0]} ORDER BY {order}) = 1")


TICKET_TOTAL_RECONCILIATION_SQL = f"""
WITH headers AS ({_last_valid_sql('orders')}),
sums AS (SELECT order_id, count(*) AS lines, sum(p_net_amount) AS lines_net FROM ({_last_valid_sql('order_details')}) GROUP BY 1)
SELECT order_id, p_net_amount AS header_net, coalesce(lines, 0) AS lines,
       CAST(coalesce(lines_net, 0) AS DECIMAL(22,2)) AS lines_net,
       CAST(p_net_amount - coalesce(lines_net, 0) AS DECIMAL(22,2)) AS difference
FROM headers FULL JOIN sums USING (order_id)
"""
