"""Feed layouts and warehouse table schemas.

Feeds arrive as text: identifiers are integers, everything a loader must parse and
possibly reject (money, quantities, percentages, dates, flags) stays a string
until the cleaning operators type it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Each feed's delivered columns, in file order. The first column is the feed's key.
FEED_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("customer_id", T.LongType()), ("customer_code", T.StringType()),
        ("customer_name", T.StringType()), ("gender", T.StringType()),
        ("birth_date", T.StringType()), ("city", T.StringType()),
        ("province", T.StringType()), ("region", T.StringType()),
        ("customer_type", T.StringType()), ("registration_date", T.StringType()),
    ],
    "products": [
        ("product_id", T.LongType()), ("sku", T.StringType()),
        ("product_name", T.StringType()), ("category_id", T.LongType()),
        ("category_name", T.StringType()), ("brand", T.StringType()),
        ("supplier_id", T.LongType()), ("unit", T.StringType()),
        ("unit_cost", T.StringType()), ("list_price", T.StringType()),
        ("active_flag", T.StringType()),
    ],
    "stores": [
        ("store_id", T.LongType()), ("store_name", T.StringType()),
        ("city", T.StringType()), ("province", T.StringType()),
        ("region", T.StringType()), ("store_type", T.StringType()),
        ("surface_m2", T.StringType()), ("opening_date", T.StringType()),
    ],
    "categories": [
        ("category_id", T.LongType()), ("category_name", T.StringType()),
        ("category_description", T.StringType()),
    ],
    "orders": [
        ("order_id", T.LongType()), ("order_number", T.StringType()),
        ("order_date", T.StringType()), ("order_time", T.StringType()),
        ("store_id", T.LongType()), ("customer_id", T.LongType()),
        ("employee_id", T.LongType()), ("payment_method_id", T.LongType()),
        ("promotion_id", T.LongType()), ("gross_amount", T.StringType()),
        ("discount_amount", T.StringType()), ("net_amount", T.StringType()),
    ],
    "order_details": [
        ("order_detail_id", T.LongType()), ("order_id", T.LongType()),
        ("product_id", T.LongType()), ("quantity", T.StringType()),
        ("unit_price", T.StringType()), ("discount_pct", T.StringType()),
        ("gross_amount", T.StringType()), ("discount_amount", T.StringType()),
        ("net_amount", T.StringType()),
    ],
    "employees": [
        ("employee_id", T.LongType()), ("employee_name", T.StringType()),
        ("store_id", T.LongType()), ("role", T.StringType()),
        ("hire_date", T.StringType()), ("salary_band", T.StringType()),
    ],
    "payment_methods": [
        ("payment_method_id", T.LongType()), ("payment_method_name", T.StringType()),
    ],
    "promotions": [
        ("promotion_id", T.LongType()), ("promotion_name", T.StringType()),
        ("discount_pct", T.StringType()),
    ],
    "suppliers": [
        ("supplier_id", T.LongType()), ("supplier_name", T.StringType()),
        ("city", T.StringType()), ("country", T.StringType()),
    ],
}

FEED_NAMES = list(FEED_COLUMNS)

# Columns every delivered row carries besides its feed columns.
DELIVERY_COLUMNS = [("batch_id", T.LongType()), ("landed_at", T.TimestampNTZType())]


def feed_columns(feed: str) -> list[str]:
    return [name for name, _ in FEED_COLUMNS[feed]]


def feed_schema(feed: str) -> T.StructType:
    """Typed schema of a delivered feed (ids as integers, the rest as text)."""
    return T.StructType([T.StructField(n, t) for n, t in FEED_COLUMNS[feed] + DELIVERY_COLUMNS])


def staging_schema(feed: str) -> T.StructType:
    """All-text schema of a staged feed: every value kept exactly as delivered."""
    return T.StructType([T.StructField(n, T.StringType()) for n, _ in FEED_COLUMNS[feed]]
                        + [T.StructField(n, t) for n, t in DELIVERY_COLUMNS])


_TYPES = {"INT": T.IntegerType(), "BIGINT": T.LongType(), "STRING": T.StringType(),
          "DATE": T.DateType(), "BOOLEAN": T.BooleanType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
          "DECIMAL(10,2)": T.DecimalType(10, 2), "DECIMAL(12,2)": T.DecimalType(12, 2)}


def _schema(spec: str) -> T.StructType:
    """A schema from "name TYPE, ..." using the handful of types the warehouse stores."""
    fields = []
    for part in spec.replace("(10, 2)", "(10,2)").replace("(12, 2)", "(12,2)").split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


# Warehouse tables. Monetary columns are decimals end to end, never doubles.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        "date_sk INT, full_date DATE, day INT, month INT, year INT, season STRING"),
    "dim_store": _schema(
        "store_sk BIGINT, store_id BIGINT, surface_m2 DECIMAL(10,2), city STRING, "
        "province STRING, valid_from DATE, valid_to DATE, is_current BOOLEAN"),
    "dim_product": _schema(
        "product_sk BIGINT, sku STRING, product_name STRING, brand STRING, "
        "category_name STRING, unit_cost DECIMAL(12,2), list_price DECIMAL(12,2), "
        "valid_from DATE, valid_to DATE, is_current BOOLEAN"),
    "dim_customer": _schema(
        "customer_sk BIGINT, customer_code STRING, gender STRING, age INT, "
        "customer_type STRING, city STRING, province STRING, valid_from DATE, "
        "valid_to DATE, is_current BOOLEAN"),
    "fact_sales": _schema(
        "sale_sk BIGINT, date_sk INT, store_sk BIGINT, product_sk BIGINT, "
        "customer_sk BIGINT, ticket BIGINT, line_seq BIGINT, quantity DECIMAL(10,2), "
        "unit_price DECIMAL(12,2), gross_amount DECIMAL(12,2), "
        "discount_amount DECIMAL(12,2), net_amount DECIMAL(12,2), "
        "last_updated TIMESTAMP_NTZ, row_hash STRING, month INT"),
    "customer_key_map": _schema(
        "source_id BIGINT, business_key STRING, batch_id BIGINT"),
    "product_key_map": _schema(
        "source_id BIGINT, business_key STRING, unit STRING, batch_id BIGINT"),
    "fact_changelog": _schema(
        "change_id BIGINT, batch_id BIGINT, ticket BIGINT, change_type STRING, "
        "changed_at TIMESTAMP_NTZ, old_hash STRING, new_hash STRING, job STRING, "
        "detail STRING"),
    "run_log": _schema(
        "run_id BIGINT, batch_id BIGINT, logged_at TIMESTAMP_NTZ, job STRING, "
        "status STRING, rows_processed BIGINT, message STRING"),
}

# Tables a rebuild empties; the two logs survive it.
STAR_TABLES = ["dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales",
               "customer_key_map", "product_key_map"]
LOG_TABLES = ["fact_changelog", "run_log"]
