"""The warehouse's declared guarantees, checked as data.

Every rule is an aggregate over one table; the fact's row rules share one
aggregate and its foreign keys are counted before they are looked up, so checking
a large warehouse is a handful of scans and small shuffles. Nothing is collected but the
counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import WAREHOUSE_SCHEMAS

# Columns that may legitimately be null: unknown ages, open versions, hashes absent
# for inserts and deletes, and free-text columns.
NULLABLE = {"age", "valid_to", "old_hash", "new_hash", "detail", "logged_at", "message"}
NOT_NULL_TABLES = ["fact_sales", "dim_date", "dim_store", "dim_product", "dim_customer",
                   "fact_changelog", "run_log"]
SURROGATE_KEYS = {"dim_date": "date_sk", "dim_store": "store_sk", "dim_product": "product_sk",
                  "dim_customer": "customer_sk", "fact_sales": "sale_sk"}
FOREIGN_KEYS = {"fk_date": ("date_sk", "dim_date"), "fk_store": ("store_sk", "dim_store"),
                "fk_product": ("product_sk", "dim_product"),
                "fk_customer": ("customer_sk", "dim_customer")}
VERSIONED = {"dim_store": "store_id", "dim_product": "sku", "dim_customer": "customer_code"}
CHANGE_TYPES = ["INSERT", "UPDATE", "DELETE"]


def _count(table: str, rule: str, offending: DataFrame) -> DataFrame:
    return offending.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.col("violations").cast("long"))


def not_null(table: str, df: DataFrame) -> DataFrame:
    cols = [f.name for f in WAREHOUSE_SCHEMAS[table].fields if f.name not in NULLABLE]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return _count(table, "not_null", df.where(any_null))


def unique_sk(table: str, df: DataFrame) -> DataFrame:
    """Rows whose surrogate key is shared with another row."""
    sk = SURROGATE_KEYS[table]
    dup = df.groupBy(sk).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("unique_sk").alias("rule"), "violations")


def one_current_version(table: str, df: DataFrame) -> DataFrame:
    """Business keys without exactly one current version."""
    key = VERSIONED[table]
    per_key = df.groupBy(key).agg(F.count_if(F.col("is_current")).alias("_current"))
    return _count(table, "one_current_version", per_key.where(F.col("_current") != 1))


def no_overlap(table: str, df: DataFrame) -> DataFrame:
    """Business keys with two versions whose [valid_from, valid_to) ranges intersect.

    Versions of a key sorted by start overlap exactly when one starts before the
    latest end among those sorted ahead of it; an open version ends at infinity.
    The window holds one key's versions, at most one per delivery.
    """
    key = VERSIONED[table]
    end = F.coalesce(F.col("valid_to"), F.lit("9999-12-31").cast("date"))
    nonempty = df.where(end > F.col("valid_from")).withColumn("_end", end)
    w = (Window.partitionBy(key).orderBy("valid_from", "_end")
         .rowsBetween(Window.unboundedPreceding, -1))
    marked = nonempty.withColumn("_prev_end", F.max("_end").over(w))
    bad = marked.where(F.col("_prev_end") > F.col("valid_from")).select(key).distinct()
    return _count(table, "no_overlap", bad)


def _rows_of(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """One-row ``counts`` (a column per rule) as (table_name, rule, violations) rows."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
                      for r in rules])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.rule", "p.violations")


def fact_row_rules(fact: DataFrame) -> DataFrame:
    """not_null and quantity_positive on the fact in one aggregate (one scan)."""
    cols = [f.name for f in WAREHOUSE_SCHEMAS["fact_sales"].fields if f.name not in NULLABLE]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    counts = fact.agg(F.count_if(any_null).alias("not_null"),
                      F.count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("quantity_positive"))
    return _rows_of("fact_sales", counts, ["not_null", "quantity_positive"])


def fact_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The four foreign-key rules: fact lines whose key no row of the dimension has.

    Lines are counted by key before they meet the dimension, so a member with a large share
    of the sales (the walk-in customer, the unknown members) is one row in the join.
    """
    parts = []
    for rule, (col, dim) in FOREIGN_KEYS.items():
        used = fact.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        missing = used.join(dims[dim].select(col), col, "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
            F.lit("fact_sales").alias("table_name"), F.lit(rule).alias("rule"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def check_warehouse(read: Callable[[str], DataFrame]) -> DataFrame:
    """One row per (table, rule) with the number of violations; all zero when sound.

    ``read`` returns a warehouse table by name. The fact, the largest table, is
    read once for its row rules, once for its key's uniqueness and once, a single
    column, for each foreign key.
    """
    tables = {t: read(t) for t in NOT_NULL_TABLES}
    parts = [not_null(t, tables[t]) for t in NOT_NULL_TABLES if t != "fact_sales"]
    fact = tables["fact_sales"]
    parts.append(fact_row_rules(fact))
    parts += [unique_sk(t, tables[t]) for t in ["dim_store", "dim_product", "dim_customer",
                                                 "dim_date", "fact_sales"]]
    parts.append(fact_foreign_keys(fact, tables))
    log = tables["fact_changelog"]
    parts.append(_count("fact_changelog", "change_type_domain",
                        log.where(~F.coalesce(F.col("change_type").isin(CHANGE_TYPES), F.lit(False)))))
    for t in VERSIONED:
        parts.append(one_current_version(t, tables[t]))
        parts.append(no_overlap(t, tables[t]))
    return reduce(DataFrame.unionByName, parts)
