"""Duplicate customers despite case, spacing and accent differences, across deliveries.

Each customer id is taken in its latest delivered version. Names, cities and
provinces are folded (lower case, accents and combining marks removed,
punctuation and repeated spaces collapsed, name words sorted). Customers sharing
a folded name and province form a block; every member is scored against the
block's lowest id only, so the candidate pairs grow linearly with the customers
even when one block is very large, and no pair list of a block is ever built.

The score weighs name similarity (one minus the edit distance over the longer
folded, word-sorted name: 1 inside these blocks, and meaningful when a coarser
blocking key is used), city similarity (the same on folded cities, a missing city
counting as half) and province equality. Pairs scoring at least ``threshold`` are
duplicates of the block's lowest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import last_row

_PRECOMPOSED = "áàäâãéèëêíìïîóòöôõúùüûçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"
NAME_WEIGHT, CITY_WEIGHT, PROVINCE_WEIGHT = 0.6, 0.3, 0.1
THRESHOLD = 0.85


def fold(c: str | Column) -> Column:
    """Lower case, accents and combining marks removed, non-letters as single spaces."""
    col = F.col(c) if isinstance(c, str) else c
    plain = F.translate(F.lower(F.regexp_replace(col, "\\p{M}+", "")), _PRECOMPOSED, _PLAIN)
    return F.trim(F.regexp_replace(plain, "[^a-z0-9]+", " "))


def name_key(c: str | Column) -> Column:
    """Folded name with its words sorted, so word order does not matter."""
    return F.array_join(F.array_sort(F.split(fold(c), " ")), " ")


def similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length; 1 for two empty strings."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(1 - F.levenshtein(a, b) / longest)


def latest_customers(customers: DataFrame) -> DataFrame:
    """Each customer id's latest delivered row (highest delivery, then latest landing)."""
    rows = customers.select("customer_id", "customer_name", "city", "province",
                            F.struct("batch_id", "landed_at").alias("_o"))
    return last_row(rows, ["customer_id"], "_o").drop("_o")


def match_duplicates(customers: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per customer id in a block of two or more: its block's lowest id and the score."""
    people = latest_customers(customers).select(
        "customer_id", name_key("customer_name").alias("name_f"), name_key("customer_name").alias("name_key"),
        fold("city").alias("city_f"), fold("province").alias("province_f"))
    people = (people.where(F.length("name_key") > 0)
              .withColumn("province_b", F.coalesce("province_f", F.lit(""))))
    block = ["name_key", "province_b"]
    heads = (people.groupBy(*block)
             .agg(F.min_by(F.struct("customer_id", "name_f", "city_f", "province_f"), "customer_id").alias("h"),
                  F.count(F.lit(1)).alias("block_size"))
             .where(F.col("block_size") > 1))
    pairs = people.join(heads, block)
    city = F.when(F.col("city_f").isNull() | F.col("h.city_f").isNull(), F.lit(0.5)).otherwise(
        similarity(F.col("city_f"), F.col("h.city_f")))
    name = similarity(F.col("name_f"), F.col("h.name_f"))
    province = F.when(F.col("province_f").eqNullSafe(F.col("h.province_f")), F.lit(1.0)).otherwise(F.lit(0.0))
    score = F.lit(NAME_WEIGHT) * name + F.lit(CITY_WEIGHT) * city + F.lit(PROVINCE_WEIGHT) * province
    out = pairs.select("customer_id", F.col("h.customer_id").alias("survivor_id"), "block_size",
                       F.round(name, 4).alias("name_score"), F.round(city, 4).alias("city_score"),
                       F.round(score, 4).alias("score"))
    return out.withColumn("is_duplicate", (F.col("score") >= threshold)
                          & (F.col("customer_id") != F.col("survivor_id")))
