"""Pointing stored sales from an unknown member to the one that a later delivery brought.

A fact line keeps the store, product and customer ids it was delivered with. Where it
points to an unknown member, its id may be known by now: through the key maps for products
and customers, directly for stores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import END_OF_TIME, date_from_sk
from .facts import DELIVERED_IDS, DIMENSION_KEYS

UNKNOWN_SK = -1


def members_by_id(versions: DataFrame, dimension: str, key_map: DataFrame | None) -> DataFrame:
    """(source_id, business_key, versions): a delivered id's member with all its versions, first to last.

    A member has at most one version for each delivery.
    """
    key = DIMENSION_KEYS[dimension]
    version = F.struct("valid_from", F.coalesce("valid_to", F.lit(END_OF_TIME)).alias("until"), "start_batch",
                       F.col(f"{dimension}_sk").alias("member_sk"))
    members = (versions.where(F.col(f"{dimension}_sk") != UNKNOWN_SK).groupBy(F.col(key).alias("business_key"))
               .agg(F.array_sort(F.collect_list(version)).alias("versions")))
    if key_map is None:
        return members.withColumn("source_id", F.col("business_key"))
    return key_map.select("source_id", "business_key").join(members, "business_key")


def find_repairs(fact: DataFrame, versions: dict[str, DataFrame], key_maps: dict[str, DataFrame]) -> DataFrame:
    """One row for each fact line and dimension that can leave the unknown member.

    The member's version valid on the sale's date is taken or, where there is none, its first.
    Lines whose id is null or still unknown give no row.
    """
    parts = []
    for dimension in DIMENSION_KEYS:
        lines = fact.where(F.col(f"{dimension}_sk") == UNKNOWN_SK).select(
            "sale_sk", "month", "ticket", "line_seq", "date_sk", "net_amount",
            F.col(DELIVERED_IDS[dimension]).alias("source_id"))
        members = members_by_id(versions[dimension], dimension, key_maps.get(dimension))
        day = date_from_sk("date_sk")
        valid = F.filter("versions", lambda v: (v["valid_from"] <= day) & (day < v["until"]))
        chosen = F.coalesce(F.get(valid, F.lit(0)), F.get("versions", F.lit(0)))
        parts.append(lines.join(members, "source_id").withColumn("chosen", chosen).select(
            "sale_sk", "month", "ticket", "line_seq", "date_sk", F.lit(dimension).alias("dimension"),
            F.col("business_key").cast("string").alias("business_key"), "chosen.valid_from", "chosen.member_sk",
            "net_amount"))
    return reduce(DataFrame.unionByName, parts)


def apply_repairs(fact: DataFrame, repairs: DataFrame) -> DataFrame:
    """The fact lines with the keys that ``repairs`` gives them; all else stays as it is."""
    member = F.struct("member_sk", "business_key", "valid_from")
    by_line = repairs.groupBy("sale_sk").agg(*[
        F.max(F.when(F.col("dimension") == d, member)).alias(f"_{d}") for d in DIMENSION_KEYS])
    out = fact.join(by_line, "sale_sk", "left")
    for dimension, key in DIMENSION_KEYS.items():
        new, known = f"_{dimension}", F.col(f"_{dimension}").isNotNull()
        out = out.withColumns({
            f"{dimension}_sk": F.coalesce(f"{new}.member_sk", f"{dimension}_sk"),
            key: F.when(known, F.col(f"{new}.business_key").cast(fact.schema[key].dataType)).otherwise(F.col(key)),
            f"{dimension}_valid_from": F.when(known, F.col(f"{new}.valid_from")).otherwise(F.col(f"{dimension}_valid_from"))})
    return out.select(*fact.columns)
