"""Products that are bought together: frequent itemsets over tickets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .dimensions import SPECS


def bought_together(fact: DataFrame, min_tickets: int = 10, per_mille: int = 2) -> DataFrame:
    """All sets of two or more products that lie in many baskets.

    A basket is the set of known skus on a ticket. A set must lie in ``min_tickets``
    baskets and in ``per_mille`` thousandths of all tickets. Returns ``items`` (sorted),
    ``tickets``, ``support`` (their share of all tickets) and ``lift``: how many times
    more often the products meet than if they were bought independently.

    Patterns grow from the frequent products, each in a task of its own with the part
    of the baskets that matters to it, so no candidate sets are made and counted.
    """
    tickets = fact.select("ticket").distinct().count()
    baskets = materialize(fact.where((F.col("sku") != SPECS["product"].unknown_key) & F.col("ticket").isNotNull())
                          .groupBy("ticket").agg(F.collect_set("sku").alias("items")))
    needed = max(min_tickets, -(-per_mille * tickets // 1000))
    share = (needed - 0.5) / max(baskets.count(), needed)
    found = materialize(FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / tickets).alias("alone"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("tickets"))
    return (sets.withColumn("item", F.explode("items")).join(single, "item")
            .groupBy("items", "tickets").agg(F.product("alone").alias("independent"))
            .select("items", "tickets", (F.col("tickets") / tickets).alias("support"),
                    (F.col("tickets") / tickets / F.col("independent")).alias("lift")))
