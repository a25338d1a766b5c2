"""Mixing sources to target weights under a token budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import stored, table

#: Domain, language and source, from the root to the leaves.
LEVELS = ("domain", "lang", "source")
#: Wanted shares of the domains; other nodes share evenly with their siblings.
DOMAIN_WEIGHTS = {"prose": 0.9, "table": 0.05, "licensed": 0.05}


def domain_of(text: Column) -> Column:
    """A coarse domain from a text's own form: rows of table cells, licensed material or prose."""
    return (F.when(text.contains(" | "), "table").when(text.contains("Licensed under"), "licensed")
            .otherwise("prose"))


def _share_out(parents: DataFrame, children: DataFrame, above: list[str]) -> DataFrame:
    """Divide each parent's budget among its children by weight, no child beyond its capacity.

    With the children in order of capacity for each unit of weight, those that run short
    come first. A child runs short if the budget left by all before it, divided by the
    weight left, gives more than its capacity; all others share that rest by weight.
    """
    order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    since = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_of = Window.partitionBy(*above)
    level = ((F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
             / F.sum("weight").over(since))
    return (children.where("weight > 0").join(parents, above).withColumn("level", level)
            .withColumn("short", F.col("level") * F.col("weight") >= F.col("capacity") * (1 - 1e-9))
            .withColumn("rest", F.min(F.when(~F.col("short"), F.struct(F.col("capacity") / F.col("weight"),
                                                                      "node", "level"))).over(all_of)["level"])
            .withColumn("budget", F.when(F.col("short"), F.col("capacity").cast("double"))
                        .otherwise(F.col("rest") * F.col("weight"))))


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: Column, max_epochs: float) -> DataFrame:
    """Tokens to take from each leaf of the tree.

    ``supply`` has a row for each leaf with its ``tokens``. ``weights`` gives, for a level,
    weights by value; values without one weigh 1, and nodes of weight 0 get nothing. Budgets go down the tree from the root.
    What a node can't supply within ``max_epochs`` its siblings take over first; only
    what a whole subtree lacks goes to the siblings of its root.
    """
    capacity = (F.col("tokens") * float(max_epochs)).alias("capacity")
    nodes = supply.select(F.lit("all").alias("root"), *levels, capacity)
    budgets = nodes.groupBy("root").agg(F.sum("capacity").alias("total"), budget.alias("wanted")).select(
        "root", F.least("total", "wanted").cast("double").alias("budget"))
    for depth, name in enumerate(levels):
        above = ["root", *levels[:depth]]
        given = weights.get(name) or {}
        weight = F.coalesce(*(F.when(F.col(name) == value, F.lit(float(w))) for value, w in given.items()), F.lit(1.0))
        children = (nodes.groupBy(*above, name).agg(F.sum("capacity").alias("capacity"))
                    .withColumn("weight", weight).withColumn("node", F.col(name)))
        budgets = _share_out(budgets, children, above).select(*above, name, "budget")
    return budgets.select(*levels, "budget")


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], tokens: str,
        share: float = 1.0, max_epochs: float = 1.0, seed: int = 7, part_rows: int = 5000) -> DataFrame:
    """Choose documents so that the leaves of a tree of sources come near their target weights.

    ``docs`` has ``doc_id``, the columns of ``levels`` (null is a value of its own: an
    empty string) and a token count in the column ``tokens``. The budget is ``share`` of
    all tokens. Each leaf is read in epochs, each in an order drawn from ``seed``; taken
    is the longest prefix of whole documents within the leaf's budget. Returns the chosen
    documents: ``doc_id``, the levels, ``tokens`` and ``copies``, the number of epochs
    that the document is taken in. Rows without a ``doc_id`` and documents without tokens
    are not chosen. Repeated rows of a ``doc_id`` count and are chosen one by one.

    A leaf may hold any part of all documents: it is cut by hash into parts of about
    ``part_rows`` rows, whose token sums tell which part the budget ends in. Rows are put
    in order in that part only.
    """
    rows = stored(docs.where(F.col("doc_id").isNotNull() & (F.col(tokens) > 0)).select(
        F.col("doc_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels),
        F.col(tokens).cast("long").alias("tokens")))
    leaves = stored(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")))
    budgets = leaf_budgets(leaves, levels, weights, F.lit(share) * F.sum("capacity") / max_epochs, max_epochs)
    # Whole epochs, and what is left for the next one.
    plan = stored(leaves.withColumnRenamed("tokens", "supply").join(budgets, list(levels)).select(
        *levels, F.floor((F.col("budget") + 0.5) / F.col("supply")).alias("epochs"),
        F.ceil(F.col("n") / part_rows).alias("parts"),
        (F.col("budget") + 0.5 - F.floor((F.col("budget") + 0.5) / F.col("supply")) * F.col("supply")).alias("rest")))
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id"))
    part = F.pmod(F.shiftrightunsigned(place, 20), F.col("parts"))
    # The part of each leaf that its last epoch ends in.
    by_part = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = stored(rows.join(plan, list(levels))
                  .groupBy(*levels, "epochs", "parts", "rest", part.alias("part")).agg(F.sum("tokens").alias("in_part"))
                  .withColumn("before", F.coalesce(F.sum("in_part").over(by_part), F.lit(0)))
                  .where("before <= rest AND before + in_part > rest").withColumnRenamed("part", "last").drop("in_part"))
    dealt = rows.join(ends, list(levels)).withColumn("place", place).withColumn("part", part)
    chosen = [*levels, "doc_id", "tokens", "epochs"]
    running = Window.partitionBy(*levels).orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = dealt.where("part = last").withColumn("used", F.col("before") + F.sum("tokens").over(running)).select(
        *chosen, (F.col("used") <= F.col("rest")).cast("long").alias("more"))
    outside = dealt.where("part <> last").select(*chosen, (F.col("part") < F.col("last")).cast("long").alias("more"))
    return (outside.union(inside).withColumn("copies", F.col("epochs") + F.col("more")).where("copies > 0")
            .select("doc_id", *levels, "tokens", "copies"))


def with_domain_and_tokens(docs: DataFrame) -> DataFrame:
    """The columns that :func:`mix` needs; a token is counted for each four bytes begun."""
    return docs.select("doc_id", domain_of(F.coalesce("text", F.lit(""))).alias("domain"), "lang", "source",
                       F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4).alias("n_tokens"))


def mix_documents(docs: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Mix documents over domains, languages and sources with the weights of this module."""
    return mix(with_domain_and_tokens(docs), LEVELS, {"domain": DOMAIN_WEIGHTS}, "n_tokens", share, max_epochs)


def documents_to_weights(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents mixed to as many tokens as there are, small sources up to four times."""
    return mix_documents(table(spark, root, "documents"), share=1.0, max_epochs=4.0)
