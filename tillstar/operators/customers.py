"""Customer segments: how recently, how often and for how much each customer bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_from_sk
from ..session import materialize
from .keys import assign_surrogate_keys

GROUPS = 5
SCORES = {"recency_score": "last_purchase", "frequency_score": "tickets", "value_score": "net_amount"}


def customer_segments(fact: DataFrame) -> DataFrame:
    """Last purchase, tickets and net sales per known customer, each scored from 1 to 5.

    A score is one plus the fifths of all customers who lie strictly below the customer's
    value, so equal values share a score. Only the four values at which a score rises are
    looked up in the sorted customers and compared with every row.
    """
    # Tickets first: a customer behind a large share of the lines is combined before the shuffle.
    tickets = fact.where(F.col("customer_code") != "N/A").groupBy("customer_code", "ticket").agg(
        F.max("date_sk").alias("date_sk"), F.sum("net_amount").alias("net"))
    customers = materialize(tickets.groupBy("customer_code").agg(
        date_from_sk(F.max("date_sk")).alias("last_purchase"), F.count(F.lit(1)).alias("tickets"),
        F.sum("net").cast("decimal(22,2)").alias("net_amount")))
    total = customers.count()
    return customers.select("customer_code", *SCORES.values(), *[
        _score(customers, value, total).alias(name) for name, value in SCORES.items()])


def _score(customers: DataFrame, value: str, total: int) -> Column:
    """One, plus one for each group whose first place is taken by a smaller value."""
    places = [-(-total * group // GROUPS) for group in range(1, GROUPS)]
    sorted_values = assign_surrogate_keys(customers.select(value), [value], "place")
    found = {r["place"]: r[value] for r in sorted_values.where(F.col("place").isin(places)).collect()}
    score = F.lit(1)
    for place in places:
        if place in found:
            score = score + (F.col(value) > F.lit(found[place])).cast("int")
    return score
