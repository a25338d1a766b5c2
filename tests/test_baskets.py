"""Frequent product sets against counting every subset of every basket."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

from tillstar.operators.baskets import bought_together


def test_sets_equal_plain_counts(spark):
    # Made-up tickets: some products often together, repeated lines, unknown products.
    rng = random.Random(11)
    tickets = []
    for t in range(300):
        items = set(rng.sample("abcdefgh", rng.randint(1, 4))) | (set("abc") if rng.random() < 0.2 else set())
        tickets += [(t, s) for s in items for _ in range(rng.randint(1, 2))] + [(t, "N/A")] * (t % 3 == 0)
    tickets += [(t, "N/A") for t in range(300, 360)]
    baskets = Counter()
    for t in range(300):
        items = sorted({s for ticket, s in tickets if ticket == t} - {"N/A"})
        baskets.update(c for n in range(1, len(items) + 1) for c in combinations(items, n))
    got = bought_together(spark.createDataFrame(tickets, "ticket long, sku string"), min_tickets=10, per_mille=50).collect()
    expected = {c: n for c, n in baskets.items() if len(c) > 1 and n >= 18}
    assert {tuple(r["items"]): r["tickets"] for r in got} == expected and max(map(len, expected)) > 2
    for r in got:
        alone = math.prod(baskets[i,] / 360 for i in r["items"])
        assert math.isclose(r["support"], r["tickets"] / 360) and math.isclose(r["lift"], r["support"] / alone)


def test_no_baskets(spark):
    assert bought_together(spark.createDataFrame([(1, "N/A")], "ticket long, sku string")).count() == 0
    assert bought_together(spark.createDataFrame([], "ticket long, sku string")).count() == 0
