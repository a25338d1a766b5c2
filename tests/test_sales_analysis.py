"""Customer segments, price changes and forecasts against plain-Python versions, on made-up sales."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillstar.operators.customers import customer_segments
from tillstar.operators.forecast import forecast_errors, forecast_sales
from tillstar.operators.prices import price_change_effect

from .conftest import assert_same_rows

FACT = "ticket long, date_sk int, store_id long, sku string, customer_code string, quantity decimal(10,2), net_amount decimal(12,2)"


def _sk(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(7)
    first = dt.date(2025, 1, 1)
    return [(i // 3, _sk(first + dt.timedelta(rng.randrange(120))), 1, f"s{rng.randrange(4)}",
             rng.choice(["N/A", *(f"c{n}" for n in range(23))]), Decimal(rng.randrange(1, 5)),
             Decimal(rng.randrange(1, 9))) for i in range(400)]


def test_segments_equal_a_count_of_lower_values(spark, lines):
    people = {}
    for ticket, day, _, _, code, _, net in lines:
        if code != "N/A":
            seen = people.setdefault(code, [0, set(), Decimal(0)])
            seen[0], seen[2] = max(seen[0], day), seen[2] + net
            seen[1].add(ticket)
    values = {c: (d, len(t), n) for c, (d, t, n) in people.items()}

    def score(code, i):
        return 1 + 5 * sum(v[i] < values[code][i] for v in values.values()) // len(values)

    assert_same_rows(customer_segments(spark.createDataFrame(lines, FACT)), [
        {"customer_code": c, "last_purchase": dt.datetime.strptime(str(v[0]), "%Y%m%d").date(), "tickets": v[1],
         "net_amount": v[2].quantize(Decimal("0.01")), "recency_score": score(c, 0), "frequency_score": score(c, 1),
         "value_score": score(c, 2)} for c, v in values.items()])


def test_equal_customers_share_a_score_and_none_give_no_rows(spark):
    fact = spark.createDataFrame([(i, 20250101, 1, "s", f"c{i}", Decimal(1), Decimal(1)) for i in range(7)], FACT)
    assert {tuple(r)[4:] for r in customer_segments(fact).collect()} == {(1, 1, 1)}
    assert customer_segments(fact.where("false")).isEmpty()


def test_price_changes_equal_a_search_of_all_lines(spark, lines):
    day = dt.date
    versions = [("s0", day(1900, 1, 1), day(2025, 2, 1), 1, "1.00"), ("s0", day(2025, 2, 1), day(2025, 2, 15), 5, "1.01"),
                ("s0", day(2025, 2, 15), None, 7, "1.01"),           # only its cost changed
                ("s1", day(1900, 1, 1), day(2025, 4, 20), 1, "2.00"), ("s1", day(2025, 4, 20), None, 16, "1.00"),
                ("unsold", day(1900, 1, 1), day(2025, 3, 1), 1, "2.00"), ("unsold", day(2025, 3, 1), None, 9, "3.00")]
    changes = [("s0", day(2025, 2, 1), "1.00", "1.01"), ("s1", day(2025, 4, 20), "2.00", "1.00"),
               ("unsold", day(2025, 3, 1), "2.00", "3.00")]

    def total(sku, start, column):
        days = {_sk(start + dt.timedelta(i)) for i in range(28)}
        return sum((r[column] for r in lines if r[3] == sku and r[1] in days), Decimal(0)).quantize(Decimal("0.01"))

    before = dt.timedelta(28)
    stored = spark.createDataFrame([(*v[:4], Decimal(v[4])) for v in versions],
                                   "sku string, valid_from date, valid_to date, start_batch long, list_price decimal(12,2)")
    assert_same_rows(price_change_effect(spark.createDataFrame(lines, FACT), stored), [
        {"sku": s, "changed_on": d, "old_price": old, "new_price": new,
         "quantity_before": total(s, d - before, 5), "quantity_after": total(s, d, 5),
         "net_before": total(s, d - before, 6), "net_after": total(s, d, 6)} for s, d, old, new in changes])


def test_forecasts_follow_the_level_and_know_nothing_of_later_sales(spark):
    cutoff = dt.date(2025, 10, 1)
    rng = random.Random(3)
    sales = [(0, _sk(cutoff + dt.timedelta(7 * week + rng.randrange(7))), store, "s", "c", Decimal(1),
              Decimal(100 * store + rng.randrange(-40, 40))) for store in (1, 2, -1) for week in range(-80, 13)]
    fact = spark.createDataFrame(sales, FACT).selectExpr("*", "'Drinks' AS category_name")
    forecasts = forecast_sales(fact)
    rows = {(r["week_start"], r["store_id"]): r for r in forecasts.collect()}
    assert set(rows) == {(cutoff + dt.timedelta(7 * w), s) for w in range(13) for s in (1, 2)}
    assert all(abs(r["forecast_net"] - 100 * s) < 35 for (_, s), r in rows.items())
    errors = forecast_errors(fact, forecasts).first()
    assert errors["forecast_error"] < 0.8 * errors["repeated_week_error"]
    blind = forecast_sales(fact.where("date_sk < 20251001")).collect()
    assert {(r["week_start"], r["store_id"]): r["forecast_net"] for r in blind} == pytest.approx(
        {k: r["forecast_net"] for k, r in rows.items()})
    assert {r["actual_net"] for r in blind} == {Decimal("0.00")}
    assert forecast_sales(fact.where("false")).isEmpty()
