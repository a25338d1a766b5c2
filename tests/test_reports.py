"""Report operators on a few made-up fact lines whose results can be read off."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillstar.functions.names import gender_from_name
from tillstar.operators import reports
from tillstar.operators.keys import assign_surrogate_keys

from .conftest import assert_same_rows

FACT = ("ticket string, date_sk int, store_id int, sku string, customer_code string, product_start long, "
        "batch_id long, line_seq long, dup int, net_amount decimal(18,2)")


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        ("t1", 20250105, 1, "a", "c1", 1, 1, 1, 1, Decimal("10.00")),
        ("t1", 20250105, 1, "b", "c1", 1, 1, 2, 1, Decimal("5.00")),
        ("t2", 20250106, 1, "a", "c2", 2, 2, 1, 1, Decimal("7.50")),
        ("t3", 20250701, 2, "b", "N/A", 1, 2, 1, 1, Decimal("5.00")),
        ("t4", 20250701, 3, "N/A", "c1", None, 2, 1, 1, Decimal("1.00")),
    ], FACT)


def test_season_and_category_of_the_version_sold(spark, fact):
    products = spark.createDataFrame([("a", 1, "Drinks"), ("a", 2, "Juices"), ("b", 1, "Drinks")],
                                     "sku string, start_batch long, category_name string")
    calendar = spark.createDataFrame([(20250105, 2025, "Verano"), (20250106, 2025, "Verano"),
                                      (20250701, 2025, "Invierno")], "date_sk int, year int, season string")
    expected = [("Verano", "Drinks", "15.00", 1), ("Verano", "Juices", "7.50", 1),
                ("Invierno", "Drinks", "5.00", 1), ("Invierno", "Desconocido", "1.00", 1)]
    assert_same_rows(reports.sales_by_season_category(fact, products, calendar), [
        {"year": 2025, "season": s, "category_name": c, "net_amount": Decimal(n), "tickets": t}
        for s, c, n, t in expected])


def test_equal_sales_share_a_rank(spark, fact):
    regions = spark.createDataFrame([(1, "north"), (2, "north")], "store_id int, region string")
    more = fact.union(spark.createDataFrame(
        [("t5", 20250701, 2, "b", "c1", 1, 2, 1, 1, Decimal("7.50")),
         ("t5", 20250701, 2, "c", "c1", 1, 2, 2, 1, Decimal("2.00"))], FACT))
    expected = [("north", "a", "17.50", 1), ("north", "b", "17.50", 1), ("north", "c", "2.00", 3),
                (None, "N/A", "1.00", 1)]
    assert_same_rows(reports.product_rank_by_region(more, regions), [
        {"region": r, "sku": s, "net_amount": Decimal(n), "rank": k} for r, s, n, k in expected])


def test_corrections_count_in_the_month_of_the_line_they_change(spark, fact):
    updates = spark.createDataFrame([("t1", 1, 2, 1, Decimal("6.00"), Decimal("5.00"))],
                                    "ticket string, target_batch long, line_seq long, target_dup int, "
                                    "net_amount decimal(18,2), old_net decimal(18,2)")
    appends = fact.where("ticket IN ('t2', 't3')")
    assert_same_rows(reports.ticket_corrections(updates, appends, fact), [
        {"month": 202501, "updated_lines": 1, "appended_lines": 1, "net_change": Decimal("8.50")},
        {"month": 202507, "updated_lines": 0, "appended_lines": 1, "net_change": Decimal("5.00")}])


def test_approximate_reports_are_exact_on_few_rows(spark, fact):
    assert_same_rows(reports.approx_distinct_customers(fact), [
        {"month": 202501, "store_id": 1, "customers_estimate": 2.0},
        {"month": 202507, "store_id": 3, "customers_estimate": 1.0}])
    quantiles = {r["store_id"]: r for r in reports.approx_ticket_quantiles(fact).collect()}
    assert (quantiles[1]["tickets"], quantiles[1]["p50"], quantiles[1]["p99"]) == (2, Decimal("7.50"), Decimal("15.00"))
    lines = fact.withColumnRenamed("sku", "product_id")
    assert_same_rows(reports.frequent_products(lines, share=0.4), [
        {"product_id": "a", "lines_estimate": 2.0}, {"product_id": "b", "lines_estimate": 2.0}])


def test_surrogate_keys_follow_the_stated_order(spark):
    rows = spark.createDataFrame([(i * 37 % 101, i) for i in range(1, 101)], "a long, b long").repartition(7)
    keyed = assign_surrogate_keys(rows, ["a", "b"], "sk").orderBy("sk").collect()
    assert [r["sk"] for r in keyed] == list(range(1, 101))
    assert [r["a"] for r in keyed] == sorted(r["a"] for r in keyed)


def test_last_name_of_the_dictionary_wins(spark):
    names = spark.createDataFrame([("MARIANO x",), ("Maria",), ("a.b",), ("axb",), ("none",), (None,)], "name string")
    entries = [(1, "maria", "F"), (2, "mariano", "M"), (3, "a.b", "F"), (4, "x", "F")]
    got = [r[0] for r in names.select(gender_from_name("name", entries)).collect()]
    assert got == ["F", "F", "F", "F", None, None]
    assert [r[0] for r in names.select(gender_from_name("name", entries[:3])).collect()] == [
        "M", "F", "F", None, None, None]
