"""The set-based history must equal a naive delivery-by-delivery load.

The sequential loader applies the loading rules one delivery at a time in plain
Python, starting from the same clean tables; every per-delivery and final output
of :class:`WarehouseHistory` is compared with it.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillstar import jobs

from .conftest import assert_same_rows, data_dir
from .sequential_loader import load_sequentially, run_date

CLEAN = ["clean_customers", "clean_products", "clean_stores", "clean_orders", "clean_order_lines"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def both(root, spark):
    h = jobs.history(spark, root)
    clean = {}
    for name in CLEAN:
        df = h.clean_table(name)
        clean[name] = [r.asDict(recursive=False) for r in df.collect()]
        for r in clean[name]:
            if "_delivered" in r:
                r["_delivered"] = tuple(r["_delivered"])
    batches = sorted({r["batch_id"] for rows in clean.values() for r in rows})
    return h, load_sequentially(clean, batches)


def test_final_fact(both):
    h, seq = both
    expected = [{**r, "last_updated": run_date(r["last_updated"])} for r in seq.fact]
    df = h.final_fact.select(*jobs.FACT_COLUMNS, F.col("last_updated").cast("date").alias("last_updated"))
    assert_same_rows(df, expected)


def test_cdc_actions(both):
    h, seq = both
    expected = [r for r in seq.classified if r["batch_id"] > 1]
    df = h.delta_classified().select("batch_id", "ticket", "line_seq", "action", "row_hash")
    assert_same_rows(df, expected)


def test_ticket_split(both):
    h, seq = both
    expected = [dict(zip(["batch_id", "ticket", "status", "stored_lines"], t))
                for t in seq.ticket_split if t[0] > 1]
    assert_same_rows(h.ticket_split(), expected)


@pytest.mark.parametrize("dim", ["store", "product", "customer"])
def test_dimension_actions(both, dim):
    h, seq = both
    key = {"store": "store_id", "product": "sku", "customer": "customer_code"}[dim]
    expected = [dict(zip(["batch_id", key, "action", "valid_from", "valid_to"], a[1:]))
                for a in seq.actions if a[0] == dim]
    df = h.actions(dim).select("batch_id", key, "action", "valid_from", "valid_to")
    assert_same_rows(df, expected)


def test_cdc_counts_balance(both):
    h, seq = both
    counts = {r["batch_id"]: r for r in (x.asDict() for x in h.cdc_counts().collect())}
    for b, r in counts.items():
        acts = [c["action"] for c in seq.classified if c["batch_id"] == b]
        assert r["inserted_lines"] == acts.count("insert")
        assert r["updated_lines"] == acts.count("update")
        assert r["appended_lines"] == acts.count("append")
        assert r["unchanged_lines"] == acts.count("unchanged")
        assert r["rows_processed"] == r["inserted_lines"] + r["updated_lines"] + r["appended_lines"]


# ---- reports and dimensions, worked out from the sequential load ------------------------

def _groups(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def _sums(rows, *columns):
    return {c: sum((r[c] or 0 for r in rows), Decimal(0)).quantize(Decimal("0.01")) for c in columns}


def _tickets(rows):
    return len({r["ticket"] for r in rows})


def _month(r):
    return r["date_sk"] // 100


def test_sales_by_month_store_category(both, spark, root):
    seq = both[1]

    def category(r):
        return next((v["category_name"] for v in seq.dims["product"].get(r["sku"], [])
                     if v["valid_from"] == r["product_valid_from"]), "Desconocido")

    groups = _groups(seq.fact, lambda r: (_month(r), r["store_id"], category(r)))
    expected = [{"month": m, "store_id": s, "category_name": c, "tickets": _tickets(rows),
                 **_sums(rows, "quantity", "gross_amount", "discount_amount", "net_amount")}
                for (m, s, c), rows in groups.items()]
    assert_same_rows(jobs.sales_by_month_store_category(spark, root), expected)


def test_daily_store_sales(both, spark, root):
    groups = _groups(both[1].fact, lambda r: (r["date_sk"], r["store_id"]))
    expected = [{"date_sk": d, "store_id": s, "lines": len(rows), "tickets": _tickets(rows),
                 **_sums(rows, "net_amount")} for (d, s), rows in groups.items()]
    assert_same_rows(jobs.daily_store_sales(spark, root), expected)


def test_avg_ticket_by_customer(both, spark, root):
    got = {r["customer_code"]: r for r in jobs.avg_ticket_by_customer(spark, root).collect()}
    groups = _groups(both[1].fact, lambda r: r["customer_code"])
    assert got.keys() == groups.keys()
    for code, rows in groups.items():
        total = _sums(rows, "net_amount")["net_amount"]
        assert (got[code]["tickets"], got[code]["total_net"]) == (_tickets(rows), total)
        assert got[code]["avg_ticket"] == pytest.approx(float(total / _tickets(rows)), abs=1e-6)


def test_discount_impact(both, spark, root):
    def level(r):
        return (int((r["discount_amount"] * 100 / r["gross_amount"]).quantize(Decimal(1), ROUND_HALF_UP))
                if r["gross_amount"] else None)

    expected = [{"discount_level": k, "lines": len(rows),
                 **_sums(rows, "quantity", "gross_amount", "discount_amount", "net_amount")}
                for k, rows in _groups(both[1].fact, level).items()]
    assert_same_rows(jobs.discount_impact(spark, root), expected)


def test_unknown_member_sales(both, spark, root):
    unknown = {"store": ("store_id", -1), "product": ("sku", "N/A"), "customer": ("customer_code", "N/A")}
    expected = []
    for month, rows in _groups(both[1].fact, _month).items():
        for dimension, (column, value) in unknown.items():
            own = [r for r in rows if r[column] == value]
            expected.append({"month": month, "dimension": dimension, "unknown_lines": len(own),
                             "unknown_net": _sums(own, "net_amount")["net_amount"], "total_lines": len(rows)})
    assert_same_rows(jobs.unknown_member_sales(spark, root), expected)


def test_dimension_history(both, spark, root):
    expected = []
    for dimension, keys in both[1].dims.items():
        for key, versions in keys.items():
            ordered = sorted(versions, key=lambda v: (v["valid_from"], v["valid_to"] or dt.date.max, v["start"]))
            expected += [{"dimension": dimension, "business_key": key, "version_no": n, "valid_from": v["valid_from"],
                          "valid_to": v["valid_to"], "is_current": v["valid_to"] is None}
                         for n, v in enumerate(ordered, 1)]
    assert_same_rows(jobs.dimension_history(spark, root), expected)


@pytest.mark.parametrize("dim, key", [("store", "store_id"), ("product", "sku"), ("customer", "customer_code")])
def test_initial_dimensions_are_numbered_in_key_order(both, spark, root, dim, key):
    h, seq = both
    first = {k: v[0]["valid_from"] for k, v in seq.dims[dim].items() if v[0]["start"] == h.initial_batch}
    expected = [{f"{dim}_sk": n, key: k, "valid_from": first[k]} for n, k in enumerate(sorted(first), 1)]
    got = getattr(jobs, f"dim_{dim}_initial")(spark, root)
    assert_same_rows(got.select(f"{dim}_sk", key, "valid_from"), expected)


def test_key_maps_after_every_delivery(both, spark, root):
    expected = [{"map_name": name, "source_id": i, "business_key": k}
                for name, entries in both[1].maps.items() for i, k in entries.items()]
    assert_same_rows(jobs.key_map_upsert(spark, root).select("map_name", "source_id", "business_key"), expected)
