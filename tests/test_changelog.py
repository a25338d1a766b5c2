"""Change log, absent tickets, orphans and survivor chains against brute-force versions.

Each expected result is computed in plain Python from the same intermediate tables
the Spark jobs start from, so the set-based formulations (pointer doubling,
bounded ticket prefixes, anti-joins) are checked against the literal rule.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators import conform
from tillstar.plans.history import absent_tickets
from tillstar.sources.feeds import read_feed
from tillstar.sources.staging import stage_feeds
from tillstar.sources.warehouse import STORE_SCHEMAS, ParquetWarehouse

from .conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_survivor_chains_follow_the_map(spark, root):
    layer = jobs.clean_layer(spark, root)
    mapping = {r["customer_id"]: r["survivor_id"]
               for r in conform.latest_survivor_map(layer.survivor_map).collect()}
    expected = []
    for cid in mapping:
        seen, cur, hops = [cid], cid, 0
        while mapping.get(cur, cur) != cur:
            cur = mapping[cur]
            hops += 1
            if cur in seen:
                cur = min(seen[seen.index(cur):])
                hops = seen.index(cur)
                break
            seen.append(cur)
        expected.append({"customer_id": cid, "final_survivor": cur, "hops": hops})
    assert_same_rows(jobs.survivor_chain_resolution(spark, root), expected)


def test_absent_tickets_are_the_smallest_unmentioned(spark, root):
    h = jobs.history(spark, root)
    first = {}
    for r in h.classified.select("ticket", "batch_id").collect():
        first[r["ticket"]] = min(first.get(r["ticket"], r["batch_id"]), r["batch_id"])
    mentioned = defaultdict(set)
    for r in h.fact_delta().select("batch_id", "ticket").collect():
        mentioned[r["batch_id"]].add(r["ticket"])
    batches = sorted(r[0] for r in h.delta_batches().collect())
    expected = []
    for b in batches:
        absent = sorted(t for t, fb in first.items() if fb < b and t not in mentioned[b])
        expected += [{"batch_id": b, "ticket": t, "rank": i + 1} for i, t in enumerate(absent[:10])]
    assert_same_rows(jobs.absent_tickets(spark, root), expected)


def test_changelog_has_one_row_per_change(spark, root):
    h = jobs.history(spark, root)
    log = [r.asDict() for r in jobs.fact_changelog(spark, root).collect()]
    assert len({r["change_id"] for r in log}) == len(log)
    kinds = Counter((r["batch_id"], r["change_type"]) for r in log)
    expect = Counter()
    for r in h.ticket_insert_summary().collect():
        expect[(r["batch_id"], "INSERT")] += 1
    for r in h.new_fact_rows("append").collect():
        expect[(r["batch_id"], "INSERT")] += 1
    for r in h.update_lines().collect():
        expect[(r["batch_id"], "UPDATE")] += 1
    for r in jobs.absent_tickets(spark, root).collect():
        expect[(r["batch_id"], "DELETE")] += 1
    assert kinds == expect
    assert all((r["old_hash"] is None) == (r["change_type"] != "UPDATE") for r in log)
    assert all(r["batch_id"] > 1 for r in log)


def test_orphans_are_one_sided_orders(spark, root):
    h = jobs.history(spark, root)
    heads, lines = defaultdict(set), defaultdict(set)
    for r in h.clean_table("clean_orders").select("batch_id", "order_id").collect():
        heads[r["batch_id"]].add(r["order_id"])
    for r in h.clean_table("clean_order_lines").select("batch_id", "order_id").collect():
        lines[r["batch_id"]].add(r["order_id"])
    expected = []
    for b in set(heads) | set(lines):
        if b <= 1:
            continue
        expected += [{"batch_id": b, "source_table": "clean_orders", "identifier": o}
                     for o in heads[b] - lines[b]]
        expected += [{"batch_id": b, "source_table": "clean_order_details", "identifier": o}
                     for o in lines[b] - heads[b]]
    df = jobs.orphan_quarantine(spark, root)
    assert_same_rows(df, expected, ["batch_id", "source_table", "identifier"])
    assert df.where("detected_at IS NULL OR reason IS NULL").isEmpty()


def test_survivor_loops_end_at_their_smallest_id(spark):
    """Loops of two and three ids, each with a tail, beside a plain chain."""
    links = [(1, 5), (5, 6), (6, 5), (20, 23), (23, 21), (21, 22), (22, 23), (30, 31), (31, 32), (32, 32)]
    got = conform.resolve_survivor_chains(spark.createDataFrame(links, "customer_id long, survivor_id long")).collect()
    assert {r["customer_id"]: (r["final_survivor"], r["hops"]) for r in got} == {
        1: (5, 1), 5: (5, 0), 6: (5, 1), 20: (21, 2), 23: (21, 1), 21: (21, 0), 22: (21, 2),
        30: (32, 2), 31: (32, 1), 32: (32, 0)}


@dataclass
class _History:
    """Just what listing absent tickets reads."""

    classified: DataFrame
    delta: DataFrame

    fact_rows = property(lambda self: self.classified)

    def fact_delta(self):
        return self.delta

    def delta_batches(self):
        return self.delta.select("batch_id").distinct()


@pytest.mark.parametrize("limit", [10, 20])
def test_absent_tickets_when_few_or_many_are_missing(spark, limit):
    """Delivery 2 lacks three tickets, delivery 3 nearly all; delivery 1 may have stored none."""
    delta = [(2, t) for t in range(4, 101)] + [(3, 50)]
    for initial in ([(1, t) for t in range(1, 101)], []):
        stored = spark.createDataFrame(initial + [(b, t) for b, t in delta], "batch_id long, ticket long")
        history = _History(stored, spark.createDataFrame(delta, "batch_id long, ticket long"))
        got = {b: [] for b in (2, 3)}
        for r in absent_tickets(history, limit).orderBy("batch_id", "rank").collect():
            got[r["batch_id"]].append(r["ticket"])
        first = 1 if initial else 4
        assert got == {2: [1, 2, 3] if initial else [], 3: list(range(first, first + limit))}


def test_logs_grow_when_a_delivery_is_loaded_again(spark, tmp_path):
    store = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    row = spark.createDataFrame([(7, 2, 1)], "change_id long, batch_id long, ticket long")
    log = store.read("fact_changelog").unionByName(row.select(
        *(F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in STORE_SCHEMAS["fact_changelog"].fields)))
    for run in ("first", "second"):
        store.stage(run, "fact_changelog", log)
        store.publish(run)
        store.publish(run)  # publishing again adds nothing
    assert store.read("fact_changelog").count() == 2


def test_an_unreadable_feed_does_not_stop_the_others(spark, tmp_path):
    def read(feed):
        if feed == "stores":
            raise OSError("truncated")  # stands for a damaged file
        return read_feed(spark, data_dir("sf0.001"), feed)

    status = {(r["feed"], r["status"]) for r in stage_feeds(spark, read, str(tmp_path)).collect()}
    assert ("stores", "failed") in status and ("orders", "loaded") in status
