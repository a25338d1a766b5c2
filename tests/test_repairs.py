"""Stored sales find members that came late, in their own months only, once, and after a crash."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.loader import WarehouseLoader

from .conftest import data_dir

KEYS = {"store": "store_id", "product": "sku", "customer": "customer_code"}


def _expected(spark, root: str, fact: list) -> dict[int, list[set]]:
    """For each fact line with an unknown member, the repairs it may get, worked out line by line.

    Repeated headers deliver a line more than once, perhaps with other ids each time; such
    a line may get what any of them leads to. All others have one set of repairs.
    """
    inserted = {}
    for r in jobs.order_line_join(spark, root).collect():
        inserted.setdefault((r["batch_id"], r["order_id"], r["order_detail_id"]), []).append(r)
    maps = {(r["map_name"], r["source_id"]): r["business_key"] for r in jobs.key_map_upsert(spark, root).collect()}
    versions = {}
    for r in jobs.dimension_history(spark, root).orderBy("version_no").collect():
        versions.setdefault((r["dimension"], r["business_key"]), []).append(r)
    out = {}
    for line in fact:
        unknown = [d for d in KEYS if line[f"{d}_sk"] == -1]
        day = dt.datetime.strptime(str(line["date_sk"]), "%Y%m%d").date()
        for source in inserted[line["origin_batch"], line["ticket"], line["line_seq"]] if unknown else []:
            repairs = set()
            for dimension in unknown:
                source_id = source[f"{dimension}_id"]
                key = source_id if dimension == "store" else maps.get((dimension, source_id))
                known = versions.get((dimension, str(key)))
                if source_id is not None and known:
                    valid = [v for v in known if v["valid_from"] <= day < (v["valid_to"] or dt.date.max)]
                    repairs.add((dimension, str(key), (valid or known)[0]["valid_from"]))
            if repairs not in out.setdefault(line["sale_sk"], []):
                out[line["sale_sk"]].append(repairs)
    return out


def _files(loader: WarehouseLoader) -> dict[str, set[str]]:
    root = loader.store.path("fact_sales").removeprefix("file:")
    return {m: set(os.listdir(f"{root}/{m}")) for m in os.listdir(root) if m.startswith("month=")}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_repair_equals_a_search_line_by_line(spark, dataset):
    root = data_dir(dataset)
    loader = WarehouseLoader(spark, root, os.path.join(spark.sparkContext.getCheckpointDir(), uuid.uuid4().hex))
    loader.load(per_run=None)
    before = {r["sale_sk"]: r.asDict() for r in loader.store.read("fact_sales").collect()}
    wanted = _expected(spark, root, list(before.values()))
    files = _files(loader)
    with pytest.raises(InterruptedError):
        loader.repair_unknown_members(stop_after_moves=2)
    assert loader.repair_unknown_members().isEmpty()  # finishes the first and finds no more
    done = loader.store.read("dimension_repairs").collect()
    got = {sale: set() for sale in wanted}
    for r in done:
        got[r["sale_sk"]].add((r["dimension"], r["business_key"], r["valid_from"]))
    assert len(done) == sum(map(len, got.values())) > 0
    assert [sale for sale in wanted if got[sale] not in wanted[sale]] == []
    assert sum(len(options) == 1 for options in wanted.values()) > 0.9 * len(wanted)
    touched = {f"month={r['month']}" for r in done}
    after_files = _files(loader)
    assert {m for m in files if files[m] != after_files[m]} == touched
    for r in done:
        line = before[r["sale_sk"]]
        line[f"{r['dimension']}_sk"] = r["member_sk"]
        line[f"{r['dimension']}_valid_from"] = r["valid_from"]
        line[KEYS[r["dimension"]]] = int(r["business_key"]) if r["dimension"] == "store" else r["business_key"]
    after = {r["sale_sk"]: r.asDict() for r in loader.store.read("fact_sales").collect()}
    assert after == before
    for dimension, key in KEYS.items():
        members = loader.store.read(f"dim_{dimension}").select(f"{dimension}_sk", F.col(key).alias("member"))
        assert loader.store.read("fact_sales").join(members, f"{dimension}_sk").where(F.col(key) != F.col("member")).isEmpty()
