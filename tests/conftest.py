"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import json
import math
import os
import tempfile

import duckdb
import pytest

from tillstar.session import build_session

FEEDS = ["feed_customers", "feed_products", "feed_stores", "feed_categories", "feed_orders",
         "feed_order_details", "feed_employees", "feed_payment_methods", "feed_promotions",
         "feed_suppliers"]


def data_dir(name: str) -> str:
    """A data set folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tillstar-tests", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-test-ckpt-"))
    yield s
    s.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return "None"
    if isinstance(v, float):
        return "None" if math.isnan(v) else repr(round(v, 9))
    if isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return str(v)


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(r.get(c)) for c in cols) for r in records)


def assert_same_rows(spark_df, expected_records: list[dict], cols: list[str] | None = None):
    got = [r.asDict() for r in spark_df.collect()]
    cols = cols or spark_df.columns
    g, e = rows_of(got, cols), rows_of(expected_records, cols)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected\nmissing: {missing}\nextra: {extra}")
