"""Each query that has a SQL statement beside it must agree with DuckDB running that SQL."""

from __future__ import annotations

import re

import pytest

from tillstar import jobs

from .conftest import assert_same_rows, data_dir, duck

CHECKED = sorted(name[:-4].lower() for name in dir(jobs)
                 if re.fullmatch(r"[A-Z][A-Z0-9_]*_SQL", name))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", CHECKED)
def test_query_matches_sql(spark, query, dataset):
    root = data_dir(dataset)
    con = duck(root)
    rel = con.sql(getattr(jobs, query.upper() + "_SQL"))
    expected = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    df = getattr(jobs, query)(spark, root)
    assert df.columns == list(rel.columns)
    assert_same_rows(df, expected)


def test_some_queries_are_checked():
    assert {"validate_order_lines", "clean_customers", "quarantine_records"} <= set(CHECKED)
