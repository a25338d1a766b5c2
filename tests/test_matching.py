"""Fuzzy duplicate-customer matching on made-up rows and on the odd feed."""

from __future__ import annotations

import datetime as dt

from tillstar import jobs
from tillstar.operators.matching import match_duplicates

from .conftest import data_dir


def test_variants_of_one_person_match_and_others_do_not(spark):
    # Made-up customers: names, cities and provinces are invented for the test.
    t = dt.datetime(2024, 1, 2, 6)
    rows = [(10, "José  Pérez", "Córdoba", "Córdoba", 1), (11, "JOSE PEREZ", "cordoba", "Cordoba", 2),
            (12, "José Pérez ", "Cordoba", "Córdoba", 3),        # decomposed accents
            (13, "Pérez José", "Córdova", "Córdoba", 3),                     # word order, city typo
            (14, "José Pérez", "Rosario", "Córdoba", 4),                     # same name, other city
            (20, "Ana Gómez", "Salta", "Salta", 1), (21, "Ana Gomez", None, "Salta", 5),
            (30, "Luis Vega", "Mendoza", "Mendoza", 1), (31, "Luisa Vega", "Mendoza", "Mendoza", 1),
            (40, None, None, None, 1)]
    customers = spark.createDataFrame(
        [(i, n, c, p, b, t) for i, n, c, p, b in rows],
        "customer_id bigint, customer_name string, city string, province string, batch_id bigint, landed_at timestamp_ntz")
    got = {r["customer_id"]: r.asDict() for r in match_duplicates(customers).collect()}
    dups = {i: r["survivor_id"] for i, r in got.items() if r["is_duplicate"]}
    assert dups == {11: 10, 12: 10, 13: 10, 21: 20}
    assert not got[14]["is_duplicate"] and got[14]["survivor_id"] == 10
    assert 30 not in got and 31 not in got and 40 not in got


def test_feed_matches_are_well_formed(spark):
    df = jobs.duplicate_customer_matcher(spark, data_dir("odd"))
    rows = [r.asDict() for r in df.collect()]
    assert len({r["customer_id"] for r in rows}) == len(rows)
    assert all(r["survivor_id"] <= r["customer_id"] for r in rows)
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert any(r["is_duplicate"] for r in rows)
