"""Matching sign-up cards: made-up cards with typing slips, and held-out reviews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillstar.operators import signups
from tillstar.sources.feeds import read_feed

from .conftest import data_dir

# Invented people.
PEOPLE = "customer_id long, customer_name string, birth_date string, city string, province string"


def test_one_slip_always_leaves_a_shared_key(spark):
    people = signups.person(spark.createDataFrame([(1, "Diego Acuña", None, "Puerto Garza", "Tres Lagunas")], PEOPLE))
    typed = ["Digeo Acuña", "Dieg Acuna", "Diegoo Acuña", "DiegoAcuña", "Diebo Acuña", "DIEGO ACUÑA", "Ana Luna", None, ""]
    cards = signups.person(spark.createDataFrame(
        [(i, name, "31/02/1990", "Pto. Garza", None) for i, name in enumerate(typed)], PEOPLE))
    found = signups.candidates(cards, people)
    assert {r["signup_id"] for r in found.collect()} == set(range(6))
    alike = signups.describe(found, cards, people)
    assert alike.agg(F.min("city_likeness"), F.min("birth_missing")).first() == (1.0, 1.0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_held_out_reviews(spark, name):
    cards, reviews = (spark.read.parquet(f"{data_dir(name)}/{t}.parquet") for t in ("customer_signups", "duplicate_reviews"))
    customers = read_feed(spark, data_dir(name), "customers")
    matched = signups.match_cards(cards, customers, reviews)
    counts = matched.agg(F.count("*"), F.count_distinct("signup_id"), F.min("score"), F.max("score")).first()
    assert counts[0] >= counts[1] == cards.select("customer_id").distinct().count()
    assert 0 <= counts[2] <= counts[3] <= 1
    if name == "sf0.01":
        quality = signups.evaluate(cards, customers, reviews).first()
        assert quality["recall"] >= 0.85 and quality["precision"] >= 0.95
