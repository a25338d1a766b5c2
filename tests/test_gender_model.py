"""The first-name gender model: small made-up rows, and held-out accuracy on the feeds."""

from __future__ import annotations

from tillstar import jobs
from tillstar.operators import gender_model as gm
from tillstar.sources.feeds import read_feed

from .conftest import data_dir


def test_model_learns_names_and_endings(spark):
    # Made-up customers: the names and codes are invented for the test.
    rows = [(1, "Lucía Pérez", "F"), (2, "LUCIA  Gómez", "f "), (3, "Lucia Ruiz", "M"),
            (4, "Tomás Díaz", "M"), (5, "Tomas Vera", "M"), (6, "Carolina Paz", "F"),
            (7, "Paulina Soto", "F"), (8, "Ernesto Gil", "X"), (9, None, "F"), (9, None, "F")]
    customers = spark.createDataFrame(rows, "customer_id bigint, customer_name string, gender string")
    examples = gm.labelled(customers)
    assert examples.count() == 7
    model = gm.train(examples)
    probe = spark.createDataFrame([("Lucía",), ("Tomás",), ("Marina",), ("",)], "customer_name string")
    p = {r["first_name"]: r["p_female"] for r in model.score(probe).collect()}
    assert p["lucia"] > 0.5 and p["tomas"] < 0.5
    assert p["marina"] > 0.5          # unseen name, feminine ending "na"
    assert p[None] is None


def test_held_out_accuracy_beats_the_majority_label(spark):
    examples = gm.labelled(read_feed(spark, data_dir("sf0.01"), "customers"))
    train, test = gm.holdout_split(examples)
    assert train.join(test, "customer_id").isEmpty()
    r = gm.evaluate(gm.train(train), test).first()
    assert r["test_rows"] > 50
    assert r["accuracy"] >= 0.8 and r["accuracy"] >= r["baseline"] + 0.2


def test_dictionary_first_then_confident_model_then_code(spark):
    df = jobs.gender_from_name_model(spark, data_dir("odd"))
    rows = [r.asDict() for r in df.collect()]
    assert len(rows) == read_feed(spark, data_dir("odd"), "customers").count()
    for r in rows:
        if r["dictionary_gender"] is not None:
            assert r["gender"] == r["dictionary_gender"]
        elif r["p_female"] is not None and (r["p_female"] >= 0.8 or r["p_female"] <= 0.2):
            assert r["gender"] == ("Femenino" if r["p_female"] >= 0.8 else "Masculino")
