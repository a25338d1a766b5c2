"""Jobs on documents, against SQL, brute force or the library they agree with, on odd rows."""

from __future__ import annotations

import hashlib
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import assert_same_rows, data_dir
from tillstar.llm import bpe, exact_dedup, languages, line_dedup, mixture, ngram_join, order_minhash, quality, toxicity
from tillstar.llm.components import connected_components

# Made up for the tests: empty, null and long texts, copies in another case, odd characters.
LINE = "This line comes back in many of these texts."
TEXTS = [
    (1, None), (2, ""), (3, "One two three four five six"), (4, "one TWO three four five six"), (5, " \t\n "),
    (6, f"{LINE}\nfirst"), (7, f"  {LINE.upper()}\nsecond\n{LINE}"), (8, f"third\n{LINE}"), (9, "short\nshort"),
    (10, "short"), (11, "É é <|endoftext|> ΟΔΥΣΣΕΥΣ İ 日本語 ½ don't\x1cx"), (12, "word " * 30_000),
    (13, " ".join(f"w{i}" for i in range(60))), (14, " ".join(f"w{i}" for i in range(58)) + " x y"), (15, "a b"),
    (-3, "A b"),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the jobs use themselves."""
    rows = spark.createDataFrame([*TEXTS, (None, "has no id")], SCHEMA)
    return rows.selectExpr("doc_id", "text", "'en' AS lang", "'s' AS source", "1 AS kept", "2 AS keep_id", "3 AS label",
                           "4 AS component_id", "5 AS tokens", "6 AS score").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id > 1000")


def _by_sql(sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", TEXTS)
    return con.execute(sql).fetchdf().to_dict("records")


def test_exact_copies_equal_sql(docs, no_docs):
    assert_same_rows(exact_dedup.exact_copies(docs), _by_sql(exact_dedup.DOCUMENT_COPIES_SQL))
    assert exact_dedup.exact_copies(no_docs).count() == 0


def test_repeated_lines_equal_sql(spark, docs, no_docs, tmp_path):
    docs.where("doc_id IS NOT NULL").write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(line_dedup.documents_without_repeated_lines(spark, str(tmp_path)),
                     _by_sql(line_dedup.REPEATED_LINES_SQL))
    assert line_dedup.keep_bitmaps(no_docs).count() == 0


def test_frequent_line_over_many_partitions(spark):
    """One line in every document spans all ranges, and still only the last document keeps it."""
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(f"{LINE}\n{LINE}").alias("text")).repartition(7)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dropped = line_dedup.repeated_lines(many).groupBy("doc_id").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r["doc_id"]: r["count"] for r in dropped} == dict.fromkeys(range(3999), 2)


def test_tokens_equal_the_tokenizer_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(file)
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in bpe.encode_texts(docs, file).collect()}
    for doc_id, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == (ids, library.decode(ids, skip_special_tokens=False)), doc_id


def test_similar_documents_equal_brute_force(docs, no_docs):
    sets = {}
    for doc_id, text in TEXTS:
        words = [w for w in (text or "").lower().replace("\x1c", "_").split()]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    expected = [{"doc_id": i, "n_shingles": len(s), "component_id": component[i]} for i, s in sets.items()]
    assert_same_rows(ngram_join.similar_documents(docs), expected)
    assert component[14] == 13 and component[15] == -3
    assert ngram_join.similar_documents(no_docs).count() == 0


def test_large_groups_of_near_copies_take_few_comparisons_each(spark, monkeypatch):
    compared, linked = [], ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    # Made up for the test: 80 copies of one text, each with a word of its own.
    texts = [" ".join(f"w{j}" if j != 3 * i else f"own{i}" for j in range(240)) for i in range(80)]
    got = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r["component_id"] for r in got} == {0}
    assert 79 <= sum(compared) <= 4 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(500, 400)], "a long, b long")))
    assert {r["node"]: r["component"] for r in found.collect()} == dict.fromkeys(range(1, 200), 0) | {500: 400}


def test_fingerprints_follow_order_and_edits(spark):
    words = [f"w{i}" for i in range(400)]
    same, half, turned = " ".join(words), " ".join(words[:200] + ["x"] * 200), " ".join(words[200:] + words[:200])
    rows = spark.createDataFrame([(1, same, same, 2), (2, same, half, 3), (3, None, "", 9), (4, turned, same[::-1], 1)],
                                 "doc_id long, text string, edited string, next_id long")
    got = {r["doc_id"]: r for r in order_minhash.compare_edits(rows).collect()}
    assert got[1]["near_edited"] == got[1]["near_next"] == 1 and got[1]["fingerprint"] == got[2]["fingerprint"]
    assert 0.05 < got[2]["near_edited"] < 0.7 and got[2]["near_next"] == 0
    assert (got[3]["near_edited"], got[3]["near_next"], got[3]["fingerprint"]) == (1, 0, "")
    assert got[4]["near_edited"] < 0.1 and got[4]["near_next"] < 1
    assert got[2]["edited_sha256"] == hashlib.sha256(half.encode()).hexdigest()


def test_budgets_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "d string, s string, tokens long")
    got = mixture.leaf_budgets(supply, ["d", "s"], {"d": {"b": 3.0}}, F.lit(400.0), 1.0)
    assert {r["s"]: round(r["budget"], 6) for r in got.collect()} == {"x": 10, "y": 90, "z": 300}


def test_mixture_takes_a_prefix_of_each_epoch(spark, docs, no_docs):
    rows = spark.range(5000).selectExpr("id AS doc_id", "if(id < 100, 'small', 'large') AS source", "10 AS n")
    got = mixture.mix(rows, ["source"], {}, "n", share=0.1, max_epochs=4.0, part_rows=50)
    sums = {r["source"]: (r["t"], r["most"]) for r in got.groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("copies")).alias("t"), F.max("copies").alias("most")).collect()}
    assert sums == {"small": (2500, 3), "large": (2500, 1)}
    assert mixture.mix_documents(docs, share=1.0, max_epochs=1.0).where("copies <> 1").count() == 0
    assert mixture.mix_documents(no_docs, share=1.0, max_epochs=1.0).count() == 0


def test_models_on_held_out_documents(spark):
    """The learned models beat fixed marks on documents whose labels they never saw."""
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    good = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    right = good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.97
    found = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert found[0] > 0.85 * found[1] and found[0] > 0.85 * found[2]
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    spoken = languages.document_languages(spark, root).where("held_out").join(known, "doc_id")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.99


def test_models_on_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(3, 1, 0), (4, 1, 1), (4, 0, 1), (9, 0, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for rows, n in ((docs, len(TEXTS)), (no_docs, 0)):
        for scored in (quality.score_quality(rows, labels), toxicity.score_toxicity(rows, labels)):
            assert [r for r in scored.collect() if not 0 <= r["score"] <= 1] == [] and scored.count() == n
        found = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(rows).collect()}
        assert len(found) == n and all(found[i] == "und" for i in (1, 2, 5) if n)


def test_grammar_weighs_clauses():
    assert toxicity.clause_findings("wyi") == "wya"
    assert toxicity.clause_findings("nwi") == "nwd"
    assert toxicity.clause_findings("ryi")[-1] == "q"
    assert toxicity.clause_findings("ty")[-1] == "k"


def test_factorisation_machine_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    pairs = sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    expected = 1 / (1 + np.exp(-(machine.weights @ x + pairs)))
    assert np.isclose(machine.score(np.zeros(6, int), np.arange(6), x, 1)[0], expected)
