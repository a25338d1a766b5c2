"""From stored documents to token ids: the stages that a training corpus goes through.

Each stage takes ``(spark, docs, root)`` and returns documents with the columns that it
was given, except the last, which returns their tokens. :func:`run` writes each stage's
result to the cluster's shared folder and reads it back as the next one's input, so a
lost executor repeats part of a stage only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.bpe import VOCABULARY, encode_texts
from tillstar.llm.exact_dedup import exact_copies
from tillstar.llm.mixture import mix_documents
from tillstar.llm.ngram_join import similar_documents
from tillstar.llm.quality import score_quality
from tillstar.llm.tables import keep_rows, table
from tillstar.session import checkpoint_dir

MIXED_SHARE = 0.8  # of the tokens that reach the mixing stage


def accept_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_rows(docs, score_quality(docs, table(spark, root, "labels")).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the first, of each group that near copies link together."""
    return keep_rows(docs, similar_documents(docs).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents mixed over domains, languages and sources, each taken once at most."""
    return keep_rows(docs, mix_documents(docs, share=MIXED_SHARE, max_epochs=1.0))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("accept quality", accept_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents stored below ``root``."""
    docs = table(spark, root, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
