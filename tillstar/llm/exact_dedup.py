"""Exact duplicate documents: one row of each group of equal texts stays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import identified, table

#: What :func:`document_copies` returns for the columns it shares with plain SQL.
DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY content)
"""


def _digests(docs: DataFrame, with_content: bool) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text with A-Z lower-cased; optionally the text itself.

    The text travels compressed. One compressor with one setting turns equal texts, and
    only those, into equal bytes, so comparing these compares the full content.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            texts = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]
            columns = {"doc_id": batch.column(0),
                       "digest": pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())}
            if with_content:
                columns["content"] = pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, digest binary" + (", content binary" if with_content else "")
    return identified(docs, "text").select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def exact_copies(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Group documents by equal text and choose the largest ``doc_id`` of each group.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns
    a row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Rows without a ``doc_id`` are left out; repeated rows of one
    ``doc_id`` count towards the group and share their fate; no rows give no rows.

    Copies are combined in three steps, each of which compares whole texts: every task
    first reduces its own rows, then the groups meet in ``salts`` parts, then the winners
    of the parts meet. So a text that a third of all rows share reaches its last task as
    a handful of rows. Documents find their group by digest alone, in a join that Spark
    can split where a digest is frequent.
    """
    same = ["digest", "content"]
    parts = (_digests(docs, with_content=True)
             .groupBy(*same, F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
             .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    groups = parts.groupBy(*same).agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    collision = F.raise_error(F.lit("two different texts have the same SHA-256"))
    winners = (groups.groupBy("digest")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"), F.count("*").alias("texts"))
               .select("digest", "keep_id",
                       F.when(F.col("texts") == 1, F.col("n")).otherwise(collision.cast("long"))
                       .alias("group_size")))
    return (_digests(docs, with_content=False).join(winners, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the stored documents stay when exact copies go."""
    return exact_copies(table(spark, root, "documents"))
