"""Lines that many documents repeat: drop them everywhere but in one document."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import identified, table
from tillstar.session import materialize

#: What :func:`documents_without_repeated_lines` returns.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (holder IS NOT NULL AND holder <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (holder IS NULL OR holder = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id
"""

_SPACE = b" \t\n\x0b\x0c\r"


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line that can count as repeated: hash of its key, document, position."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, positions = [], [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for position, line in enumerate((text or "").encode().split(b"\n")):
                    key = line.strip(_SPACE).lower()
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        keys.append(hashlib.blake2b(key, digest_size=16).digest())
                        ids.append(doc_id)
                        positions.append(position)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(positions, pa.int32())],
                ["key", "doc_id", "position"])

    return docs.mapInArrow(split, "key binary, doc_id long, position int")


class _Run:
    """The lines of one key, as they pass in order of falling ``doc_id``."""

    def __init__(self, key: bytes, opens: bool):
        self.key, self.opens = key, opens  # opens: the key may have begun in an earlier partition
        self.top = self.last = None
        self.documents = 0
        self.waiting: list[tuple] = []

    def add(self, doc_id: int, position: int, min_documents: int) -> list[tuple]:
        """The lines that are now known to go, or known to need the other partitions."""
        if doc_id != self.last:
            self.documents += 1
            self.last = doc_id
            self.top = doc_id if self.top is None else self.top
        if self.opens:
            return [(self.key, doc_id, position, None)]
        if doc_id == self.top:
            return []
        self.waiting.append((None, doc_id, position, None))
        if self.documents < min_documents:
            return []
        ready, self.waiting = self.waiting, []
        return ready

    def edge(self) -> list[tuple]:
        """What other partitions must know of this key, and its undecided lines."""
        return [(self.key, self.top, None, self.documents),
                *((self.key, doc_id, position, None) for _, doc_id, position, _ in self.waiting)]


def repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """``doc_id`` and ``position`` of every line to drop.

    A line's key is the line without white space at its ends and with A-Z lower-cased. A
    key of at least ``min_chars`` characters that at least ``min_documents`` documents
    hold stays only in the largest ``doc_id`` holding it, there in all its places.

    Keys are dealt out by ranges of hash and document, and each task streams through its
    lines in that order. The first document of a key is the one that keeps it. A frequent
    key spans several ranges, so each task also reports the keys at its two edges, at
    most two rows, and the lines that depend on them are settled by a join with these.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, out = None, []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = (pa.binary(), pa.int64(), pa.int32(), pa.int64())
            names = ("key", "doc_id", "position", "documents")
            done = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(names))
            out.clear()
            return done

        for batch in batches:
            for key, doc_id, position in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if run is None or key != run.key:
                    if run is not None and run.opens:
                        out.extend(run.edge())
                    run = _Run(key, opens=run is None)
                out.extend(run.add(doc_id, position, min_documents))
            yield rows()
        if run is not None:
            out.extend(run.edge())
            yield rows()

    order = [F.col("key"), F.col("doc_id").desc()]
    found = materialize(
        _line_keys(identified(docs, "text"), min_chars)
        .repartitionByRange(*order).sortWithinPartitions(*order, "position")
        .mapInArrow(stream, "key binary, doc_id long, position int, documents long"))
    edges = (found.where("documents IS NOT NULL").groupBy(F.col("key").alias("edge_key"))
             .agg(F.max("doc_id").alias("top"), F.sum("documents").alias("held_by")))
    lines = found.where("documents IS NULL")
    settled = (lines.where("key IS NOT NULL")
               .join(F.broadcast(edges), F.col("key") == F.col("edge_key"))  # two rows a partition at most
               .where((F.col("held_by") >= min_documents) & (F.col("doc_id") < F.col("top"))))
    return lines.where("key IS NULL").select("doc_id", "position").union(settled.select("doc_id", "position"))


def keep_bitmaps(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """For each document, which of its lines stay when repeated lines go.

    Returns ``doc_id``, ``n_dropped`` and ``keep``: a compressed bitmap in which bit i
    (lowest first) is set where line i stays; null where all lines stay. The text can then
    be cut by :func:`without_dropped` wherever it lies. Null and empty texts are one
    empty line. Rows without a ``doc_id`` are left out; repeated rows of a ``doc_id`` are
    one document.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for positions in batch.column(1).to_pylist():
                bits = np.ones((max(positions) // 8 + 1) * 8, bool)
                bits[positions] = False
                maps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(maps, pa.binary())], ["doc_id", "n_dropped", "keep"])

    dropped = (repeated_lines(docs, min_documents, min_chars).groupBy("doc_id")
               .agg(F.collect_set("position").alias("positions"))  # as many as the document has lines
               .select("doc_id", "positions", F.size("positions").cast("long").alias("n_dropped"))
               .mapInArrow(pack, "doc_id long, n_dropped long, keep binary"))
    ids = identified(docs).select(F.col("doc_id").cast("long")).distinct()
    return ids.join(dropped, "doc_id", "left").select(
        "doc_id", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), "keep")


def without_dropped(text: str | None, keep: bytes | None) -> str:
    """The lines of a text that its bitmap keeps. Lines beyond the bitmap's end stay."""
    if keep is None:
        return text or ""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little").tolist()
    lines = (text or "").split("\n")
    return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of the stored documents and a digest of what stays of each text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, dropped, keeps = batch.columns
            texts, keeps = texts.to_pylist(), keeps.to_pylist()
            kept = [without_dropped(t, k).encode() for t, k in zip(texts, keeps, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([(t or "").count("\n") + 1 for t in texts], pa.int64()), dropped,
                 pa.array([hashlib.sha256(t).hexdigest() for t in kept])],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    docs = table(spark, root, "documents")
    return (docs.select("doc_id", "text").join(keep_bitmaps(docs), "doc_id")
            .select("doc_id", "text", "n_dropped", "keep")
            .mapInArrow(apply, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"))
