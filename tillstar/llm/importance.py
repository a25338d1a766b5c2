"""Drawing documents so that the sample resembles a target corpus."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import collect_counts, count_rows, identified, stored, sum_tables, table
from tillstar.operators.keys import assign_surrogate_keys

BUCKETS = 10_000
HEAD = 50_000  # frequent words and pairs at most that every task knows
HEAD_BYTES = 48  # longer words and pairs are never in the head, which bounds its size
COUNTED_AT_ONCE = 400_000  # distinct words and pairs that a task holds while it counts
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return _WORD.findall((text or "").encode().lower())


class _States(dict):
    """CRC-32 of words: known for the head, computed for all others."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class HashedFeatures:
    """Numbers the features of texts by the CRC-32 of their bytes, modulo ``buckets``.

    Features are the words and, with ``pairs``, two words in a row joined by a space.
    ``head`` lists frequent features. Their checksums are computed once; those of other
    pairs go on from the state that the first word leaves. The head saves time only:
    every feature gets the same bucket with any head.
    """

    def __init__(self, head: list[bytes], buckets: int = BUCKETS, pairs: bool = False):
        self.buckets, self._with_pairs = buckets, pairs
        self._states = _States({f: crc32(f) for f in head if b" " not in f})
        self._pairs = {tuple(f.split(b" ")): crc32(f) % buckets for f in head if b" " in f}

    def of(self, words: list[bytes]) -> np.ndarray:
        states = list(map(self._states.__getitem__, words))
        found = np.array(states, np.int64) % self.buckets
        if not self._with_pairs:
            return found
        known, both = self._pairs, zip(pairwise(words), states, strict=False)
        return np.concatenate([found, np.array(
            [known[p] if p in known else crc32(b" " + p[1], s) % self.buckets for p, s in both], np.int64)])


def _frequent(docs: DataFrame, pairs: bool, head: int) -> list[bytes]:
    """Words, and pairs, that make up at least one in ``head`` of all in the documents, so ``head`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            short = {f: n for f, n in counts.items() if len(f) <= HEAD_BYTES}
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(short), pa.binary()), pa.array(list(short.values()), pa.int64())], ["feature", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = _words(text.as_py())
                counts.update(words)
                if pairs:
                    counts.update(map(b" ".join, pairwise(words)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") * head >= counted.agg(F.sum("n")).scalar())
    return [bytes(r["feature"]) for r in frequent.select("feature").toLocalIterator()]


def _totals(name: str, docs: DataFrame, features) -> DataFrame:
    """Rows for :func:`sum_tables` that count the features of all texts by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = features.value
        counts = np.zeros(own.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(own.of(_words(text.as_py())), minlength=own.buckets)
        yield count_rows(name, counts)

    return docs.select("text").mapInArrow(count, "name string, slice int, counts binary")


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight.

    A thousand times the logarithm, rounded down, of how much likelier the bucket is in
    the target than in the source, with one occurrence added to each bucket.
    """
    more_s, more_t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * more_s / ((s + 1) * more_t)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             pairs: bool = False, buckets: int = BUCKETS, head: int = HEAD) -> DataFrame:
    """Draw ``percent`` percent of the documents, those like the ``target`` texts more likely.

    Each document is weighed by how much likelier its hashed features are in the target
    than in all documents, and the highest sums of weight and Gumbel noise are drawn, which
    samples without replacement in proportion to the likelihood ratio. The noise depends
    only on ``seed`` and ``doc_id``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: the place in the
    draw, null for documents that weren't drawn. Documents of fewer than ``min_words`` words are never
    drawn. Null and empty texts have no features and weight 0. Rows without a ``doc_id``
    are left out; repeated rows of one are weighed and drawn each by itself. No documents
    give no rows; without target texts every bucket counts as equally likely there.
    """
    spark = docs.sparkSession
    texts = identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
    features = spark.sparkContext.broadcast(HashedFeatures(_frequent(texts, pairs, head), buckets, pairs))
    sums = collect_counts(sum_tables(_totals("source", texts, features).union(_totals("target", target, features))))
    none = np.zeros(buckets, np.int64)
    gains = spark.sparkContext.broadcast(bucket_gains(sums.get("source", none), sums.get("target", none)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, gain = features.value, gains.value
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = _words(text.as_py())
                numbers = own.of(words)
                found.append((len(words), len(numbers), int(gain[numbers].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "words", "n_features", "weight"])

    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_from.cast("double") + 0.5) / F.lit(4294967296.0))))
    scored = stored(texts.mapInArrow(weigh, "doc_id long, words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise))
    long_enough = scored.where(F.col("words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = assign_surrogate_keys(long_enough, [F.desc("score"), F.asc("doc_id")], "rank")
    rest = scored.where(F.col("words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Which of the stored documents to draw for a sample that resembles the benchmark texts."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
