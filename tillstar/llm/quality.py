"""Text quality as a factorisation machine sees it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import fold, identified, table
from tillstar.llm.words import Block, blocks

WORD_BUCKETS = 1 << 12
STRUCTURE = 12  # number of features besides the hashed words
TRAINING_ROWS = 12_000
HELD_OUT_FOLDS = 5  # fold 0 of these is never learned from
ACCEPTED_FROM = 0.3


def _structure(block: Block, distinct_rows: np.ndarray) -> np.ndarray:
    """For each text of a block: its length and how its characters, words and lines are made up.

    ``distinct_rows`` has the text's number once for each of its distinct words.
    """
    sizes = np.diff(block.rows)
    n_words = np.diff(block.first)
    chars, words = np.maximum(sizes, 1), np.maximum(n_words, 1)

    def share(where: np.ndarray, of: np.ndarray = chars) -> np.ndarray:
        counted = np.concatenate([[0], np.cumsum(where)])
        return (counted[block.rows[1:]] - counted[block.rows[:-1]]) / of

    d = block.data
    upper, lower, digit = (d >= 65) & (d <= 90), (d >= 97) & (d <= 122), (d >= 48) & (d <= 57)
    hashes, rows = block.hashes(), block.row_of_word()
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    by_row = [np.bincount(r, minlength=len(block)) / words for r in (rows[repeated], distinct_rows)]
    symbols = (d > 32) & (d < 127) & ~upper & ~lower & ~digit
    return np.stack([
        np.ones(len(block)), np.log1p(sizes) / 12, share(upper), share(lower), share(digit), share(symbols),
        share((d == 33) | (d == 35) | (d == 36) | (d == 37) | (d == 38) | (d == 42)), share(d == 124, words),
        share(d == 10, words), np.minimum(1, (sizes - n_words) / words / 20), *by_row], axis=1)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse rows of a block of texts: row number in the batch, feature number and value.

    Each text's hashed word counts are damped and brought to length 1; the structure
    features, metadata of the text such as its length among them, come after the words.
    """
    for block in blocks(texts):
        key = block.row_of_word() * WORD_BUCKETS + (block.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
        key, counts = np.unique(key, return_counts=True)
        row, value = key // WORD_BUCKETS, np.log1p(counts)
        value = value / np.sqrt(np.bincount(row, value * value, len(block)))[row]
        extra = _structure(block, row)
        n = len(block)
        yield (np.concatenate([row, np.repeat(np.arange(n), STRUCTURE)]) + block.at,
               np.concatenate([key % WORD_BUCKETS, np.tile(np.arange(STRUCTURE) + WORD_BUCKETS, n)]),
               np.concatenate([value, extra.ravel()]).astype(np.float32))


@dataclass
class FactorisationMachine:
    """Logistic model with a weight for each feature and, through ``factors``, for each pair."""

    weights: np.ndarray
    factors: np.ndarray

    def score(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of label 1 for each row.

        All pairs together cost no more than the features alone: the sum over pairs is half
        of (sum squared minus sum of squares), for each factor.
        """
        total = np.bincount(row, self.weights[feature] * value, n_rows)
        for factor in self.factors.T:
            part = factor[feature] * value
            total += 0.5 * (np.bincount(row, part, n_rows) ** 2 - np.bincount(row, part * part, n_rows))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, n_factors: int = 6, steps: int = 600, batch: int = 256,
            rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Learn from dense rows ``x`` and labels ``y`` by Adam on the logistic loss."""
        rng = np.random.default_rng(seed)
        both = np.concatenate([np.zeros((x.shape[1], 1)), rng.normal(0, 0.02, (x.shape[1], n_factors))],
                              axis=1).astype(np.float32)
        mean, spread = np.zeros_like(both), np.zeros_like(both)
        for step in range(1, steps + 1 if len(x) else 1):
            rows = rng.integers(0, len(x), batch)
            part, squares = x[rows], x[rows] ** 2
            sums = part @ both
            pairs = 0.5 * (sums[:, 1:] ** 2 - squares @ both[:, 1:] ** 2).sum(axis=1)
            wrong = (1 / (1 + np.exp(-np.clip(sums[:, 0] + pairs, -30, 30))) - y[rows])[:, None] / batch
            slope = np.concatenate([part.T @ wrong, part.T @ (wrong * sums[:, 1:])
                                    - both[:, 1:] * (squares.T @ wrong)], axis=1) + decay * both
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope**2 - spread)
            both -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        return FactorisationMachine(both[:, 0].copy(), both[:, 1:].copy())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, drawn by hash.

    Documents under more than one label are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learn_from)
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select(F.col("doc_id").alias("_labelled"), "label")
             .orderBy(F.xxhash64("_labelled"), "_labelled").limit(rows))
    texts = identified(docs, "text")
    return (texts.join(F.broadcast(known), texts["doc_id"] == known["_labelled"])  # no more than `rows` rows
            .select("doc_id", "text", F.col("label").cast("int").alias("label")))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit the machine on at most ``rows`` labelled documents, none of them in the held-out fold.

    The features are made by Spark's tasks and fit the driver: they are bounded by
    ``rows``. Without any labelled document every score is one half.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels_of = batch.column(2)
            for row, feature, value in features(batch.column(1)):
                cuts = np.flatnonzero(feature == WORD_BUCKETS)  # the first structure feature is in each row
                order = np.argsort(row, kind="stable")
                row, feature, value = row[order], feature[order].astype(np.int16), value[order]
                numbers, starts = np.unique(row, return_index=True)
                assert len(numbers) == len(cuts)
                ends = [*starts[1:], len(row)]
                spans = list(zip(starts, ends, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(numbers)), labels_of.take(pa.array(numbers)),
                     pa.array([feature[a:b].tobytes() for a, b in spans]),
                     pa.array([value[a:b].tobytes() for a, b in spans])], ["doc_id", "label", "features", "values"])

    sample = labelled_sample(docs, labels, "quality", fold(HELD_OUT_FOLDS) != 0, rows).mapInArrow(
        extract, "doc_id long, label int, features binary, values binary").toPandas().sort_values("doc_id")
    x = np.zeros((len(sample), WORD_BUCKETS + STRUCTURE), np.float32)
    for i, (feature, value) in enumerate(zip(sample["features"], sample["values"], strict=True)):
        x[i, np.frombuffer(feature, np.int16)] = np.frombuffer(value, np.float32)
    return FactorisationMachine.fit(x, sample["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is of good quality (label 1), by its text alone.

    Returns ``doc_id``, ``held_out`` (the model never saw this document's label),
    ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.3 on. Null and empty texts
    are scored like any other. Rows without a ``doc_id`` are left out; repeated rows are
    scored each.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for row, feature, value in features(batch.column(1)):
                at, n = row.min(), row.max() - row.min() + 1
                scores[at:at + n] = model.value.score(row - at, feature, value, n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return (identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", (fold(HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the stored documents."""
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"))
