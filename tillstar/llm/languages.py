"""The languages of a text, as a mixture inferred from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import collect_counts, count_rows, fold, identified, sum_tables, table
from tillstar.llm.words import Block, blocks

GRAM_BITS = 16  # n-grams are counted in 2 ** GRAM_BITS buckets for each language
HELD_OUT_FOLDS, HELD_OUT = 4, 2  # this fold is never learned from
UNDETERMINED = "und"

# Letters keep their byte, A-Z as a-z, and all other ASCII characters count as a space.
_CLASS = np.where(np.arange(256) >= 128, np.arange(256), 32).astype(np.uint32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(97, 123)


def _grams(block: Block) -> np.ndarray:
    """The bucket of the four bytes that end at each byte of a block."""
    c = _CLASS[block.data]
    packed = c.copy()
    for back in (1, 2, 3):
        packed[back:] |= c[:-back] << np.uint32(8 * back)
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def count_grams(docs: DataFrame) -> dict[str, np.ndarray]:
    """N-gram counts of all documents of each ``lang``; rows without a language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for block in blocks(batch.column(0)):
                grams, sizes = _grams(block), np.diff(block.rows)
                of_text = languages[block.at:block.at + len(block)]
                for language in set(of_text):
                    own = np.bincount(grams[np.repeat(of_text == language, sizes)], minlength=1 << GRAM_BITS)
                    counts[language] = counts.get(language, 0) + own
        for language, own in counts.items():
            yield count_rows(language, own)

    parts = docs.where("lang IS NOT NULL").select("text", "lang").mapInArrow(
        count, "name string, slice int, counts binary")
    return collect_counts(sum_tables(parts))


@dataclass
class LanguageMixture:
    """Languages and the log-probability of each n-gram bucket in each of them."""

    languages: list[str]
    log_p: np.ndarray

    @staticmethod
    def fit(counts: dict[str, np.ndarray]) -> LanguageMixture:
        names = sorted(counts)
        table_ = np.array([counts[n] for n in names], float).reshape(len(names), 1 << GRAM_BITS).T + 0.5
        return LanguageMixture(names, np.asfortranarray(np.log(table_ / table_.sum(axis=0)), np.float32))

    def infer(self, block: Block, steps: int = 8, penalty: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
        """The main language of each text of a block, as its number, and that language's share.

        A text is taken as words, each drawn from one of the text's languages.
        Expectation-maximisation finds the shares of a set of languages from the words'
        n-gram likelihoods. The set begins with the single best language; the one that could
        add most joins as long as the likelihood gains more than ``penalty`` times the
        logarithm of the number of words.
        """
        n, k = len(block), len(self.languages)
        row = block.row_of_word()
        if not len(row) or not k:
            return np.zeros(n, int), np.zeros(n)
        # Each word with the character after it; n-grams reach back over its beginning.
        grams = _grams(block)
        stops = np.minimum(block.ends + 1, len(grams))
        words = np.empty((k, len(row)), np.float32)
        for i in range(k):
            sums = np.concatenate([[0.0], np.cumsum(self.log_p[:, i][grams], dtype=np.float64)])
            words[i] = sums[stops] - sums[block.starts]
        words -= words.max(axis=0)
        cost = penalty * np.log(np.diff(block.first) + 1)
        single = np.stack([np.bincount(row, w, n) for w in words])
        main, value = single.argmax(axis=0), single.max(axis=0)
        share = (np.diff(block.first) > 0).astype(float)
        texts, sets = np.arange(n), main[None]  # the texts whose sets still grow, and the sets
        for _ in range(1, k):
            # A mixture is never likelier than each word in its own best language of the set.
            so_far = np.take_along_axis(words, sets[:, row], axis=0).max(axis=0)
            bounds = np.stack([np.bincount(row, np.maximum(so_far, w), len(texts)) for w in words])
            more = bounds.max(axis=0) - len(sets) * cost > value
            sets = np.concatenate([sets, bounds.argmax(axis=0)[None]])
            texts, value, cost, sets, words, row = _only(more, texts, value, cost, sets, words, row)
            if not len(texts):
                break
            shares, likelihood = _shares(np.exp(np.take_along_axis(words, sets[:, row], axis=0)), row, len(texts), steps)
            gained = likelihood - (len(sets) - 1) * cost
            more = gained > value
            main[texts[more]] = sets[shares.argmax(axis=0), np.arange(len(texts))][more]
            share[texts[more]] = shares.max(axis=0)[more]
            texts, value, cost, sets, words, row = _only(more, texts, gained, cost, sets, words, row)
        return main, share


def _only(kept: np.ndarray, texts: np.ndarray, value: np.ndarray, cost: np.ndarray, sets: np.ndarray,
          words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same arrays for the texts marked in ``kept``, and for the words of these."""
    own = kept[row]
    return (texts[kept], value[kept], cost[kept], sets[:, kept], words[:, own], (np.cumsum(kept) - 1)[row[own]])


def _shares(likely: np.ndarray, row: np.ndarray, n: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of a text's languages by expectation-maximisation, and the text's log-likelihood.

    ``likely`` has a row for each language of the set, ``row`` the text of each word.
    """
    size = np.bincount(row, minlength=n)
    shares = np.full((len(likely), n), 1 / len(likely), np.float32)
    for _ in range(steps):
        joint = likely * shares[:, row]
        joint /= joint.sum(axis=0) + 1e-30
        shares = (np.stack([np.bincount(row, j, n) for j in joint]) / size).astype(np.float32)
    return shares, np.bincount(row, np.log((likely * shares[:, row]).sum(axis=0) + 1e-30), n)


def identify_languages(docs: DataFrame) -> DataFrame:
    """The main language of each document, by its text alone.

    Languages are learned from the ``lang`` of all documents outside the held-out fold.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the share of the text in
    that language. Null texts and texts without a letter, and all texts if no language
    could be learned, are ``und`` with score 0. Rows without a ``doc_id`` are left out.
    """
    known = docs.where(F.col("doc_id").isNotNull() & (fold(HELD_OUT_FOLDS) != HELD_OUT))
    model = docs.sparkSession.sparkContext.broadcast(LanguageMixture.fit(count_grams(known)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.value.languages, UNDETERMINED]
        for batch in batches:
            found, shares = np.zeros(len(batch), int), np.zeros(len(batch))
            for block in blocks(batch.column(1)):
                span = slice(block.at, block.at + len(block))
                found[span], shares[span] = model.value.infer(block)
            for i, text in enumerate(batch.column(1).to_pylist()):
                if shares[i] == 0 or not any(map(str.isalpha, text or "")):
                    found[i], shares[i] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] for i in found], pa.string()), pa.array(np.clip(shares, 0, 1))],
                ["doc_id", "lang_pred", "score"])

    return (identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double")
            .select("doc_id", (fold(HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the stored documents."""
    return identify_languages(table(spark, root, "documents"))
