"""Toxic documents, found by a weighted grammar of insults and threats."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.quality import labelled_sample
from tillstar.llm.tables import collect_counts, count_rows, fold, identified, sum_tables, table
from tillstar.llm.words import Block, blocks, distinct, mix

TRAINING_ROWS = 20_000
HELD_OUT_FOLDS, HELD_OUT = 3, 1  # this fold is never learned from
TOXIC_FROM = 0.7

# Words of the grammar in English, German, French and Spanish. Insults are learned.
THREATS = ("kill hurt destroy shoot stab beat töte töten schlage vernichte tuer frapper détruire matar "
           "golpear destruir").split()
TARGETS = ("you your you're yourself they them du dich dir dein ihr euch tu toi ton vous votre tú te usted "
           "vosotros ellos").split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie ne pas jamais nunca jamás tampoco".split()
REPORTS = ("said says told called wrote quoted according sagte sagt nannte schrieb dit disait appelé écrit "
           "dijo dice llamó escribió").split()
_CLASSES = {w.encode(): symbol for symbol, words in
            (("t", THREATS), ("y", TARGETS), ("n", NEGATIONS), ("r", REPORTS)) for w in words}

#: What a clause can come to: insult, insult at someone, negated insult, reported insult, threat at someone.
FINDINGS = "iadqk"
#: Weights of the findings in log-odds that learning starts from and returns to without evidence.
START_WEIGHTS = np.array([4.0, 5.0, 1.5, 2.0, 4.0])


class Transducer:
    """A finite-state machine that reads and writes one symbol at a time.

    ``rules`` maps (state, symbol) to (next state, symbol written); ``*`` stands for any
    other symbol, which is written as it is. Without a rule the state stays. Every clause
    begins in state 0.
    """

    def __init__(self, rules: dict):
        self._rules = rules

    def step(self, state, symbol: str):
        found = self._rules.get((state, symbol))
        return found or (self._rules.get((state, "*"), (state,))[0], symbol)

    def then(self, other: Transducer) -> Transducer:
        """The machine that passes what this one writes on to another."""
        return _Composed(self, other)


class _Composed(Transducer):
    def __init__(self, first: Transducer, second: Transducer):
        super().__init__({})
        self._first, self._second = first, second

    def step(self, state, symbol: str):
        if (found := self._rules.get((state, symbol))) is None:
            a, b = state or (0, 0)
            a, written = self._first.step(a, symbol)
            b, written = self._second.step(b, written)
            found = self._rules[state, symbol] = (a, b), written
        return found


# A negation reaches the next three words.
_NEGATION = Transducer({(0, "n"): (3, "n")} | {(s, "n"): (3, "n") for s in (1, 2, 3)}
                       | {(s, "i"): (s - 1, "d") for s in (1, 2, 3)} | {(s, "t"): (s - 1, "w") for s in (1, 2, 3)}
                       | {(s, "*"): (s - 1,) for s in (1, 2, 3)})
_REPORTED = Transducer({(0, "r"): (1, "r"), (1, "i"): (1, "q"), (1, "t"): (1, "w")})
_THREAT = Transducer({(0, "t"): (1, "t"), (1, "y"): (0, "k")})
_TARGET = Transducer({(0, "y"): (1, "y"), (1, "i"): (1, "a")})
GRAMMAR = reduce(Transducer.then, (_NEGATION, _REPORTED, _THREAT, _TARGET))


def clause_findings(symbols: str) -> str:
    """What the grammar makes of a clause, given as one symbol for each word."""
    state, out = 0, []
    for symbol in symbols:
        state, written = GRAMMAR.step(state, symbol)
        out.append(written)
    return "".join(out)


def _trimmed(block: Block) -> Block:
    """The block with up to three ASCII punctuation marks taken off both ends of each word."""
    d = np.append(block.data, 32)
    mark = ((d > 32) & (d < 48)) | ((d > 57) & (d < 65)) | ((d > 90) & (d < 97)) | ((d > 122) & (d < 127))
    starts, ends = block.starts.copy(), block.ends.copy()
    for _ in range(3):
        ends -= mark[ends - 1] & (ends > starts)
        starts += mark[starts] & (ends > starts)
    return replace(block, starts=starts, ends=ends)


def _terms(block: Block) -> Iterator[np.ndarray]:
    """Hashes of each word: as a whole, then its beginnings of 4 to 8 bytes (0 for shorter words)."""
    yield mix(block.hashes() + np.uint64(1))
    for size in range(4, 9):
        long_enough = block.ends - block.starts >= size
        yield np.where(long_enough, block.hashes(np.where(long_enough, block.starts + size, block.starts)), 0)


def _is_among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values occur in ``wanted``, which is sorted and not empty."""
    bits = np.zeros(1 << 16, bool)
    bits[wanted & np.uint64(0xFFFF)] = True
    found = bits[values & np.uint64(0xFFFF)]
    near = values[found]
    found[found] = wanted[np.minimum(np.searchsorted(wanted, near), len(wanted) - 1)] == near
    return found


def findings(texts: pa.Array, insults: np.ndarray) -> np.ndarray:
    """How often each text's clauses come to each of :data:`FINDINGS`, 4 times at most."""
    wanted = np.sort(np.concatenate([insults, _THREAT_TERMS]))
    counts = np.zeros((len(texts), len(FINDINGS)))
    for block in blocks(texts):
        if not len(block.starts):
            continue
        words, rows = _trimmed(block), block.row_of_word()
        insulting, of_interest = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
        for terms in _terms(words):
            matched = _is_among(terms, wanted)
            of_interest |= matched
            if len(insults) and matched.any():
                insulting[matched] |= _is_among(terms[matched], insults)
        if not of_interest.any():
            continue
        closing = np.isin(block.data[block.ends - 1], np.frombuffer(b".!?;", np.uint8))
        closing[:-1] |= rows[1:] != rows[:-1]
        clause = np.concatenate([[0], np.cumsum(closing)[:-1]])
        data = block.data.tobytes().lower()
        for c in distinct(clause[of_interest]).tolist():
            a, b = np.searchsorted(clause, [c, c + 1])
            symbols = ["i" if insulting[w] else _CLASSES.get(data[words.starts[w]:words.ends[w]], "w")
                       for w in range(a, b)]
            for written in clause_findings("".join(symbols)):
                if (kind := FINDINGS.find(written)) >= 0:
                    counts[block.at + rows[a], kind] += 1
    return np.minimum(counts, 4)


_THREAT_TERMS = np.concatenate([next(_terms(b)) for b in blocks(pa.array([" ".join(THREATS)]))])


def learn_insults(toxic: list[np.ndarray], candidates: np.ndarray,
                  harmless: np.ndarray, layers: int = 3) -> np.ndarray:
    """Choose terms that together explain the toxic texts and hardly occur elsewhere.

    ``toxic`` has the numbers of the ``candidates`` in each toxic text, ``harmless`` the
    number of other texts with each candidate. The term that explains most texts is taken
    again and again, until each text has ``layers`` terms or no term explains enough of
    them. Terms that nearly always come with a chosen one are the same word's variants.
    """
    text = np.repeat(np.arange(len(toxic)), [len(t) for t in toxic])
    term = np.concatenate(toxic) if toxic else np.zeros(0, int)
    held = np.bincount(term, minlength=len(candidates))
    least = max(3, len(toxic) // 200)
    usable = (held >= least) & (20 * harmless <= held)
    needs, chosen = np.full(len(toxic), layers), []
    while usable.any():
        gains = np.bincount(term, needs[text] > 0, len(candidates)) * usable
        best = int(gains.argmax())
        if gains[best] < least:
            break
        chosen.append(best)
        having = np.zeros(len(toxic), bool)
        having[text[term == best]] = True
        needs -= having
        usable &= np.bincount(term[having[text]], minlength=len(candidates)) < 0.9 * held
    return np.sort(candidates[chosen])


@dataclass
class ToxicityModel:
    """Learned insults and the weight of each finding, in log-odds, after the bias."""

    insults: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        odds = self.weights[0] + findings(texts, self.insults) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 25, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards :data:`START_WEIGHTS`."""
    start = np.concatenate([[-3.0], START_WEIGHTS])
    weights, x = start.copy(), np.concatenate([np.ones((len(x), 1)), x], axis=1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + pull * (weights - start)
        curve = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    weights[1:] = np.maximum(weights[1:], 0)  # no finding speaks for a text
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn insults and weights from at most ``rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", fold(HELD_OUT_FOLDS) != HELD_OUT, rows)

    def terms_of(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(texts):
            parts, first = np.stack(list(_terms(_trimmed(block)))), block.first.tolist()
            for a, b in zip(first[:-1], first[1:], strict=True):
                yield distinct(parts[:, a:b].ravel())

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.tobytes() for t in terms_of(batch.column(1))], pa.binary())],
                ["doc_id", "terms"])

    found = sample.where("label = 1").mapInArrow(toxic_terms, "doc_id long, terms binary").orderBy("doc_id")
    toxic = [np.frombuffer(r["terms"], np.uint64) for r in found.toLocalIterator()]
    every, held = np.unique(np.concatenate([*toxic, np.zeros(1, np.uint64)]), return_counts=True)
    candidates = every[(held >= 3) & (every > 0)]
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def count_harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms in terms_of(batch.column(1)):
                counts[np.searchsorted(shared.value, terms[_is_among(terms, shared.value)])] += 1
        yield count_rows("harmless", counts)

    harmless = np.zeros(len(candidates), np.int64)
    if len(candidates):
        parts = sample.where("label <> 1").mapInArrow(count_harmless, "name string, slice int, counts binary")
        harmless = collect_counts(sum_tables(parts)).get("harmless", harmless)
    numbered = [np.searchsorted(candidates, t[_is_among(t, candidates)]) if len(candidates) else t[:0].astype(int)
                for t in toxic]
    insults = learn_insults(numbered, candidates, harmless)

    def count_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = findings(batch.column(1), insults).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(2), *map(pa.array, counts.T)], ["label", *FINDINGS])

    schema = "label int, " + ", ".join(f"{k} int" for k in FINDINGS)
    seen = sample.mapInArrow(count_findings, schema).toPandas().sort_values(["label", *FINDINGS])
    return ToxicityModel(insults, _fit_weights(seen[list(FINDINGS)].to_numpy(float), seen["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is toxic (label 1), by its text alone.

    Returns ``doc_id``, ``held_out`` (the model never saw this document's label),
    ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.7 on. Null and empty texts
    have the score of a text without findings. Rows without a ``doc_id`` are left out;
    repeated rows are scored each.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(batch.column(1)))],
                                             ["doc_id", "score"])

    return (identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", (fold(HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the stored documents."""
    return score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))
