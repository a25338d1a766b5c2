"""Phrases whose words keep together: collocations of each language of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import stored, table

UNKNOWN_LANGUAGE = "und"
WINDOWS_AT_ONCE = 500_000  # distinct windows that a task holds while it counts
#: A-Z to a-z, and each character that no phrase reaches across to a line feed.
_BYTES = bytes(10 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _longest_windows(docs: DataFrame, max_words: int) -> DataFrame:
    """How often tasks met each window: ``window`` and ``n``.

    Every word of the corpus begins one window of ``max_words`` words, or fewer where its
    piece of text ends. A window is one string, as that takes the least room on the way
    between tasks: its language, with special characters quoted as in addresses, and its words.
    """
    padding = [b""] * (max_words - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[tuple[bytes, ...]]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, windows in counts.items():
                first = quote(lang, safe="").encode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b" ".join((first, *w)).rstrip() for w in windows], pa.binary()).cast(pa.string()),
                     pa.array(list(windows.values()), pa.int64())], ["window", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                windows: list[tuple[bytes, ...]] = []
                for piece in (text.as_py() or "").encode().translate(_BYTES).split(b"\n"):
                    if words := piece.split():
                        words += padding
                        windows += zip(*(words[i:] for i in range(max_words)), strict=False)
                if windows:
                    counts.setdefault(lang.as_py(), Counter()).update(windows)
                if sum(map(len, counts.values())) > WINDOWS_AT_ONCE:
                    yield from rows()
        yield from rows()

    return (docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
            .mapInArrow(count, "window string, n long"))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs in each language.

    Returns ``lang``, ``phrase`` (words joined by a space), ``words`` and ``n`` for phrases
    that occur ``min_count`` times or more, and for each language a row of no words whose
    ``n`` counts all its words. Only the longest windows are counted in the texts: every
    phrase is the beginning of the windows that start where it does, so a rollup adds up
    its occurrences from theirs.

    Windows are dealt out by their first two words, after each task has combined its own.
    So before the rollup each loses the end that makes it rare, and few different ones are left.
    """
    head = _first("window", F.lit(3))  # the language and two words
    windows = (_longest_windows(docs, max_words).repartition(head)
               .select(head.alias("head"), "window", "n").groupBy("head", "window").agg(F.sum("n").alias("n")))
    common = _first("head", F.lit(2))
    for i in range(2, max_words + 1):
        inner = F.col("head") if i == 2 else F.col("window") if i == max_words else _first("window", F.lit(i + 1))
        windows = windows.withColumn(f"n{i}", F.col("n") if i == max_words > 2 else F.sum("n").over(
            Window.partitionBy("head", *([inner] if i > 2 else []))))
        common = F.when(F.col(f"n{i}") >= min_count, inner).otherwise(common)
    common = windows.groupBy(common.alias("window")).agg(F.sum("n").alias("n"))
    lead = [f"w{i + 1}" for i in range(max_words)]
    words = F.split("window", " ")
    sums = (common.select(F.url_decode(words[0]).alias("lang"), "n",
                          *(F.coalesce(F.get(words, F.lit(i + 1)), F.lit("")).alias(w) for i, w in enumerate(lead)))
            .rollup("lang", *lead).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled")))
    words = max_words - F.bit_count("rolled")  # of the row's prefix, padding included
    present = sum(((F.coalesce(w, F.lit("")) != "").cast("int") for w in lead), F.lit(0))
    return (sums.where((words == present) & F.col("lang").isNotNull() & ((words == 0) | (F.col("n") >= min_count)))
            .select("lang", F.concat_ws(" ", *lead).alias("phrase"), words.alias("words"), "n"))


def _first(phrase: Column | str, words: Column) -> Column:
    """The first words of a phrase; the last ones for a negative number."""
    return F.call_function("substring_index", F.col(phrase) if isinstance(phrase, str) else phrase, F.lit(" "), words)


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase with ``cut``: ``score``, place, ``l`` and ``r`` of its lowest-scoring cut.

    A cut's score says how much more often its two parts meet than each part occurs:
    a million times ``a * a / (l * r)``, in whole numbers of up to 38 digits.
    """
    parts = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = (phrases.where("words > 1").withColumnRenamed("n", "a")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", _first("phrase", F.col("k"))).withColumn("right", _first("phrase", F.col("k") - F.col("words"))))
    scored = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("(1000000BD * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)))"
                                          " DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")))
    return scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def _inside_longer(phrases: DataFrame, max_words: int) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``: the count of the most frequent longer phrase around it."""
    spans = [(first, n) for n in range(2, max_words) for first in range(max_words - n + 1)]
    inner = F.array(*(F.when(F.col("words") >= max(first + n, n + 1), _first(_first("phrase", F.lit(first + n)), F.lit(-n)))
                      for first, n in spans)) if spans else F.array().cast("array<string>")
    return (phrases.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase")).where("phrase IS NOT NULL")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                 top: int = 2000, salts: int = 256) -> DataFrame:
    """The ``top`` best collocations of each language.

    Words are runs of characters other than space and tab, A-Z lower-cased, and phrases
    have 2 to ``max_words`` of them without punctuation or a line's end between. Those that
    occur ``min_count`` times are scored by their weakest cut. One that mostly occurs
    inside a longer one (``covered_percent`` of its occurrences) is left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (of the parts at the cut),
    ``n`` (words of the language) and ``score``, by score, occurrences and phrase.

    A null language counts as ``und``; null and empty texts have no words; repeated rows
    count each time; no phrases give no rows. Whole texts and all rows are counted. The
    best are first chosen in ``salts`` parts of a language, so that no task sorts all
    phrases of a language that most rows are in.
    """
    phrases = stored(frequent_phrases(docs, max_words, min_count))
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))
    kept = (_weakest_cuts(phrases).join(_inside_longer(phrases, max_words), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", "salt").orderBy(*best)
    return (kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(salts)))
            .withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations in the stored documents."""
    return collocations(table(spark, root, "documents"))
