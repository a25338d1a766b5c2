"""Documents whose word n-grams largely agree, as an exact similarity join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.tables import identified, stored, table
from tillstar.llm.words import shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80  # two documents link from this Jaccard similarity on
NEIGHBOURS = 3  # in each column, that a set is compared with before the others
CLOSEST = 3  # of all its neighbours, that a set is compared with first
CELLS_AT_ONCE = 1 << 20  # n-grams that a task holds before it writes them out
ROWS_AT_ONCE = 256
BLOCK_GRAMS = 4096  # that overlaps are added up over at once


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``set_id`` and ``n_shingles`` of each document. Equal sets have equal ids."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_id(s), len(s)) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i for i, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                ["doc_id", "set_id", "n_shingles"])

    return docs.mapInArrow(describe, "doc_id long, set_id long, n_shingles long")


def _blocks(docs: DataFrame, size: int, blocks: int) -> DataFrame:
    """The document by n-gram matrix in blocks of columns: ``block`` and its cells.

    A cell is an n-gram, the set it is in and the size of that set, packed into ``grams``, ``sets`` and
    ``sizes``. Copies within a task are written once.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        grams: list[np.ndarray] = []
        sets: list[tuple[int, int]] = []
        cells = 0

        def rows() -> pa.RecordBatch:
            cells = np.concatenate([np.zeros(0, np.uint64), *grams])
            ids, sizes = np.array(sets, np.int64).reshape(-1, 2).T
            block = (cells >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            order = np.argsort(block, kind="stable")
            owner = np.repeat(np.arange(len(sets)), sizes)[order]
            numbers, starts = np.unique(block[order], return_index=True)
            columns = [[part.tobytes() for part in np.split(x, starts[1:])] if len(starts) else []
                       for x in (cells[order], ids[owner], sizes[owner].astype(np.int32))]
            grams.clear()
            sets.clear()
            return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)],
                                              ["block", "grams", "sets", "sizes"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(1), size):
                set_id = _set_id(shingles)
                if len(shingles) and set_id not in known:
                    known.add(set_id)
                    grams.append(shingles)
                    sets.append((set_id, len(shingles)))
                    cells += len(shingles)
                if cells > CELLS_AT_ONCE:
                    cells = 0
                    yield rows()
        yield rows()

    return docs.mapInArrow(write, "block int, grams binary, sets binary, sizes binary")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _held(batches: Iterator[pa.RecordBatch], **kinds: type) -> tuple[np.ndarray, ...]:
    """The packed columns of all rows of a task, each as one array."""
    held = [batch.select(list(kinds)) for batch in batches]
    return tuple(np.frombuffer(b"".join(x for batch in held for x in batch.column(name).to_pylist()), kind) for name, kind in kinds.items())


def _shared(docs: DataFrame, size: int) -> DataFrame:
    """The cells of n-grams that several sets have, and how many have each; others can't add to an overlap.

    Cells are dealt out by set: ``part`` and packed ``grams``, ``counts``, ``sets`` and ``sizes``. A task
    holds one block of columns.
    """
    parts = _partitions(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, sets, sizes = _held(batches, grams=np.uint64, sets=np.int64, sizes=np.int32)
        order = np.lexsort((sets, grams))
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        new = np.ones(len(grams), bool)  # several tasks may have written copies of a set
        new[1:] = (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])
        grams, sets, sizes = grams[new], sets[new], sizes[new]
        _, column, counts = np.unique(grams, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(counts[column] > 1)
        part = sets[shared] % parts
        order = np.argsort(part, kind="stable")
        shared = shared[order]
        numbers, starts = np.unique(part[order], return_index=True)
        if len(numbers):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers.astype(np.int32)),
                 *(pa.array([x.tobytes() for x in np.split(cells, starts[1:])], pa.binary())
                   for cells in (grams[shared], counts[column[shared]], sets[shared], sizes[shared]))],
                ["part", "grams", "counts", "sets", "sizes"])

    return (_blocks(docs, size, parts).repartitionById(parts, "block")
            .mapInArrow(count, "part int, grams binary, counts binary, sets binary, sizes binary"))


def _rows(shared: DataFrame, percent: int) -> DataFrame:
    """The rows of the matrix that can link at all: ``set_id``, ``n``, sorted shared ``grams`` and ``first``.

    Sets of n and at most n n-grams that link share at least ``percent`` of n. So when all
    n-grams are put in one order, they share one among the first n - percent of n + 1 of
    each. The order begins with the rarest, so few documents meet in a column. ``first`` lists
    those n-grams, less the ones that no other set has, which would come before them.
    """
    parts = _partitions(shared.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _held(batches, sets=np.int64, counts=np.int64, grams=np.uint64, sizes=np.int32)
        order = np.lexsort(cells[2::-1])  # by set, then the rarest n-grams first
        sets, _, grams, sizes = (x[order] for x in cells)
        ids, starts = np.unique(sets, return_index=True)
        n = sizes[starts].astype(np.int64)
        first = np.diff(np.append(starts, len(sets))) + percent * -n // 100 + 1
        rows = [(ids[i], n[i], np.sort(own).tobytes(), own[:first[i]].view(np.int64))
                for i, own in enumerate(np.split(grams, starts[1:]) if len(ids) else []) if first[i] > 0]
        for i in range(0, len(rows), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows[i:i + ROWS_AT_ONCE], strict=True))),
                                             ["set_id", "n", "grams", "first"])

    return (shared.repartitionById(parts, "part")
            .mapInArrow(gather, "set_id long, n long, grams binary, first array<long>"))


def _neighbours(cells: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets that are close in a column, for the columns of each set.

    ``closest`` marks the few pairs of each set that are close in the most columns. Within a column the sets are in an order drawn by its n-gram, so a set has different
    neighbours in each of its columns. Each is also paired with the sets that have the
    fewest rarer n-grams: in a group of near copies, those are the least altered ones.
    """
    drawn = Window.partitionBy("gram").orderBy(F.xxhash64("gram", "set_id"), "set_id")
    by_place = Window.partitionBy("gram").orderBy("place", "set_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cell = F.struct("set_id", "n", "place")
    before = F.array(*(F.lag(cell, i).over(drawn) for i in range(1, NEIGHBOURS + 1)),
                     *(F.nth_value(cell, i).over(by_place) for i in range(1, NEIGHBOURS + 1)))
    met = (cells.withColumn("before", before).withColumn("before", F.explode("before"))
           .where(_can_link(F.col("n"), F.col("place"), F.col("before.n"), F.col("before.place"), percent))
           .where("set_id <> before.set_id")
           .groupBy("set_id", F.col("before.set_id").alias("other")).agg(F.count("*").alias("columns")))
    # A set has at most so many neighbours as its columns give.
    of_set = Window.partitionBy("set_id").orderBy(F.desc("columns"), "other")
    return (met.withColumn("closest", F.row_number().over(of_set) <= CLOSEST)
            .groupBy(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b"))
            .agg(F.max("closest").alias("closest")))


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are in different components."""
    for x in "ab":
        pairs = pairs.join(joined.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")), x, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _can_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets can reach the similarity if this is the first n-gram that they share.

    They then share at most what each has from this place on. Every link passes at its
    first common n-gram.
    """
    return F.least(n - place, other_n - other_place) * (100 + percent) >= (n + other_n) * percent


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity.

    These are the wanted cells of the matrix times its transpose. The overlap is added up
    block by block of n-grams, and a pair is given up as soon as what is left of the
    smaller row can't lift it to the bound that the sizes of both sets give.
    """

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n_a, n_b, *packed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), batch.column(5), strict=True):
                rows = [np.frombuffer(x.as_buffer(), np.uint64) for x in packed]
                needed, common, done = -(-percent * (n_a + n_b) // (100 + percent)), 0, [0, 0]
                while common < needed <= common + min(len(r) - d for r, d in zip(rows, done, strict=True)):
                    until = min(r[min(d + BLOCK_GRAMS, len(r)) - 1] for r, d in zip(rows, done, strict=True))
                    ends = [int(np.searchsorted(r, until, "right")) for r in rows]
                    both = np.sort(np.concatenate([r[d:e] for r, d, e in zip(rows, done, ends, strict=True)]))
                    common, done = common + int((both[1:] == both[:-1]).sum()), ends
                keep.append(common >= needed)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [rows.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"of_{x}")) for x in "ab"]
    return stored(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "of_a", "of_b")
                  .mapInArrow(overlap, "a long, b long"))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Join documents by the Jaccard similarity of their sets of ``size``-word n-grams.

    Two documents link when their common n-grams are at least ``percent`` percent of all
    n-grams that either has. Words are runs of characters other than ASCII white space,
    A-Z lower-cased; a text of fewer words is one n-gram; a text without words has none and
    links with nothing. Returns for each document ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself included. Rows
    without a ``doc_id`` are left out; repeated rows of a ``doc_id`` give repeated rows.

    Documents with equal sets count as one. The others are rows of a sparse document by
    n-gram matrix, which is counted in blocks of columns. Overlaps are cells of its product
    with itself, and only those are worked out that may reach the similarity. First each is compared with the few sets that it is close to
    in the most columns, which joins almost all of a group of near copies, however large, by a few
    pairs for each of them. Its neighbours in single columns follow where they aren't joined yet. Then every pair that shares a column but no component yet, and whose sizes
    allow a link, is compared too, so no link between components is missed. N-grams and
    sets are known by 64-bit hashes.
    """
    texts = identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
    members = stored(_sets(texts, size))
    classes = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    rows = stored(_rows(_shared(texts, size), percent))
    not_shared = F.col("n") - (F.octet_length("grams") / 8).cast("int")
    cells = rows.select("set_id", "n", not_shared.alias("before"), F.posexplode("first").alias("at", "gram")).select(
        "gram", "set_id", "n", (F.col("before") + F.col("at")).alias("place"))

    pairs = stored(_neighbours(cells, percent))
    links = _linked(pairs.where("closest"), rows, percent)
    links = links.union(_linked(_apart(pairs.where("NOT closest"), connected_components(links)), rows, percent))
    joined = connected_components(links)

    # Columns in which several components still meet.
    grouped = (cells.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("gram", "set_id", "n", "place", F.coalesce("component", "set_id").alias("component")))
    largest = (grouped.groupBy("gram", "component").agg(F.count("*").alias("cells"))
               .groupBy("gram").agg(F.count("*").alias("components"), F.max_by("component", "cells").alias("largest"))
               .where("components > 1").select("gram", "largest"))
    open_ = stored(grouped.join(largest, "gram"))
    left, right = open_.where("component <> largest").alias("l"), open_.alias("r")
    apart = F.col("l.component") != F.col("r.component")
    possible = _can_link(F.col("l.n"), F.col("l.place"), F.col("r.n"), F.col("r.place"), percent)
    rest = stored(left.join(right, (F.col("l.gram") == F.col("r.gram")) & apart & possible)
                       .select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b"))
                       .distinct().join(pairs, ["a", "b"], "left_anti"))
    joined = connected_components(links.union(_linked(rest, rows, percent)))

    labelled = (classes.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = labelled.join(smallest, "component").select("set_id", "component_id")
    return (members.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among the stored documents."""
    return similar_documents(table(spark, root, "documents"))
