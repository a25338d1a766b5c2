"""Reading the corpus tables and passing Arrow batches through Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def identified(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id`` and the named columns of the rows that have a ``doc_id``."""
    return docs.select("doc_id", *columns).where(F.col("doc_id").isNotNull())


def fold(modulus: int, key: str = "doc_id") -> Column:
    """A fixed fold from 0 to ``modulus - 1`` for each row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % modulus


def keep_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs``, with exactly its columns, whose ``doc_id`` is among those of ``ids``."""
    wanted = ids.select(F.col("doc_id").alias("_wanted"))
    return docs.join(wanted, docs["doc_id"] == wanted["_wanted"], "left_semi")


def sum_tables(parts: DataFrame) -> DataFrame:
    """Add up arrays of counts that tasks made for their own rows.

    ``parts`` has ``name`` (string), ``slice`` (int) and ``counts`` (binary, 64-bit
    integers of equal length for equal name and slice). A task adds one array at a
    time to the running sum of its names, so memory doesn't grow with the tasks that
    counted.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                more = np.frombuffer(counts, np.int64)
                sums[name, part] = sums[name, part] + more if (name, part) in sums else more
        for (name, part), total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([part], pa.int32()), pa.array([total.tobytes()])],
                ["name", "slice", "counts"])

    schema = "name string, slice int, counts binary"
    return parts.select("name", "slice", "counts").repartition("name", "slice").mapInArrow(add, schema)


def count_rows(name: str, counts: np.ndarray, slice_size: int = 1 << 16) -> pa.RecordBatch:
    """An array of counts as rows for :func:`sum_tables`, cut into slices."""
    slices = [counts[i:i + slice_size] for i in range(0, len(counts), slice_size)]
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(slices)), pa.array(range(len(slices)), pa.int32()),
         pa.array([s.astype(np.int64).tobytes() for s in slices])], ["name", "slice", "counts"])


def collect_counts(summed: DataFrame) -> dict[str, np.ndarray]:
    """The summed arrays by name. Their size is set by the number of buckets, not by the rows."""
    found: dict[str, list[bytes]] = {}
    for row in summed.orderBy("name", "slice").toLocalIterator():
        found.setdefault(row["name"], []).append(bytes(row["counts"]))
    return {name: np.frombuffer(b"".join(parts), np.int64) for name, parts in found.items()}
