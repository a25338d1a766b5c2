"""Deliveries as folders of CSV files, landed as staging tables that a load can read.

A landing area holds one folder for each delivery, whose name ends in the delivery's
number, with a file ``<feed>.csv`` for each feed that it brings, or a folder of that name with
the feed's rows in several files. Files are UTF-8 with a header row each. Their columns are found by name, so they may come in any order and among
others. A field in double quotes may hold commas, line breaks and doubled quotes. Only in a
file whose rows end in CR LF are such pairs within quotes read as LF.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FEED_NAMES, feed_columns
from .feeds import feed_path
from .staging import FAILED, LOADED, SKIPPED

LONGEST_HEADER = 1 << 20
DAMAGED = "_damaged_row"
_DELIVERY = re.compile(r"(\d+)$")


class CsvLanding:
    """The CSV files below ``root`` (any Hadoop-compatible path) and where they are staged."""

    def __init__(self, spark: SparkSession, root: str, staging_root: str):
        self.spark, self.root, self.staging_root = spark, root, staging_root
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def stage(self) -> DataFrame:
        """Land every delivery's feeds as text tables and report what became of each.

        Writes ``feed_<name>.parquet`` below the staging folder, partitioned by delivery:
        every value as delivered, empty fields as null. Returns ``batch_id``, ``feed``, ``status`` and
        ``rows`` for every feed of every delivery: 'loaded', 'skipped' when it has no file
        or no rows, or 'failed' when its file can't be read, lacks a column of the feed or
        has a row of too few or too many fields. Nothing of a failed file is loaded, and the other
        files are not affected. Files of other names are ignored.

        All files with the same columns are read by one job. A file is read by one task, as
        line breaks within quotes leave no safe place to divide it; a feed too large for one
        task is to be delivered as a folder of files.
        """
        deliveries = self._deliveries()
        outcome = {(batch, feed): (SKIPPED, 0) for batch in deliveries for feed in FEED_NAMES}
        for feed in FEED_NAMES:
            by_header: dict[tuple[bool | str, ...], list[str]] = defaultdict(list)
            for batch, folder in deliveries.items():
                path = f"{folder}/{feed}.csv"
                if not self._fs(path).exists(self._path(path)):
                    continue
                headers = {file: self._header(file) for file in self._files(path)}
                if headers and all(set(feed_columns(feed)) <= set(header) for header in headers.values()):
                    for file, header in headers.items():
                        by_header[header].append(file)
                else:
                    outcome[batch, feed] = FAILED, 0
            if by_header:
                outcome |= {(batch, feed): found for batch, found in self._land(feed, by_header).items()}
        rows = [(batch, feed, *found) for (batch, feed), found in sorted(outcome.items())]
        return self.spark.createDataFrame(rows, "batch_id bigint, feed string, status string, rows bigint")

    def _land(self, feed: str, by_header: dict[tuple[bool | str, ...], list[str]]) -> dict[int, tuple[str, int]]:
        """Write one feed's staging table; status and rows of each delivery that has a file of it."""
        rows = None
        for header, paths in by_header.items():
            part = self._read(feed, header, paths)
            rows = part if rows is None else rows.unionByName(part)
        target = feed_path(self.staging_root, feed)
        rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(target)
        found = (self.spark.read.parquet(target).groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.bool_or("damaged").alias("damaged")).collect())
        damaged = [r["batch_id"] for r in found if r["damaged"]]
        if len(damaged) == len(found):
            self._move(target, f"{self.staging_root}/_failed/{feed}")
        else:
            for batch in damaged:
                self._move(f"{target}/batch_id={batch}", f"{self.staging_root}/_failed/{feed}/batch_id={batch}")
        return {r["batch_id"]: (FAILED, 0) if r["damaged"] else (LOADED, r["rows"]) for r in found}

    def _read(self, feed: str, header: tuple[bool | str, ...], paths: list[str]) -> DataFrame:
        """Rows of files that have the same header, all values as text."""
        line_end, header = {} if header[0] else {"lineSep": "\n"}, header[1:]
        names = [name if header.count(name) == 1 else f"{name} {i}" for i, name in enumerate(header)]
        rows = (self.spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in [*names, DAMAGED]]))
                .csv(paths, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8", mode="PERMISSIVE",
                     columnNameOfCorruptRecord=DAMAGED, maxCharsPerColumn=-1, **line_end)
                .withColumn("_file", F.col("_metadata.file_path")).withColumn("_modified", F.col("_metadata.file_modification_time")))
        value = {name: F.nullif(F.col(f"`{column}`"), F.lit("")) for name, column in zip(header, names, strict=True)}
        landed = F.coalesce(value.get("landed_at", F.lit(None)).try_cast("timestamp_ntz"), F.col("_modified").cast("timestamp_ntz"))
        return rows.select(*(value[c].alias(c) for c in feed_columns(feed)), landed.alias("landed_at"),
                           F.col(DAMAGED).isNotNull().alias("damaged"),
                           F.regexp_extract("_file", rf"(\d+)/{feed}\.csv(/[^/]*)?$", 1).cast("long").alias("batch_id"))

    # ---- files ------------------------------------------------------------------------

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _deliveries(self) -> dict[int, str]:
        """The folder of each delivery, in their order."""
        found = {}
        for status in self._fs(self.root).listStatus(self._path(self.root)):
            name = status.getPath().getName()
            if status.isDirectory() and (number := _DELIVERY.search(name)) and name[0] not in "._":
                found[int(number[1])] = f"{self.root}/{name}"
        return dict(sorted(found.items()))

    def _files(self, path: str) -> list[str]:
        """The file itself, or the files of a folder that tools don't keep for themselves."""
        if not self._fs(path).getFileStatus(self._path(path)).isDirectory():
            return [path]
        names = (status.getPath().getName() for status in self._fs(path).listStatus(self._path(path)))
        return [f"{path}/{name}" for name in sorted(names) if name[0] not in "._"]

    def _header(self, path: str) -> tuple[bool | str, ...]:
        """Whether a file's first line ends in CR, and its column names; nothing if it can't be read."""
        try:
            stream = self._fs(path).open(self._path(path))
        except Exception:  # reported as failed by the caller
            return ()
        try:
            line = self._jvm.org.apache.hadoop.io.Text()
            self._jvm.org.apache.hadoop.util.LineReader(stream, self._conf, bytearray(b"\n")).readLine(line, LONGEST_HEADER)
            line = line.toString().removeprefix("\ufeff")
            return line.endswith("\r"), *(name.strip() for name in next(csv.reader([line]), []))
        except Exception:  # likewise
            return ()
        finally:
            stream.close()

    def _move(self, source: str, target: str) -> None:
        self._fs(target).mkdirs(self._path(target).getParent())
        if not self._fs(source).rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
