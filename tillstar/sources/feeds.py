"""Reading delivered feeds.

A feed store holds one table per feed (``feed_<name>``), every delivery stacked and
marked by ``batch_id`` and ``landed_at``. Feeds are read with their explicit schema,
so a missing column fails loudly and a missing feed becomes an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FEED_NAMES, feed_schema

CLEANED_FEEDS = ["customers", "products", "stores", "categories", "orders", "order_details"]


def feed_path(root: str, feed: str) -> str:
    return os.path.join(root, f"feed_{feed}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def feeds_signature(spark: SparkSession, root: str, feeds: list[str]) -> tuple:
    """(path, length, modification time) of every file of the feeds: changes when data does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for feed in feeds:
        hpath = jvm.org.apache.hadoop.fs.Path(feed_path(root, feed))
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            out.append((feed, None))
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(out)


def read_feed(spark: SparkSession, root: str, feed: str,
              batches: list[int] | None = None) -> DataFrame:
    """One delivered feed with its schema; an absent feed is an empty table.

    A value that isn't of its column's type, as staged text may hold, is read as null.

    ``batches`` restricts the read to some deliveries; the filter reaches the
    Parquet scan as a pushed predicate.
    """
    schema = feed_schema(feed)
    path = feed_path(root, feed)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    df = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    if batches is not None:
        df = df.where(F.col("batch_id").isin(list(batches)))
    return df


class FeedStore(dict):
    """Feed name -> delivered table, each read the first time it is asked for."""

    def __init__(self, spark: SparkSession, root: str, feeds: list[str],
                 batches: list[int] | None = None):
        super().__init__()
        self._spark, self._root, self._batches = spark, root, batches
        self._names = list(feeds)

    def __missing__(self, feed: str) -> DataFrame:
        if feed not in self._names:
            raise KeyError(feed)
        df = read_feed(self._spark, self._root, feed, self._batches)
        self[feed] = df
        return df

    def __contains__(self, feed: object) -> bool:
        return feed in self._names


def read_feeds(spark: SparkSession, root: str, feeds: list[str] | None = None,
               batches: list[int] | None = None) -> dict[str, DataFrame]:
    """The feeds of a store, each read lazily on first use."""
    return FeedStore(spark, root, feeds or FEED_NAMES, batches)
