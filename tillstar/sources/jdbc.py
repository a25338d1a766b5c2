"""Reading feeds from, and publishing the warehouse to, a relational database over JDBC.

For teams whose only store is a relational database: staging and clean tables are
read in parallel slices of a numeric column, and the star is published table by
table. Star tables are overwritten with ``truncate`` so the database keeps their
declared schemas, keys and grants; the change log and run log are appended to.
The JDBC driver jar must be on the cluster's classpath; nothing here opens a
connection until a read or write runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LOG_TABLES, STAR_TABLES, WAREHOUSE_SCHEMAS


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, num_partitions: int = 64) -> DataFrame:
    """A database table as a DataFrame, read by ``num_partitions`` parallel range queries
    on ``partition_column`` (its bounds are read first) instead of one connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.load()
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .options(**properties).load().first())
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
            .option("numPartitions", str(num_partitions)).load())


def publish(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
            batch_size: int = 5000, writers: int = 16) -> None:
    """Write the star (truncate and overwrite) and the logs (append) to the database.

    For the logs pass only the rows the run added. Only the declared warehouse
    columns are written. ``writers`` caps the number of
    concurrent connections; each inserts in batches of ``batch_size`` rows.
    """
    for name in STAR_TABLES + LOG_TABLES:
        if name not in tables:
            continue
        cols = [f.name for f in WAREHOUSE_SCHEMAS[name].fields if f.name in tables[name].columns]
        df = tables[name].select(*[F.col(c) for c in cols]).coalesce(writers)
        writer = (df.write.format("jdbc").option("url", url).option("dbtable", name)
                  .option("batchsize", str(batch_size)).options(**properties))
        if name in LOG_TABLES:
            writer.mode("append").save()
        else:
            writer.mode("overwrite").option("truncate", "true").save()
