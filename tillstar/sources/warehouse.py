"""The warehouse as Parquet tables under one root folder, with staged publishing.

Plain Parquet has no transactions, and overwriting a path that a lazy plan still
reads is unsafe. A load therefore writes every output to a staging folder first,
marks the staging complete, and only then publishes: each staged table (or each
staged partition of a partitioned table) replaces its published counterpart by a
directory rename. Publishing is repeatable, so a load stopped part-way can be
published again from its staging. Replaced directories are kept under
``_previous/<run>`` rather than deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.hashing import row_hash
from ..operators.facts import DELIVERED_IDS
from ..schemas import WAREHOUSE_SCHEMAS
from ..session import side_by_side

STAGED_MARKER = "_STAGED"

# Extra columns the loader keeps beside the declared warehouse columns: the
# delivery that opened and closed each version, each fact line's business keys,
# version dates, origin delivery, repeat number and delivered ids, and the fact's month.
_VERSION_EXTRA = [T.StructField("start_batch", T.LongType()), T.StructField("close_batch", T.LongType())]
STORE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": WAREHOUSE_SCHEMAS["dim_date"],
    "dim_store": T.StructType(WAREHOUSE_SCHEMAS["dim_store"].fields + _VERSION_EXTRA
                              + [T.StructField("opening_date", T.DateType())]),
    "dim_product": T.StructType(WAREHOUSE_SCHEMAS["dim_product"].fields + _VERSION_EXTRA),
    "dim_customer": T.StructType(WAREHOUSE_SCHEMAS["dim_customer"].fields + _VERSION_EXTRA + [
        T.StructField("birth_date", T.DateType()), T.StructField("registration_date", T.DateType())]),
    "fact_sales": T.StructType(WAREHOUSE_SCHEMAS["fact_sales"].fields + [
        T.StructField("store_id", T.LongType()), T.StructField("sku", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("store_valid_from", T.DateType()),
        T.StructField("product_valid_from", T.DateType()),
        T.StructField("customer_valid_from", T.DateType()),
        T.StructField("origin_batch", T.LongType()), T.StructField("dup", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in DELIVERED_IDS.values()]]),
    "customer_key_map": WAREHOUSE_SCHEMAS["customer_key_map"],
    "product_key_map": T.StructType([f for f in WAREHOUSE_SCHEMAS["product_key_map"].fields
                                     if f.name != "unit"]),
    "survivor_map": T.StructType([T.StructField("customer_id", T.LongType()),
                                  T.StructField("survivor_id", T.LongType()),
                                  T.StructField("batch_id", T.LongType())]),
    "product_units": T.StructType([T.StructField("product_id", T.LongType()),
                                   T.StructField("batch_id", T.LongType()),
                                   T.StructField("by_weight", T.BooleanType()),
                                   T.StructField("has_unit", T.BooleanType())]),
    # Running count of distinct stored tickets, so a run never counts the whole fact.
    "fact_stats": T.StructType([T.StructField("stored_tickets", T.LongType())]),
    # The fact months of the lines each delivery added to a ticket, so that a ticket sent again
    # is looked up in its own months. ``is_first`` marks the delivery that brought the ticket.
    "ticket_months": T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("ticket", T.LongType()),
        T.StructField("months", T.ArrayType(T.IntegerType())), T.StructField("is_first", T.BooleanType())]),
    "fact_changelog": WAREHOUSE_SCHEMAS["fact_changelog"],
    "run_log": WAREHOUSE_SCHEMAS["run_log"],
    # What each later delivery did to the fact.
    "load_counts": T.StructType([T.StructField(c, T.LongType()) for c in [
        "batch_id", "new_tickets", "inserted_lines", "updated_lines", "appended_lines", "unchanged_lines",
        "absent_tickets", "rows_processed"]]),
    # Fact lines pointed from an unknown member to a known one, by the repair that did it.
    "dimension_repairs": T.StructType([
        T.StructField("repair", T.LongType()), T.StructField("sale_sk", T.LongType()),
        T.StructField("month", T.IntegerType()), T.StructField("ticket", T.LongType()),
        T.StructField("line_seq", T.LongType()), T.StructField("date_sk", T.IntegerType()),
        T.StructField("dimension", T.StringType()), T.StructField("business_key", T.StringType()),
        T.StructField("valid_from", T.DateType()), T.StructField("member_sk", T.LongType()),
        T.StructField("net_amount", T.DecimalType(12, 2))]),
    "rejected_records": T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("batch_id", T.LongType()),
        T.StructField("error_reason", T.StringType()), T.StructField("raw_data", T.StringType()),
        T.StructField("rejection_time", T.TimestampNTZType())]),
    "orphan_records": T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("source_table", T.StringType()),
        T.StructField("identifier", T.LongType()), T.StructField("reason", T.StringType()),
        T.StructField("detected_at", T.TimestampNTZType())]),
}

# How each table is partitioned on disk (None: rewritten whole).
PARTITIONS = {"fact_sales": "month", "fact_changelog": "batch_id", "run_log": "batch_id",
              "rejected_records": "batch_id", "orphan_records": "batch_id",
              "dimension_repairs": "repair", "load_counts": "batch_id", "ticket_months": "batch_id"}

STAR = ["dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales",
        "customer_key_map", "product_key_map"]
STATE = ["survivor_map", "product_units", "fact_stats", "ticket_months"]
LOGS = ["fact_changelog", "run_log"]
QUARANTINE = ["rejected_records", "orphan_records"]


class ParquetWarehouse:
    """Tables of one warehouse under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---- paths ------------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def staging_path(self, run: str) -> str:
        return f"{self.root}/_staging/{run}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def _rename(self, src: str, dst: str) -> None:
        self._mkdirs(os.path.dirname(dst))
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def _children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(self._Path(path))]

    # ---- reading ----------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """A published table; an absent one is empty with its schema."""
        schema = STORE_SCHEMAS[table]
        path = self.path(table)
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def row_counts(self) -> dict[str, int]:
        tables = STAR + LOGS
        return dict(zip(tables, side_by_side(*[self.read(t).count for t in tables])))

    # ---- writing ----------------------------------------------------------------

    def stage(self, run: str, table: str, df: DataFrame) -> None:
        """Write a table (or the partitions it holds) into the run's staging folder."""
        part = PARTITIONS.get(table)
        df = self.dealt_out(table, df) if part else df.select(*[f.name for f in STORE_SCHEMAS[table].fields])
        writer = df.write.mode("overwrite").option("compression", "zstd")
        (writer.partitionBy(part) if part else writer).parquet(f"{self.staging_path(run)}/{table}")

    @staticmethod
    def dealt_out(table: str, df: DataFrame) -> DataFrame:
        """The rows of a partitioned table, those of a partition together.

        Rebalance, not repartition: a month or delivery larger than the advisory partition
        size is split over several writers by AQE. Fact lines are hashed where they arrive,
        as a hash takes more room than the measures it is made of.
        """
        columns = [f.name for f in STORE_SCHEMAS[table].fields]
        if table != "fact_sales":
            return df.select(*columns).hint("rebalance", PARTITIONS[table])
        moved = df.select(*[c for c in columns if c != "row_hash"]).hint("rebalance", PARTITIONS[table])
        return moved.withColumn("row_hash", row_hash()).select(*columns)

    def mark_staged(self, run: str, note: str = "") -> None:
        out = self._fs.create(self._Path(f"{self.staging_path(run)}/{STAGED_MARKER}"), True)
        out.write(bytearray(note.encode()))
        out.close()

    def is_staged(self, run: str) -> bool:
        return self.exists(f"{self.staging_path(run)}/{STAGED_MARKER}")

    def publish(self, run: str, stop_after: int | None = None) -> int:
        """Move every staged table or partition into place; returns the number of moves.

        Already-published items are no longer in staging, so publishing again only
        finishes what is left. ``stop_after`` interrupts after that many moves (used
        to exercise restarts).
        """
        staging = self.staging_path(run)
        moves = 0
        for table in self._children(staging):
            if table.startswith("_"):
                continue
            src_table = f"{staging}/{table}"
            if PARTITIONS.get(table):
                units = [f"{table}/{p}" for p in self._children(src_table)
                         if "=" in p and not p.startswith(("_", "."))]
            else:
                units = [table] if self.exists(src_table) else []
            for unit in units:
                if stop_after is not None and moves >= stop_after:
                    raise InterruptedError(f"publishing of {run} stopped after {moves} moves")
                dst = f"{self.root}/{unit}"
                if table in LOGS and self.exists(dst):
                    # Logs only grow: a delivery loaded again after a reset adds its files.
                    for name in self._children(f"{staging}/{unit}"):
                        self._rename(f"{staging}/{unit}/{name}", f"{dst}/{name}")
                    moves += 1
                    continue
                if self.exists(dst):
                    self._rename(dst, f"{self.root}/_previous/{run}/{unit}")
                self._rename(f"{staging}/{unit}", dst)
                moves += 1
        return moves

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a partitioned log table (new files only)."""
        part = PARTITIONS[table]
        (df.select(*[f.name for f in STORE_SCHEMAS[table].fields]).hint("rebalance", part)
         .write.mode("append").partitionBy(part).parquet(self.path(table)))

    def create_if_missing(self, table: str) -> None:
        if not self.exists(self.path(table)):
            empty = self.spark.createDataFrame([], STORE_SCHEMAS[table])
            writer = empty.write.mode("ignore")
            if PARTITIONS.get(table):
                writer = writer.partitionBy(PARTITIONS[table])
            writer.parquet(self.path(table))
