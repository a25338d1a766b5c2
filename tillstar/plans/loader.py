"""Loading deliveries into a stored Parquet warehouse, restartably.

:class:`WarehouseLoader` applies deliveries in order to the warehouse under a
root folder. Each run covers one or more consecutive deliveries (one by default,
so the warehouse is materialised after every delivery) and goes through three
steps:

1. compute every output from the stored warehouse plus the run's deliveries
   (:class:`WarehouseHistory` seeded with the stored state) and write it to the
   run's staging folder, then mark the staging complete;
2. publish: move each staged table, or each touched partition of the fact,
   change log and quarantine tables, into place;
3. append one run-log row per delivery ('EXITO'), last.

A run that fails writes an 'ERROR' row (message cut to 4,000 characters) without
hiding the original error. On start, any completely staged run whose deliveries
have no 'EXITO' row is published again before new work starts, and deliveries
already logged 'EXITO' are skipped, so a restart after a stop at any point ends
with the same warehouse as an uninterrupted load.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import run_time
from ..operators import cdc, dimensions, quality
from ..operators.keys import assign_surrogate_keys
from ..operators.repairs import apply_repairs, find_repairs
from ..schemas import STAR_TABLES
from ..session import side_by_side, stored
from ..sources.feeds import CLEANED_FEEDS, read_feeds
from ..sources.warehouse import LOGS, PARTITIONS, STATE, STORE_SCHEMAS, ParquetWarehouse
from .clean import CleanBatches
from .history import INCREMENTAL_JOB, INITIAL_JOB, STATUS_FAILED, STATUS_OK, StoredState, WarehouseHistory

SK = {"store": "store_sk", "product": "product_sk", "customer": "customer_sk"}
DIM_TABLE = {"store": "dim_store", "product": "dim_product", "customer": "dim_customer"}
KEYS = {"store": "store_id", "product": "sku", "customer": "customer_code"}
MAX_MESSAGE = 4000
REPAIR = "repair-"  # marks the staging folders of repairs
GENERATION_SCHEMA = "generation int, reset_after_run_id bigint"


class WarehouseLoader:
    """Loads the deliveries of a feed store into the warehouse under ``warehouse_root``."""

    def __init__(self, spark: SparkSession, feeds_root: str, warehouse_root: str,
                 initial_batch: int = 1):
        self.spark = spark
        self.feeds_root = feeds_root
        self.store = ParquetWarehouse(spark, warehouse_root)
        self.initial_batch = initial_batch

    # ---- warehouse maintenance ------------------------------------------------------

    def reset(self) -> DataFrame:
        """Empty the star, key-map and loader-state tables; create the logs if missing.

        The change log and run log keep their rows. Repeatable. A reset starts a new
        load generation: deliveries logged before it count as not loaded, and runs
        staged before it are never published. Returns the row count of each
        warehouse table after the reset.
        """
        self._empty_star()
        tables = STAR_TABLES + LOGS
        counts = zip(tables, side_by_side(*[self.store.read(t).count for t in tables]))
        return self.spark.createDataFrame(list(counts), "table_name string, rows bigint")

    def _empty_star(self) -> None:
        for table in LOGS:
            self.store.create_if_missing(table)
        generation, _ = self._generation()
        last_run = self.store.read("run_log").agg(F.max("run_id")).first()[0] or 0
        self.spark.createDataFrame([(generation + 1, last_run)], GENERATION_SCHEMA).write.mode(
            "overwrite").parquet(self._generation_path())
        side_by_side(*[partial(self._empty, table) for table in STAR_TABLES + STATE])

    def _empty(self, table: str) -> None:
        empty = self.spark.createDataFrame([], STORE_SCHEMAS[table])
        # Static overwrite: an empty frame must replace every partition, which a
        # dynamic partition overwrite (the session default) would leave in place.
        writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if PARTITIONS.get(table):
            writer = writer.partitionBy(PARTITIONS[table])
        writer.parquet(self.store.path(table))

    def delivered_batches(self) -> list[int]:
        """Every delivery present in the cleaned feeds, in order (a small distinct list)."""
        feeds = read_feeds(self.spark, self.feeds_root, CLEANED_FEEDS)
        ids = None
        for f in CLEANED_FEEDS:
            part = feeds[f].select("batch_id")
            ids = part if ids is None else ids.unionByName(part)
        return sorted(r[0] for r in ids.distinct().collect())

    def _generation_path(self) -> str:
        return f"{self.store.root}/_loader/generation"

    def _generation(self) -> tuple[int, int]:
        """The current load generation and the last run id logged before it began."""
        if not self.store.exists(self._generation_path()):
            return 0, 0
        row = self.spark.read.schema(GENERATION_SCHEMA).parquet(self._generation_path()).first()
        return (row[0], row[1]) if row else (0, 0)

    def logged_batches(self) -> set[int]:
        """Deliveries with a successful run-log row in the current generation."""
        _, since = self._generation()
        log = self.store.read("run_log").where((F.col("status") == STATUS_OK) & (F.col("run_id") > since))
        return {r[0] for r in log.select("batch_id").distinct().collect()}

    # ---- loading ----------------------------------------------------------------------

    def load(self, batches: list[int] | None = None, per_run: int | None = 1,
             stop_after_writes: int | None = None) -> list[int]:
        """Apply every pending delivery in order, ``per_run`` deliveries per run (None: all in one).

        Returns the deliveries applied. ``stop_after_writes`` interrupts the first
        run after that many of its table writes (staged tables, the staging marker,
        then published tables or partitions), as a crash would.
        """
        self._finish_staged_runs()
        done = self.logged_batches()
        todo = [b for b in (batches or self.delivered_batches()) if b not in done]
        size = per_run or max(len(todo), 1)
        if self.initial_batch in todo:
            first = [self.initial_batch]
            rest = [b for b in todo if b != self.initial_batch]
            runs = [first] + [rest[i:i + size] for i in range(0, len(rest), size)]
        else:
            runs = [todo[i:i + size] for i in range(0, len(todo), size)]
        applied = []
        for run_batches in runs:
            if not run_batches:
                continue
            self._run(run_batches, stop_after_writes)
            stop_after_writes = None
            applied += run_batches
        return applied

    def _run_name(self, batches: list[int]) -> str:
        generation, _ = self._generation()
        return f"g{generation:05d}-run-{batches[0]:06d}-{batches[-1]:06d}"

    def _finish_staged_runs(self) -> None:
        done = self.logged_batches()
        prefix = self._run_name([0])[:len("g00000-")]
        for run in sorted(self.store._children(f"{self.store.root}/_staging")):
            if not run.startswith(prefix) or not self.store.is_staged(run):
                continue
            if REPAIR in run:
                self.store.publish(run)
                continue
            first, last = (int(x) for x in run.split("-")[2:4])
            batches = [b for b in range(first, last + 1)]
            staged_batches = self._staged_batches(run) or batches
            if all(b in done for b in staged_batches):
                continue
            self.store.publish(run)
            self._log_success(run, staged_batches)

    def _staged_batches(self, run: str) -> list[int]:
        path = f"{self.store.staging_path(run)}/_run_batches"
        if not self.store.exists(path):
            return []
        return [r[0] for r in self.spark.read.parquet(path).collect()]

    def _run(self, batches: list[int], stop_after_writes: int | None) -> None:
        try:
            if batches[0] == self.initial_batch:
                self._empty_star()
            run = self._run_name(batches)
            outputs = list(self._compute(batches).items())
            writes = len(outputs[:stop_after_writes])
            side_by_side(*[partial(self.store.stage, run, table, df) for table, df in outputs[:writes]])
            if writes < len(outputs):
                _maybe_stop(run, writes, stop_after_writes)
            self.spark.createDataFrame([(b,) for b in batches], "batch_id bigint").write.mode(
                "overwrite").parquet(f"{self.store.staging_path(run)}/_run_batches")
            _maybe_stop(run, writes, stop_after_writes)
            self.store.mark_staged(run, ",".join(map(str, batches)))
            writes += 1
            left = None if stop_after_writes is None else max(stop_after_writes - writes, 0)
            self.store.publish(run, stop_after=left)
            self._log_success(run, batches)
        except BaseException as err:
            self._log_failure(batches, err)
            raise

    # ---- repairs -----------------------------------------------------------------------

    def repair_unknown_members(self, stop_after_moves: int | None = None) -> DataFrame:
        """Point stored sales from unknown members to those that later deliveries brought.

        Rewrites only the fact months that hold such sales and returns what changed, also kept
        in ``dimension_repairs``. A second repair finds nothing. A repair stopped while it
        publishes is finished before the next load or repair. ``stop_after_moves`` interrupts
        publishing after that many moves, as a crash would.
        """
        self._finish_staged_runs()
        number = self.store.read("dimension_repairs").agg(F.max("repair")).first()[0] or 0
        fact = self.store.read("fact_sales")
        found = find_repairs(fact, {d: self.store.read(t) for d, t in DIM_TABLE.items()},
                             {d: self.store.read(f"{d}_key_map") for d in ("product", "customer")})
        run = f"{self._run_name([0])[:len('g00000-')]}{REPAIR}{uuid.uuid4().hex[:12]}"
        self.store.stage(run, "dimension_repairs", found.withColumn("repair", F.lit(number + 1).cast("long")))
        repairs = self.spark.read.schema(STORE_SCHEMAS["dimension_repairs"]).parquet(
            f"{self.store.staging_path(run)}/dimension_repairs")
        # A short list; as literals they prune the fact's other partitions from the scan.
        months = [r[0] for r in repairs.select("month").distinct().collect()]
        if months:
            self.store.stage(run, "fact_sales", apply_repairs(fact.where(F.col("month").isin(months)), repairs))
            self.store.mark_staged(run)
            self.store.publish(run, stop_after=stop_after_moves)
        return self.store.read("dimension_repairs").where(F.col("repair") == number + 1)

    # ---- run log ---------------------------------------------------------------------

    def _run_rows(self, run: str) -> DataFrame:
        path = f"{self.store.staging_path(run)}/_run_counts"
        return self.spark.read.parquet(path)

    def _log_success(self, run: str, batches: list[int]) -> None:
        counts = self._run_rows(run)
        base = self.store.read("run_log").agg(F.max("run_id")).first()[0] or 0
        rows = counts.select(
            (F.lit(base) + F.row_number().over(_by_batch())).cast("long").alias("run_id"),
            "batch_id", run_time("batch_id").alias("logged_at"), "job",
            F.lit(STATUS_OK).alias("status"), F.col("rows_processed").cast("long"),
            F.format_string("lote %d cargado: %d filas", "batch_id", "rows_processed").alias("message"))
        self.store.append("run_log", rows)

    def _log_failure(self, batches: list[int], err: BaseException) -> None:
        try:
            base = self.store.read("run_log").agg(F.max("run_id")).first()[0] or 0
            message = f"{type(err).__name__}: {err}"[:MAX_MESSAGE]
            job = INITIAL_JOB if batches[0] == self.initial_batch else INCREMENTAL_JOB
            row = self.spark.createDataFrame(
                [(base + 1, batches[0], job, STATUS_FAILED, 0, message)],
                "run_id bigint, batch_id bigint, job string, status string, rows_processed bigint, message string")
            self.store.append("run_log", row.withColumn("logged_at", run_time("batch_id")))
        except Exception:  # the run's own error is the one to report
            pass

    # ---- computing a run -------------------------------------------------------------

    def ticket_index(self) -> DataFrame:
        """The stored months of every ticket; worked out from the fact where none are stored yet."""
        if self.store.exists(self.store.path("ticket_months")):
            return self.store.read("ticket_months")
        fact = self.store.read("fact_sales")
        first = fact.groupBy("ticket").agg(F.min("origin_batch").alias("first_batch"))
        return _months_of_tickets(fact.withColumn("batch_id", F.col("origin_batch")).join(first, "ticket"))

    def stored_months(self, tickets: DataFrame) -> list[int]:
        """The fact months that hold lines of the given tickets: a short list, as the calendar is."""
        span = tickets.agg(F.min("ticket"), F.max("ticket")).first()
        index = self.ticket_index().where(F.col("ticket").between(*span))  # skips files of other tickets
        found = index.join(tickets, "ticket", "left_semi").select(F.explode("months").alias("month"))
        return sorted(r["month"] for r in found.distinct().collect())

    def stored_lines(self, tickets: DataFrame) -> DataFrame:
        """The stored fact's months with lines of the given tickets; the scan reads no other month."""
        return self.store.read("fact_sales").where(F.col("month").isin(self.stored_months(tickets)))

    def _stored_state(self) -> StoredState | None:
        versions = dict(zip(DIM_TABLE, side_by_side(*[
            partial(stored, self.store.read(table).where(F.col(SK[dim]) != -1)) for dim, table in DIM_TABLE.items()])))
        if versions["store"].isEmpty() and versions["product"].isEmpty() and versions["customer"].isEmpty():
            return None
        maps = {"customer": self.store.read("customer_key_map"),
                "product": self.store.read("product_key_map")}
        fact = self.store.read("fact_sales")
        stats = self.store.read("fact_stats").first()
        # A warehouse written without the running count falls back to counting once.
        tickets = stats[0] if stats is not None else fact.select("ticket").distinct().count()
        firsts = self.ticket_index().where("is_first").select("ticket", F.col("batch_id").alias("first_batch"))
        return StoredState(versions=versions, key_maps=maps, fact_lines=_as_fact_rows(fact),
                           stored_tickets=tickets, tickets=firsts)

    def _clean(self, batches: list[int], survivors: DataFrame | None, units: DataFrame | None):
        """The clean tables of the run's deliveries."""
        feeds = read_feeds(self.spark, self.feeds_root, CLEANED_FEEDS, batches)
        return CleanBatches(feeds, stored_survivors=survivors, stored_units=units)

    def _compute(self, batches: list[int]) -> dict[str, DataFrame]:
        state = self._stored_state() if batches[0] != self.initial_batch else None
        survivors = self.store.read("survivor_map") if state else None
        units = self.store.read("product_units") if state else None
        clean = self._clean(batches, survivors, units)
        h = WarehouseHistory(clean, self.initial_batch, stored=state)
        h.store_clean_tables()
        fact_base = self.store.read("fact_sales")
        known_lines = None
        if state:
            loaded = h.clean_table("clean_orders").select(F.col("order_id").alias("ticket")).distinct()
            known_lines = self.stored_lines(loaded)
            state.fact_lines = _as_fact_rows(known_lines)
        h.sale_sk_base = (fact_base.agg(F.max("sale_sk")).first()[0] or 0) if state else 0

        out: dict[str, DataFrame] = {}
        built = h.versions
        tables = side_by_side(*[partial(self._dimension_table, built, dim, state) for dim in DIM_TABLE])
        for dim, (table, versions) in zip(DIM_TABLE, tables):
            # From here on sales find the surrogate keys with their versions.
            out[DIM_TABLE[dim]], built[dim] = table, versions
        for m, table in (("customer", "customer_key_map"), ("product", "product_key_map")):
            latest = h.key_map_entries[m].groupBy("source_id").agg(
                F.max_by(F.struct("business_key", "batch_id"), "batch_id").alias("e"))
            out[table] = latest.select("source_id", "e.business_key", "e.batch_id")
        out["survivor_map"] = self._latest(clean.survivor_map.groupBy("customer_id", "batch_id").agg(
            F.min("survivor_id").alias("survivor_id")), survivors, "customer_id", ["survivor_id"])
        out["product_units"] = self._latest(clean.unit_entries, units,
                                            "product_id", ["by_weight", "has_unit"])
        calendar = h.calendar_initial() if state is None else self.store.read("dim_date")
        added = (h.fact_delta().select("date_sk").distinct()
                 .join(calendar.select("date_sk"), "date_sk", "left_anti"))
        from ..functions.calendar import date_attributes, date_from_sk
        out["dim_date"] = calendar.unionByName(
            added.select(date_from_sk("date_sk").alias("d")).select(*date_attributes("d")))
        out["ticket_months"] = _months_of_tickets(h.stored_lines)
        # Counts: a row for each delivery, for three tables.
        work = [partial(self._fact_partitions, h, known_lines), lambda: stored(h.cdc_counts())]
        if state is not None:
            from .history import fact_changelog
            first_id = self.store.read("fact_changelog").agg(F.max("change_id")).first()[0] or 0
            work.append(partial(fact_changelog, h, log_absent=True, first_id=first_id))
        out["fact_sales"], counts, *changelog = side_by_side(*work)
        if state is not None:
            if not self.store.exists(self.store.path("ticket_months")):
                out["ticket_months"] = self.ticket_index().unionByName(out["ticket_months"])
            out["fact_changelog"] = changelog[0]
            out["load_counts"] = counts
            out["orphan_records"] = quality.orphans(h.clean_table("clean_orders"),
                                                    h.clean_table("clean_order_lines"))
        if isinstance(clean, CleanBatches):  # a stored clean layer has no rejected rows
            out["rejected_records"] = clean.quarantine()
        out["fact_stats"] = self._fact_stats(h, state, counts)
        run = self._run_name(batches)
        self._counts(h, state, batches, counts).write.mode("overwrite").parquet(
            f"{self.store.staging_path(run)}/_run_counts")
        return out

    def _fact_stats(self, h: WarehouseHistory, state, counts: DataFrame) -> DataFrame:
        """Distinct stored tickets after the run: those before it plus the run's new ones."""
        before = F.lit(state.stored_tickets if state is not None else 0).cast("long")
        new = counts.agg(F.coalesce(F.sum("new_tickets"), F.lit(0)).alias("n"))
        if state is None:
            initial = h.fact_rows.where(F.col("batch_id") == self.initial_batch).agg(
                F.count_distinct("ticket").alias("i"))
            new = new.crossJoin(initial).select((F.col("n") + F.col("i")).alias("n"))
        return new.select((before + F.col("n")).cast("long").alias("stored_tickets"))

    @staticmethod
    def _latest(new: DataFrame, stored: DataFrame | None, key: str, cols: list[str]) -> DataFrame:
        rows = new.select(key, "batch_id", *cols)
        if stored is not None:
            rows = stored.select(key, "batch_id", *cols).unionByName(rows)
        latest = rows.groupBy(key).agg(F.max_by(F.struct("batch_id", *cols), "batch_id").alias("e"))
        return latest.select(key, *[F.col(f"e.{c}").alias(c) for c in ["batch_id", *cols]])

    def _dimension_table(self, built, dim: str, state) -> tuple[DataFrame, DataFrame]:
        spec = dimensions.SPECS[dim]
        vers = built[dim]
        sk = SK[dim]
        if sk not in vers.columns:
            vers = vers.withColumn(sk, F.lit(None).cast("long"))
        base = state.versions[dim].agg(F.max(sk)).first()[0] if state else 0
        fresh = vers.where(F.col(sk).isNull()).drop(sk)
        fresh = assign_surrogate_keys(fresh, ["start_batch", spec.key], sk, start=base or 0)
        allv = stored(vers.where(F.col(sk).isNotNull()).unionByName(fresh, allowMissingColumns=True))
        schema = STORE_SCHEMAS[DIM_TABLE[dim]]
        table = allv.withColumn("is_current", F.col("close_batch").isNull())
        unknown = dimensions.unknown_member(spec)
        unknown_row = {f.name: unknown.get(f.name) for f in schema.fields}
        unknown_row["valid_from"] = None
        from ..functions.calendar import BEGINNING_OF_TIME
        unknown_row["valid_from"] = BEGINNING_OF_TIME
        unknown_row["is_current"] = True
        udf = self.spark.createDataFrame([tuple(unknown_row[f.name] for f in schema.fields)], schema)
        table = table.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).unionByName(udf)
        return table, allv

    def _fact_partitions(self, h: WarehouseHistory, known_lines: DataFrame | None) -> DataFrame:
        """Rows of every fact month the run touches: stored rows of those months with
        their updates applied, plus the run's new lines. ``known_lines`` are the stored
        months in which updated lines can be."""
        from ..operators.reports import month_of
        lines = h.stored_lines.withColumns({
            "last_updated": run_time("batch_id"), "month": month_of(), "origin_batch": F.col("batch_id"),
            **{sk: F.coalesce(sk, F.lit(-1)).cast("long") for sk in SK.values()}})
        cols = [f.name for f in STORE_SCHEMAS["fact_sales"].fields]
        lines = lines.select(*cols, "sent_again")
        if known_lines is not None:
            ups = cdc.latest_updates(h.classified)
            updated = known_lines.join(ups, (known_lines["ticket"] == ups["_t"])
                                       & (known_lines["origin_batch"] == ups["_tb"])
                                       & (known_lines["line_seq"] == ups["_ts"])
                                       & (known_lines["dup"] == ups["_td"]), "left_semi")
            # A short list; as literals they prune the fact's other months from the scan.
            months = [r[0] for r in updated.select("month").unionByName(
                h.stored_lines.select(month_of().alias("month"))).distinct().collect()]
            kept = self.store.read("fact_sales").where(F.col("month").isin(months))
            lines = kept.select(*cols, F.lit(True).alias("sent_again")).unionByName(lines)
        return cdc.with_updates(lines, h.classified, "origin_batch").select(*cols)

    def _counts(self, h: WarehouseHistory, state, batches: list[int], counts: DataFrame) -> DataFrame:
        if state is None:
            rows = h.fact_rows.where(F.col("batch_id") == self.initial_batch).count()
            first = self.spark.createDataFrame([(self.initial_batch, INITIAL_JOB, rows)],
                                               "batch_id bigint, job string, rows_processed bigint")
            rest = [b for b in batches if b != self.initial_batch]
            if not rest:
                return first
        counts = counts.select("batch_id", F.lit(INCREMENTAL_JOB).alias("job"), "rows_processed")
        return counts if state is not None else first.unionByName(counts)

    # ---- reading the result ----------------------------------------------------------

    def versions(self, dimension: str) -> DataFrame:
        """The published versions of a dimension's known members; ``is_first`` marks each one's first."""
        # A member has at most one version for each delivery.
        of_member = Window.partitionBy(KEYS[dimension])
        stored = self.store.read(DIM_TABLE[dimension]).where(F.col(SK[dimension]) != -1)
        return stored.withColumn("is_first", F.col("start_batch") == F.min("start_batch").over(of_member))

    def load_report(self) -> DataFrame:
        """What loading each later delivery came to: its last status, versions opened, fact changes.

        A delivery whose load failed shows the status of the failure and no changes.
        """
        _, since = self._generation()
        runs = (self.store.read("run_log").where((F.col("run_id") > since) & (F.col("batch_id") != self.initial_batch))
                .groupBy("batch_id").agg(F.max_by("status", "run_id").alias("status")))
        opened = reduce(DataFrame.unionByName, [self.store.read(t).where(F.col(SK[d]) != -1).select("start_batch")
                                                for d, t in DIM_TABLE.items()])
        opened = opened.groupBy(F.col("start_batch").alias("batch_id")).agg(F.count("*").alias("versions_opened"))
        changes = ["versions_opened", "new_tickets", "inserted_lines", "updated_lines", "appended_lines", "rows_processed"]
        report = runs.join(opened, "batch_id", "left").join(self.store.read("load_counts"), "batch_id", "left")
        loaded = F.col("status") == STATUS_OK
        return report.select("batch_id", "status", *[
            F.when(loaded, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in changes])

    def fact_by_business_keys(self) -> DataFrame:
        """The published fact table in business-key vocabulary (no surrogate keys)."""
        f = self.store.read("fact_sales")
        return f.select("ticket", "line_seq", "date_sk", "store_id", "sku", "customer_code",
                        "store_valid_from", "product_valid_from", "customer_valid_from", "quantity",
                        "unit_price", "gross_amount", "discount_amount", "net_amount", "row_hash",
                        "last_updated")


def _maybe_stop(run: str, writes: int, stop_after: int | None) -> None:
    if stop_after is not None and writes >= stop_after:
        raise InterruptedError(f"run {run} stopped after {writes} writes")


def _as_fact_rows(stored: DataFrame) -> DataFrame:
    """Stored fact lines as change capture compares them."""
    return stored.select("ticket", "line_seq", "dup", F.col("origin_batch").alias("batch_id"),
                         "store_id", "store_valid_from", "sku", "product_valid_from",
                         "customer_code", "customer_valid_from", "row_hash", "net_amount")


def _months_of_tickets(lines: DataFrame) -> DataFrame:
    """The months of the lines that each delivery added to each ticket."""
    from ..operators.reports import month_of
    return lines.groupBy("batch_id", "ticket").agg(
        F.sort_array(F.collect_set(month_of())).alias("months"),
        F.max(F.col("batch_id") == F.col("first_batch")).alias("is_first"))


def _by_batch():
    # Ranks the few run-log rows of one run.
    return Window.orderBy("batch_id")
