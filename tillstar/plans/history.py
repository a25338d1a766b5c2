"""The warehouse's history over a run of deliveries, computed set-based.

Loading deliveries one at a time repeats the same joins once per delivery and
rewrites whole dimensions each time. Everything the loads decide, however, is
local to a key: a dimension key's versions depend only on that key's rows, a
ticket's CDC actions only on that ticket's deliveries, a key map entry only on
that id. :class:`WarehouseHistory` therefore derives, in one plan per stage,
what every delivery of the run did: dimension versions with the delivery that
opened and closed each, key-map intervals, fact-shaped rows of every delivery
resolved against the dimensions *as that delivery saw them*, and the CDC action
of every line. Per-delivery reports (actions, counts, change log)
and the final warehouse tables are projections of these.

Stages reused by several consumers are materialised in the shared checkpoint
folder, which also pins their results if executors are lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_attributes, run_date, run_time
from ..operators import cdc, dimensions, facts
from ..operators.keys import assign_surrogate_keys, batch_intervals
from ..functions.hashing import row_hash
from ..session import side_by_side
from ..session import stored as stored_rows
from .clean import CLEAN_TABLES, CleanBatches

INITIAL_JOB = "initial_load"
INCREMENTAL_JOB = "incremental_load"
STATUS_OK = "EXITO"
STATUS_FAILED = "ERROR"


@dataclass
class StoredState:
    """What a stored warehouse contributes to loading further deliveries.

    ``versions`` per dimension (loader columns, unknown members excluded),
    ``key_maps`` entries (source_id, business_key, batch_id) per map,
    ``fact_lines`` in fact-row vocabulary (origin delivery as ``batch_id``), of the
    loaded tickets at least, the number of distinct stored tickets, and each stored
    ticket once with its first delivery.
    """
    versions: dict[str, DataFrame]
    key_maps: dict[str, DataFrame]
    fact_lines: DataFrame
    stored_tickets: int
    tickets: DataFrame


class WarehouseHistory:
    """What loading every delivery in ``clean`` in order produces.

    ``initial_batch`` is the delivery that builds the star; every later one is
    applied incrementally. With ``stored`` the deliveries are applied on top of a
    stored warehouse instead of an empty one.
    """

    def __init__(self, clean: CleanBatches, initial_batch: int = 1,
                 stored: StoredState | None = None):
        self.clean = clean
        self.initial_batch = initial_batch
        self.stored = stored
        self._tables: dict[str, DataFrame] = {}

    def clean_table(self, name: str) -> DataFrame:
        """A clean table of every delivery, materialised once and shared by all stages."""
        if name not in self._tables:
            self._tables[name] = stored_rows(getattr(self.clean, name))
        return self._tables[name]

    def store_clean_tables(self) -> None:
        """Materialise all clean tables, side by side."""
        plans = {name: getattr(self.clean, name) for name in CLEAN_TABLES if name not in self._tables}
        self._tables.update(zip(plans, side_by_side(*[partial(stored_rows, plan) for plan in plans.values()])))

    # ---- dimensions --------------------------------------------------------------

    def dimension_rows(self, dimension: str) -> DataFrame:
        if dimension == "store":
            return dimensions.store_rows(self.clean_table("clean_stores"))
        if dimension == "product":
            return dimensions.product_rows(self.clean_table("clean_products"))
        return dimensions.customer_rows(self.clean_table("clean_customers"))

    @cached_property
    def versions(self) -> "_LazyVersions":
        """Every version of every key, per dimension, materialised on first use."""
        return _LazyVersions(self)

    def actions(self, dimension: str) -> DataFrame:
        spec = dimensions.SPECS[dimension]
        return dimensions.scd2_actions(self.versions[dimension], spec, self.initial_batch)

    # ---- key maps ----------------------------------------------------------------

    @cached_property
    def key_map_entries(self) -> dict[str, DataFrame]:
        out = {"customer": facts.key_map_entries(self.clean_table("clean_customers"),
                                                 "customer_id", "customer_code"),
               "product": facts.key_map_entries(self.clean_table("clean_products"),
                                                "product_id", "sku")}
        if self.stored is not None:
            out = {k: self.stored.key_maps[k].select("source_id", "batch_id", "business_key")
                   .unionByName(v) for k, v in out.items()}
        return out

    @cached_property
    def key_map_intervals(self) -> dict[str, DataFrame]:
        return {k: batch_intervals(v, "source_id") for k, v in self.key_map_entries.items()}

    # ---- fact rows ---------------------------------------------------------------

    @cached_property
    def sales(self) -> DataFrame:
        """order_line_join for every delivery."""
        return facts.order_line_join(self.clean_table("clean_order_lines"),
                                     self.clean_table("clean_orders"))

    @cached_property
    def translated(self) -> DataFrame:
        return facts.translate_keys(self.sales, self.key_map_intervals["customer"],
                                    self.key_map_intervals["product"])

    @cached_property
    def resolved(self) -> DataFrame:
        """Sales with the versions they point to. Store and customer are looked up once for each header."""
        heads = facts.mark_sent_again(facts.dated_headers(self.clean_table("clean_orders")),
                                      self.stored.tickets if self.stored is not None else None)
        heads = facts.resolve_versions(heads, self.versions["store"], "store", self.initial_batch)
        heads = facts.resolve_versions(heads, self.versions["customer"], "customer", self.initial_batch,
                                       self.key_map_intervals["customer"])
        sales = cdc.mark_repeated(facts.order_line_join(self.clean_table("clean_order_lines"), heads))
        return facts.resolve_versions(sales, self.versions["product"], "product", self.initial_batch,
                                      self.key_map_intervals["product"])

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact-shaped rows of every delivery (the initial load's and every fact delta)."""
        rows = stored_rows(facts.fact_shape(facts.with_measures(self.resolved)).drop("row_hash"))
        # Hashes take more room than the measures they are made of, so they aren't stored.
        rows = rows.withColumn("row_hash", row_hash())
        once, repeated = rows.where(~F.col("repeated")), rows.where("repeated")
        return (once.withColumn("dup", F.lit(1)).unionByName(stored_rows(cdc.with_row_ids(repeated)))
                .drop("repeated"))

    def fact_delta(self) -> DataFrame:
        return self.fact_rows.where(F.col("batch_id") > self.initial_batch)

    # ---- change data capture -----------------------------------------------------------

    @cached_property
    def classified(self) -> DataFrame:
        stored = self.stored.fact_lines if self.stored is not None else None
        return cdc.classify(self.fact_rows, stored)

    def delta_classified(self) -> DataFrame:
        return self.classified.where(F.col("batch_id") > self.initial_batch)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """Every line ever stored (inserted or appended) with its surrogate key.

        Keys follow (delivery, ticket, line, repeat), so each delivery's keys lie
        above all earlier ones and the initial delivery's run 1..n in
        (order_id, order_detail_id) order.
        """
        stored = self.classified.where(F.col("action").isin("insert", "append"))
        # These lines are their own targets and replace nothing; hashes are made again where the lines arrive.
        stored = stored.drop("target_batch", "target_line_seq", "target_dup", "old_hash", "old_net", "row_hash",
                             "store_start", "customer_start")
        keyed = assign_surrogate_keys(stored, cdc.ROW_ID, "sale_sk", start=self.sale_sk_base)
        return keyed.withColumn("row_hash", row_hash())

    sale_sk_base = 0

    @cached_property
    def final_fact(self) -> DataFrame:
        """The fact table after the last delivery: stored lines with their latest update."""
        lines = self.stored_lines.withColumn("last_updated", run_time("batch_id"))
        return cdc.with_updates(lines, self.classified, "batch_id")

    # ---- per-delivery CDC reports ------------------------------------------------------

    def ticket_split(self) -> DataFrame:
        d = self.delta_classified()
        per_ticket_batch = d.groupBy("batch_id", "ticket").agg(F.first("first_batch").alias("first_batch"))
        adds = (self.classified.where(F.col("action").isin("insert", "append"))
                .groupBy("ticket", "batch_id").agg(F.count(F.lit(1)).alias("_added")))
        w = Window.partitionBy("ticket").orderBy("batch_id").rowsBetween(
            Window.unboundedPreceding, -1)
        # Per ticket at most one row per delivery: the window is bounded by the calendar.
        if self.stored is not None:
            prior = (self.stored.fact_lines.join(per_ticket_batch.select("ticket").distinct(),
                                                 "ticket", "left_semi")
                     .groupBy("ticket").agg(F.count(F.lit(1)).alias("_added"))
                     .withColumn("batch_id", F.lit(0).cast("long")))
            adds = adds.unionByName(prior)
        timeline = (per_ticket_batch.join(adds, ["ticket", "batch_id"], "full")
                    .withColumn("stored_lines", F.coalesce(F.sum("_added").over(w), F.lit(0))))
        return (timeline.where(F.col("first_batch").isNotNull())
                .select("batch_id", "ticket",
                        F.when(F.col("batch_id") == F.col("first_batch"), "new").otherwise("known").alias("status"),
                        F.col("stored_lines").cast("long").alias("stored_lines")))

    def delta_batches(self) -> DataFrame:
        """Every delivery after the initial one that reached cleaning (any feed)."""
        ids = None
        for feed in ["customers", "products", "stores", "orders", "order_details"]:
            part = self.clean.feeds[feed].select("batch_id")
            ids = part if ids is None else ids.unionByName(part)
        return ids.where(F.col("batch_id") > self.initial_batch).distinct()

    def cdc_counts(self) -> DataFrame:
        d = self.delta_classified()
        per = d.groupBy("batch_id").agg(
            F.count_distinct(F.when(F.col("batch_id") == F.col("first_batch"), F.col("ticket"))).alias("new_tickets"),
            F.count_if(F.col("action") == "insert").alias("inserted_lines"),
            F.count_if(F.col("action") == "update").alias("updated_lines"),
            F.count_if(F.col("action") == "append").alias("appended_lines"),
            F.count_if(F.col("action") == "unchanged").alias("unchanged_lines"),
            F.count_distinct(F.when(F.col("batch_id") > F.col("first_batch"), F.col("ticket"))).alias("_known"))
        firsts = (self.classified.where(F.col("batch_id") == F.col("first_batch"))
                  .groupBy("ticket").agg(F.min("batch_id").alias("batch_id"))
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("_new")))
        batches = self.delta_batches()
        # Tickets stored before delivery b are the new tickets of all earlier deliveries:
        # a running sum over a table with one row per delivery.
        w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        already = self.stored.stored_tickets if self.stored is not None else 0
        stored_before = (firsts.join(batches, "batch_id", "full")
                         .withColumn("_stored", F.coalesce(F.sum("_new").over(w), F.lit(0)) + F.lit(already))
                         .select("batch_id", "_stored"))
        out = batches.join(per, "batch_id", "left").join(stored_before, "batch_id", "left")
        zero = F.lit(0).cast("long")
        cols = {c: F.coalesce(F.col(c), zero).cast("long") for c in
                ["new_tickets", "inserted_lines", "updated_lines", "appended_lines",
                 "unchanged_lines", "_known", "_stored"]}
        out = out.withColumns(cols)
        return out.select(
            "batch_id", "new_tickets", "inserted_lines", "updated_lines", "appended_lines",
            "unchanged_lines", (F.col("_stored") - F.col("_known")).alias("absent_tickets"),
            (F.col("inserted_lines") + F.col("updated_lines") + F.col("appended_lines")).alias("rows_processed"))

    def ticket_insert_summary(self) -> DataFrame:
        ins = self.delta_classified().where(F.col("action") == "insert")
        return ins.groupBy("batch_id", "ticket").agg(
            F.count(F.lit(1)).alias("lines"),
            F.min_by("row_hash", F.struct("line_seq", "dup")).alias("first_hash"))

    def update_lines(self) -> DataFrame:
        u = self.delta_classified().where(F.col("action") == "update")
        return u.select("batch_id", "ticket", F.col("target_line_seq").alias("line_seq"),
                        "old_hash", F.col("row_hash").alias("new_hash"), "net_amount",
                        "old_net", "target_batch", "target_dup")

    def new_fact_rows(self, action: str) -> DataFrame:
        rows = self.stored_lines.where((F.col("action") == action)
                                       & (F.col("batch_id") > self.initial_batch))
        return rows.withColumn("last_updated", run_time("batch_id"))

    # ---- calendar ----------------------------------------------------------------------

    def calendar_initial(self) -> DataFrame:
        o = self.clean_table("clean_orders").where((F.col("batch_id") == self.initial_batch)
                                         & F.col("order_date").isNotNull())
        span = o.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
        days = span.where(F.col("lo").isNotNull()).select(
            F.explode(F.sequence("lo", "hi")).alias("d"))
        return days.select(*date_attributes("d"))

    def calendar_final(self) -> DataFrame:
        base = self.calendar_initial()
        from ..functions.calendar import date_from_sk
        added = (self.fact_delta().select("date_sk").distinct()
                 .join(base.select("date_sk"), "date_sk", "left_anti")
                 .select(date_from_sk("date_sk").alias("d")).select(*date_attributes("d")))
        return base.unionByName(added)


class _LazyVersions:
    """Dimension name -> materialised versions, built when first asked for."""

    def __init__(self, history: WarehouseHistory):
        self._history = history
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, dimension: str) -> DataFrame:
        if dimension not in self._built:
            h = self._history
            spec = dimensions.SPECS[dimension]
            stored = h.stored.versions[dimension] if h.stored is not None else None
            v = dimensions.versions(h.dimension_rows(dimension), spec, h.initial_batch, stored)
            self._built[dimension] = stored_rows(v)
        return self._built[dimension]

    def __setitem__(self, dimension: str, versions: DataFrame) -> None:
        """Replace a dimension's versions by the same ones with more columns."""
        self._built[dimension] = versions


def _absent_counts(tickets: DataFrame, mentions: DataFrame, batches: DataFrame) -> DataFrame:
    """How many of the given stored tickets each delta delivery does not mention.

    Counting needs no (ticket, delivery) pairs: it is the number of tickets first stored
    earlier (a running sum over deliveries) minus those the delivery mentions.
    """
    per_first = tickets.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per delivery: a running sum over the delivery calendar.
    stored = (per_first.join(batches, "batch_id", "full")
              .withColumn("_stored", F.coalesce(F.sum("_n").over(w), F.lit(0))))
    mentioned = (mentions.join(tickets, "ticket")
                 .where(F.col("first_batch") < F.col("batch_id"))
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("_m")))
    return (stored.join(batches, "batch_id").join(mentioned, "batch_id", "left")
            .select("batch_id", (F.col("_stored") - F.coalesce("_m", F.lit(0))).alias("absent")))


def absent_tickets(history: WarehouseHistory, limit: int = 10, stored: DataFrame | None = None) -> DataFrame:
    """Per delta delivery, the ``limit`` smallest stored tickets it does not mention.

    A delivery with fewer absent tickets lists all of them. The candidates are the
    smallest tickets, doubled until they hold as many absent ones for every delivery as
    it is to list; (ticket, delivery) rows are generated for these candidates alone.
    ``stored`` are the tickets of earlier loads with their first delivery.
    """
    rows = history.classified
    if stored is not None:
        rows = rows.where(F.col("batch_id") == F.col("first_batch"))
    firsts = stored_rows(rows.groupBy("ticket").agg(F.min("batch_id").alias("first_batch")))
    if stored is not None:
        firsts = stored.select("ticket", "first_batch").unionByName(firsts)
    mentions = stored_rows(history.fact_delta().select("batch_id", "ticket").distinct())
    batches = history.delta_batches()
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return history.fact_rows.sparkSession.createDataFrame([], "batch_id bigint, ticket bigint, rank int")
    wanted = stored_rows(_absent_counts(firsts, mentions, batches).select(
        "batch_id", F.least("absent", F.lit(limit)).alias("wanted")))
    k, short = 2 * limit, True
    while short:
        k *= 2
        candidates = stored_rows(firsts.orderBy("ticket").limit(k))
        short = not (_absent_counts(candidates, mentions, batches).join(wanted, "batch_id")
                     .where("absent < wanted").isEmpty())
    pairs = (candidates.select("ticket", F.explode(F.sequence(F.col("first_batch") + 1, F.lit(last)))
                               .alias("batch_id"))
             .join(batches, "batch_id")
             .join(mentions, ["batch_id", "ticket"], "left_anti"))
    w = Window.partitionBy("batch_id").orderBy("ticket")
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit).select("batch_id", "ticket", "rank"))


def fact_changelog(history: WarehouseHistory, log_absent: bool = False,
                   job: str = INCREMENTAL_JOB, first_id: int = 0) -> DataFrame:
    """Change log rows of every delta delivery, with increasing change ids.

    One INSERT per new ticket (hash of its first line), one UPDATE per changed line,
    one INSERT per appended line and, when ``log_absent``, informational DELETEs.
    """
    ins = history.ticket_insert_summary().select(
        "batch_id", "ticket", F.lit(None).cast("bigint").alias("line_seq"),
        F.lit("INSERT").alias("change_type"), F.lit(None).cast("string").alias("old_hash"),
        F.col("first_hash").alias("new_hash"),
        F.format_string("ticket nuevo con %d lineas", F.col("lines")).alias("detail"),
        F.lit(0).alias("_kind"))
    upd = history.update_lines().select(
        "batch_id", "ticket", "line_seq", F.lit("UPDATE").alias("change_type"), "old_hash",
        "new_hash", F.format_string("linea %d corregida", F.col("line_seq")).alias("detail"),
        F.lit(1).alias("_kind"))
    app = history.new_fact_rows("append").select(
        "batch_id", "ticket", "line_seq", F.lit("INSERT").alias("change_type"),
        F.lit(None).cast("string").alias("old_hash"), F.col("row_hash").alias("new_hash"),
        F.format_string("linea %d agregada", F.col("line_seq")).alias("detail"),
        F.lit(2).alias("_kind"))
    rows = ins.unionByName(upd).unionByName(app)
    if log_absent:
        stored = history.stored.tickets if history.stored is not None else None
        dels = absent_tickets(history, stored=stored).select(
            "batch_id", "ticket", F.lit(None).cast("bigint").alias("line_seq"),
            F.lit("DELETE").alias("change_type"), F.lit(None).cast("string").alias("old_hash"),
            F.lit(None).cast("string").alias("new_hash"),
            F.lit("ticket ausente en el lote (informativo)").alias("detail"),
            F.lit(3).alias("_kind"))
        rows = rows.unionByName(dels)
    keyed = assign_surrogate_keys(rows, ["batch_id", "_kind", "ticket", "line_seq"], "change_id",
                                  start=first_id)
    return keyed.select("change_id", "batch_id", "ticket", "change_type",
                        run_time("batch_id").alias("changed_at"), "old_hash", "new_hash",
                        F.lit(job).alias("job"), "detail")
