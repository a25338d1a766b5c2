"""Change data capture on the fact table: new tickets, corrections and appended lines.

A delta line is matched to a stored line by ticket, the three dimension versions
it points to, and its occurrence (rank by line number among lines sharing those
parts). A new ticket's lines are inserted; for a known ticket an unmatched line is
appended, a match with a different fingerprint is an update, an equal one is
unchanged. Stored lines are never deleted.

Tickets delivered once (the vast majority) need no matching: every line is an
insert, decided by an aggregation. Only tickets delivered in several deliveries
go through :func:`classify_resent`, a per-ticket fold over their deliveries in
order, run JVM-side; a ticket's group is bounded by its lines times its re-sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import run_time
from ..functions.hashing import HASHED_MEASURES
from ..session import stored as stored_rows
from .facts import DELIVERED_IDS

VERSION_COLS = ["store_id", "store_valid_from", "sku", "product_valid_from",
                "customer_code", "customer_valid_from"]
ROW_ID = ["batch_id", "ticket", "line_seq", "dup"]

CLASSIFIED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("ticket", T.LongType()),
    T.StructField("line_seq", T.LongType()), T.StructField("dup", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("target_batch", T.LongType()), T.StructField("target_line_seq", T.LongType()),
    T.StructField("target_dup", T.IntegerType()),
    T.StructField("old_hash", T.StringType()), T.StructField("old_net", T.DecimalType(12, 2)),
])


def mark_repeated(sales: DataFrame) -> DataFrame:
    """Add ``repeated``: whether a delivery has several rows of the line."""
    of_line = Window.partitionBy("batch_id", "order_id", "order_detail_id")
    return sales.withColumn("repeated", F.count(F.lit(1)).over(of_line) > 1)


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Number exact repeats of a line within a delivery so every row has an identity."""
    w = Window.partitionBy("batch_id", "ticket", "line_seq").orderBy(
        "row_hash", *VERSION_COLS, "date_sk", *DELIVERED_IDS.values())
    return rows.withColumn("dup", F.row_number().over(w))


def ticket_deliveries(rows: DataFrame) -> DataFrame:
    """Per ticket: its first delivery and how many deliveries carried it."""
    return rows.groupBy("ticket").agg(F.min("batch_id").alias("first_batch"),
                                      F.count_distinct("batch_id").alias("deliveries"))


def classify_resent(rows: DataFrame) -> DataFrame:
    """Fold the deliveries of re-sent tickets into per-line actions, JVM-side.

    Each ticket's rows are collected in (delivery, version, occurrence) order; the
    array is bounded by the ticket's lines times its re-sends. ``aggregate``
    walks it keeping the ticket's stored lines: a line of the ticket's first
    delivery is stored; a later line takes the k-th stored line (by line number)
    of its version key that existed before its delivery, or is appended.
    """
    if "_pre" not in rows.columns:
        rows = rows.withColumn("_pre", F.lit(False))
    vkey = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                    for c in VERSION_COLS])
    w = Window.partitionBy("ticket", "batch_id", "_v").orderBy("line_seq", "dup")
    elems = (rows.withColumn("_v", vkey)
             .withColumn("_k", F.row_number().over(w))
             .select("ticket", F.struct(
                 F.col("batch_id").alias("b"), F.col("_v").alias("v"), F.col("_k").alias("k"),
                 F.col("line_seq").alias("seq"), F.col("dup").alias("dup"),
                 F.col("row_hash").alias("hash"),
                 F.col("net_amount").cast("decimal(12,2)").alias("net"),
                 (F.col("batch_id") == F.col("first_batch")).alias("is_first"),
                 F.col("_pre").alias("pre")).alias("e")))
    per_ticket = elems.groupBy("ticket").agg(F.array_sort(F.collect_list("e")).alias("seq"))
    stored_t = ("array<struct<seq:bigint,tb:bigint,td:int,v:string,hash:string,"
                "net:decimal(12,2)>>")
    out_t = ("array<struct<batch_id:bigint,line_seq:bigint,dup:int,action:string,"
             "target_batch:bigint,target_line_seq:bigint,target_dup:int,old_hash:string,"
             "old_net:decimal(12,2)>>")
    cand = "array_sort(filter(acc.stored, s -> s.v = e.v AND s.tb < e.b))"
    target = f"CASE WHEN NOT (e.pre OR e.is_first) THEN try_element_at({cand}, e.k) END"
    new_line = "named_struct('seq', e.seq, 'tb', e.b, 'td', e.dup, 'v', e.v, 'hash', e.hash, 'net', e.net)"

    def out(action: str, tb: str, ts: str, td: str, oh: str, on: str) -> str:
        return (f"named_struct('batch_id', e.b, 'line_seq', e.seq, 'dup', e.dup, 'action', '{action}', "
                f"'target_batch', {tb}, 'target_line_seq', {ts}, 'target_dup', {td}, "
                f"'old_hash', {oh}, 'old_net', {on})")

    null_s, null_d = "CAST(NULL AS STRING)", "CAST(NULL AS DECIMAL(12,2))"
    own = ("e.b", "e.seq", "e.dup")
    # The one-element array names the target ``t``, so that it is looked for once for each line.
    step = f"""(acc, e) -> element_at(transform(array({target}), t -> CASE
      WHEN e.pre THEN named_struct('stored', concat(acc.stored, array({new_line})), 'out', acc.out)
      WHEN e.is_first OR t IS NULL THEN named_struct(
        'stored', concat(acc.stored, array({new_line})),
        'out', concat(acc.out, array(CASE WHEN e.is_first
                                          THEN {out('insert', *own, null_s, null_d)}
                                          ELSE {out('append', *own, null_s, null_d)} END)))
      WHEN t.hash <> e.hash THEN named_struct(
        'stored', transform(acc.stored, s -> CASE
            WHEN s.tb = t.tb AND s.seq = t.seq AND s.td = t.td
            THEN named_struct('seq', s.seq, 'tb', s.tb, 'td', s.td, 'v', s.v, 'hash', e.hash, 'net', e.net)
            ELSE s END),
        'out', concat(acc.out, array({out('update', 't.tb', 't.seq', 't.td', 't.hash', 't.net')})))
      ELSE named_struct(
        'stored', acc.stored,
        'out', concat(acc.out, array({out('unchanged', 't.tb', 't.seq', 't.td', null_s, null_d)})))
    END), 1)"""
    init = f"named_struct('stored', CAST(array() AS {stored_t}), 'out', CAST(array() AS {out_t}))"
    folded = per_ticket.select("ticket", F.expr(f"aggregate(seq, {init}, {step}).out").alias("o"))
    return folded.select("ticket", F.explode("o").alias("o")).select("ticket", "o.*").select(
        *[f.name for f in CLASSIFIED_SCHEMA.fields])


def classify(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every fact-shaped row with its CDC action.

    ``rows`` are the deliveries' fact-shaped rows (the initial delivery's too when
    the warehouse is built from nothing). ``stored`` optionally holds lines already
    in the fact table (their origin delivery as ``batch_id``, ``line_seq``,
    ``dup``, version columns and current hash and net); they take part in matching
    but produce no action. Adds ``action``, ``first_batch``, the identity of the
    stored line targeted (``target_batch``, ``target_line_seq``, ``target_dup``)
    and, for updates, the replaced ``old_hash`` and ``old_net``.

    Rows that aren't ``sent_again`` belong to tickets of one delivery: they are inserts as
    they stand, and only the others are moved about.
    """
    def inserts(lines: DataFrame) -> DataFrame:
        return lines.withColumns({
            "action": F.lit("insert"), "target_batch": F.col("batch_id"), "target_line_seq": F.col("line_seq"),
            "target_dup": F.col("dup"), "old_hash": F.lit(None).cast("string"), "old_net": F.lit(None).cast("decimal(12,2)")})

    once = inserts(rows.where(~F.col("sent_again")).withColumn("first_batch", F.col("batch_id")))
    rows = rows.where("sent_again")
    cols = ROW_ID + VERSION_COLS + ["row_hash", "net_amount"]
    everything = rows.select(*cols).withColumn("_pre", F.lit(False))
    if stored is not None:
        touched = rows.select("ticket").distinct()
        prior = stored.join(touched, "ticket", "left_semi").select(*cols).withColumn("_pre", F.lit(True))
        everything = prior.unionByName(everything)
    tickets = ticket_deliveries(everything)
    tagged = rows.join(tickets, "ticket")
    single = inserts(tagged.where(F.col("deliveries") == 1)).drop("deliveries")
    multi_all = everything.join(tickets.where(F.col("deliveries") > 1), "ticket")
    folded = classify_resent(multi_all)
    multi_out = tagged.where(F.col("deliveries") > 1).join(folded, ROW_ID)
    return once.unionByName(stored_rows(single.unionByName(multi_out.select(*single.columns))))


def latest_updates(classified: DataFrame) -> DataFrame:
    """The last update of each line that has any, by the line's identity."""
    return (classified.where(F.col("action") == "update")
            .groupBy(F.col("ticket").alias("_t"), F.col("target_batch").alias("_tb"),
                     F.col("target_line_seq").alias("_ts"), F.col("target_dup").alias("_td"))
            .agg(F.max_by(F.struct(*HASHED_MEASURES, "row_hash", "batch_id"), "batch_id").alias("u")))


def with_updates(lines: DataFrame, classified: DataFrame, origin: str) -> DataFrame:
    """Stored lines with their latest update; ``origin`` names the delivery that a line came with.

    Only tickets that were sent again have updates, so lines of others stay where they are.
    """
    ups, again = latest_updates(classified), lines.where("sent_again")
    out = again.join(ups, (again["ticket"] == ups["_t"]) & (again[origin] == ups["_tb"])
                     & (again["line_seq"] == ups["_ts"]) & (again["dup"] == ups["_td"]), "left")
    out = out.withColumns({m: F.coalesce(F.col(f"u.{m}"), F.col(m)) for m in [*HASHED_MEASURES, "row_hash"]})
    out = out.withColumn("last_updated", F.coalesce(run_time(F.col("u.batch_id")), F.col("last_updated")))
    return lines.where(~F.col("sent_again")).unionByName(out.select(*lines.columns))
