"""Plan shape: delivery filters and column selections reach the Parquet scan."""

from __future__ import annotations

from tillstar.sources.feeds import read_feed

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_filter_is_pushed_to_the_scan(spark):
    df = read_feed(spark, data_dir("sf0.001"), "order_details", batches=[3, 4]).select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [In(batch_id" in plan
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "order_id" in read_schema and "quantity" not in read_schema


def test_arrival_stream_reads_two_columns(spark, tmp_path):
    from tillstar.streaming.arrivals import DeliveryArrivals
    arrivals = DeliveryArrivals(spark, f"{tmp_path}/landing", f"{tmp_path}/state")
    landed = arrivals.stream()
    assert landed.isStreaming
    assert landed.columns == ["feed", "batch_id", "announced", "landed", "last_landed"]
    read_feed(spark, data_dir("sf0.001"), "orders", [2]).write.mode("append").parquet(
        f"{arrivals.landing}/feed_orders.parquet")
    query = landed.writeStream.format("noop").trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint").start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    schemas = [line for line in plan.split("ReadSchema: ")[1:] if "landed_at" in line.split("\n")[0]]
    assert schemas and all("order_number" not in s.split("\n")[0] for s in schemas)


def test_lines_of_tickets_sent_once_are_not_moved(spark):
    """Change capture compares only tickets that came again; all other lines are inserts where they stand."""
    from tillstar.operators import cdc
    rows = spark.createDataFrame(
        [(1, 1, "a", False), (1, 2, "a", True), (2, 2, "b", True)],
        "batch_id long, ticket long, row_hash string, sent_again boolean").selectExpr(
        "*", "1L AS line_seq", "1 AS dup", "1L AS store_id", "'s' AS sku", "'c' AS customer_code",
        "CAST(1 AS DECIMAL(12,2)) AS net_amount",
        *(f"CAST(NULL AS DATE) AS {c}" for c in ["store_valid_from", "product_valid_from", "customer_valid_from"]))
    found = cdc.classify(rows)
    assert {(r["ticket"], r["batch_id"], r["action"]) for r in found.collect()} == {
        (1, 1, "insert"), (2, 1, "insert"), (2, 2, "update")}
    assert "Exchange" not in _plan(found)


def test_a_line_sent_again_is_looked_for_once(spark):
    from tillstar.operators import cdc
    # Made up for the test: the second delivery repeats a line, corrects one and adds one.
    rows = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "x"), (2, 3, "c")],
        "batch_id long, line_seq long, row_hash string").selectExpr(
        "*", "1L AS ticket", "1L AS first_batch", "1 AS dup", "1L AS store_id", "'s' AS sku", "'c' AS customer_code",
        "CAST(1 AS DECIMAL(12,2)) AS net_amount",
        *(f"CAST(NULL AS DATE) AS {c}" for c in ["store_valid_from", "product_valid_from", "customer_valid_from"]))
    found = cdc.classify_resent(rows)
    assert [(r["line_seq"], r["action"], r["target_batch"], r["old_hash"]) for r in found.where(
        "batch_id = 2").orderBy("line_seq").collect()] == [
        (1, "unchanged", 1, None), (2, "update", 1, "b"), (3, "append", 2, None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("filter(") == 1


def test_fact_lines_are_dealt_out_without_their_hashes(spark):
    from tillstar.functions.hashing import row_hash
    from tillstar.sources.warehouse import STORE_SCHEMAS, ParquetWarehouse
    made_up = spark.createDataFrame([("1.00", "2.50")], "quantity string, unit_price string")
    lines = made_up.selectExpr(*[
        f"CAST({f.name if f.name in made_up.columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in STORE_SCHEMAS["fact_sales"].fields if f.name != "row_hash"]).withColumn("row_hash", row_hash())
    dealt_out = ParquetWarehouse.dealt_out("fact_sales", lines)
    assert dealt_out.schema.names == STORE_SCHEMAS["fact_sales"].names
    assert dealt_out.first()["row_hash"] == lines.first()["row_hash"]
    above, below = dealt_out._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert "row_hash" in above and "row_hash" not in below and "md5" not in below


def test_fact_lines_are_counted_before_their_members_are_looked_up(spark):
    from tillstar.operators.constraints import FOREIGN_KEYS, fact_foreign_keys
    # Made up for the test: members 1 and 2 exist, 3 and null don't; member 2 has two rows.
    fact = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (None,)], "k int").selectExpr(
        *(f"k AS {key}" for key, _ in FOREIGN_KEYS.values()))
    dims = {dim: spark.createDataFrame([(1,), (2,), (2,)], f"{key} int") for key, dim in FOREIGN_KEYS.values()}
    found = fact_foreign_keys(fact, dims)
    assert {(r["rule"], r["violations"]) for r in found.collect()} == {(rule, 3) for rule in FOREIGN_KEYS}
    joins = found._jdf.queryExecution().optimizedPlan().toString().split("Join ")[1:]
    assert len(joins) == 4 and all("Aggregate" in j.split("LogicalRDD")[0] for j in joins)
