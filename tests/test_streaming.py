"""Streams stopped and restarted from their checkpoint end with the batch answer."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from basketry.sources.schemas import ORDER_ITEMS, ORDER_UPDATES
from basketry.streaming import jobs as streaming


def _stage_in_arrival_order(spark, table, order_col, folder, parts):
    """Split a table into numbered files in arrival order; return their paths."""
    ordered = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "_row")))
    paths = []
    for part in range(1, parts + 1):
        path = f"{folder}/arrival-{part:03d}"
        ordered.where(F.col("_part") == part).drop("_part", "_row").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, source_table, order_col, staging, parts):
    table = source_table.withColumn("_row", F.monotonically_increasing_id())
    return _stage_in_arrival_order(spark, table, order_col, staging, parts)


def _run_in_two_sittings(spark, staged, source_dir, run):
    """Expose the first half of the files, run, then the rest, run again."""
    def expose(paths):
        for path in paths:
            (part_file,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
            shutil.copy(f"{path}/{part_file}", f"{source_dir}/{os.path.basename(path)}.parquet")

    half = len(staged) // 2
    expose(staged[:half])
    run()
    expose(staged[half:])
    run()


def test_latest_status_and_hourly_counts_survive_a_restart(spark, sf001, scratch):
    updates = spark.read.parquet(f"{sf001}/order_updates.parquet")
    staged = _feed(spark, updates, "ingested_at", f"{scratch}/staged", 6)
    source = f"{scratch}/source"
    os.makedirs(source)

    def stream():
        return streaming.read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger=1)

    results = {}

    def run():
        results["status"] = streaming.run_latest_status(stream(), f"{scratch}/status", f"{scratch}/cp_status")
        results["counts"] = streaming.run_hourly_status_counts(stream(), f"{scratch}/counts", f"{scratch}/cp_counts")
        streaming.run_dedupe_updates(stream(), f"{scratch}/events", f"{scratch}/cp_events")

    _run_in_two_sittings(spark, staged, source, run)
    con = oracle.duck(sf001)
    status = results["status"]
    ok, message = oracle.compare(status, con, streaming.STREAMING_LATEST_ORDER_STATUS_SQL)
    assert ok, message
    counts = results["counts"]
    ok, message = oracle.compare(counts, con, streaming.STREAMING_STATUS_COUNTS_HOURLY_SQL)
    assert ok, message
    deduped = spark.read.parquet(f"{scratch}/events")
    ok, message = oracle.compare(deduped, con, streaming.STREAMING_DEDUPE_UPDATES_SQL)
    assert ok, message


def test_line_streams_survive_a_restart(spark, sf001, scratch):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    staged = _feed(spark, items, "order_item_id", f"{scratch}/staged", 4)
    source = f"{scratch}/source"
    os.makedirs(source)

    def stream():
        return streaming.read_stream(spark, source, ORDER_ITEMS, max_files_per_trigger=1)

    results = {}

    def run():
        streaming.run_customer_revenue(stream(), orders, f"{scratch}/parts", f"{scratch}/cp_rev")
        results["daily"] = streaming.run_category_revenue_daily(
            stream(), orders, products, f"{scratch}/daily", f"{scratch}/cp_daily"
        )

    _run_in_two_sittings(spark, staged, source, run)
    con = oracle.duck(sf001)
    revenue = streaming.customer_revenue(spark.read.parquet(f"{scratch}/parts"))
    ok, message = oracle.compare(revenue, con, streaming.STREAMING_CUSTOMER_REVENUE_SQL)
    assert ok, message
    daily = results["daily"]
    ok, message = oracle.compare(daily, con, streaming.STREAMING_CATEGORY_REVENUE_DAILY_SQL)
    assert ok, message


def test_orders_of_a_batch_are_found_without_shuffling_the_orders(spark):
    orders = spark.range(5_000).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("customer_id"))
    lines = spark.createDataFrame([(3,), (3,), (4_999,), (9_999,), (None,)], "order_id long")
    for limit in (100, 1):  # the second batch has more orders than may be broadcast
        found = streaming.orders_of(lines, orders, broadcast_ids=limit)
        assert sorted((r.order_id, r.customer_id) for r in found.collect()) == [(3, 3), (4_999, 1)]
    plan = streaming.orders_of(lines, orders)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_compacted_log_continues_with_the_same_checkpoint(spark, sf001, scratch):
    updates = spark.read.parquet(f"{sf001}/order_updates.parquet")
    staged = _feed(spark, updates, "ingested_at", f"{scratch}/staged", 4)
    source = f"{scratch}/source"
    os.makedirs(source)

    def stream():
        return streaming.read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger=1)

    logs = {"root": f"{scratch}/log-1"}

    def run():
        logs["table"] = streaming.run_latest_status(stream(), logs["root"], f"{scratch}/cp")

    def expose(paths):
        for path in paths:
            (part_file,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
            shutil.copy(f"{path}/{part_file}", f"{source}/{os.path.basename(path)}.parquet")

    expose(staged[:2])
    run()
    schema = logs["table"].schema
    streaming.compact_changes(spark, logs["root"], ["order_id"], schema, f"{scratch}/log-2")
    logs["root"] = f"{scratch}/log-2"
    expose(staged[2:])
    run()
    ok, message = oracle.compare(logs["table"], oracle.duck(sf001), streaming.STREAMING_LATEST_ORDER_STATUS_SQL)
    assert ok, message
