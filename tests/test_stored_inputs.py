"""Tables as folders of files, missing columns, interrupted writes and newlines in text."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketry import jobs
from basketry.functions.money import half_up_ratio
from basketry.plans import integrity, loading, ml
from basketry.plans.order_status import StatusStore
from basketry.sources.schemas import RAW_SCHEMAS
from basketry.sources.tables import Tables, read_tables


def copy_tables(spark, source, target, files=3, **changed):
    for name in RAW_SCHEMAS:
        frame = changed.get(name, lambda f: f)(spark.read.parquet(f"{source}/{name}.parquet"))
        frame.repartition(files).write.parquet(f"{target}/{name}.parquet")
    return target


def test_streams_read_a_table_of_several_files(spark, data_dir, scratch):
    small = f"{data_dir}/sf0.001"
    folder = copy_tables(spark, small, f"{scratch}/tables")
    for job in (jobs.streaming_dedupe_updates, jobs.streaming_latest_order_status, jobs.streaming_category_revenue_daily):
        from_files, from_one = job(spark, folder), job(spark, small)
        assert from_one.count() > 0
        assert from_files.exceptAll(from_one).isEmpty() and from_one.exceptAll(from_files).isEmpty()


def test_missing_columns_and_bad_values_are_errors(spark, data_dir, scratch):
    small = f"{data_dir}/sf0.001"
    lacking = copy_tables(spark, small, f"{scratch}/a", customers=lambda f: f.drop("phone"))
    with pytest.raises(loading.SchemaMismatch, match="phone"):
        jobs.conform_schema(spark, lacking)
    with pytest.raises(loading.SchemaMismatch, match="phone"):
        jobs.validated_load(spark, lacking, warehouse=f"{scratch}/w")
    wrong = copy_tables(spark, small, f"{scratch}/b", products=lambda f: f.withColumn("price", F.lit("cheap")))
    with pytest.raises(PySparkException):
        jobs.conform_schema(spark, wrong)


def test_status_table_survives_interruption_and_takes_later_runs(spark, scratch):
    orders = spark.createDataFrame([(1, 10, "Pending"), (2, 10, "Pending")], "order_id long, customer_id long, status string")
    moment = datetime.datetime(2024, 1, 1)
    events = spark.createDataFrame(
        [(1, 1, "Shipped", moment, moment, "web")],
        "update_id long, order_id long, status string, changed_at timestamp_ntz, ingested_at timestamp_ntz, channel string",
    )
    store = StatusStore(spark, scratch)
    store.initialise(orders)
    # A batch whose files were written but never logged, as after a lost driver.
    spark.range(0).select(F.lit(1).alias("order_id")).write.parquet(f"{scratch}/batch/unfinished")
    assert store.apply_batch("first", events) and not store.apply_batch("first", events)
    store.initialise(orders.unionByName(spark.createDataFrame([(3, 11, "Pending")], orders.schema)))
    assert {r.order_id: r.status for r in store.current_table().collect()} == {1: "Shipped", 2: "Pending", 3: "Pending"}


def test_newlines_in_any_text_survive_csv(spark, data_dir, scratch):
    changed = copy_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/t", shop_orders=lambda f: f.withColumn("status", F.lit("Ship\nped")))
    result = jobs.csv_round_trip(spark, changed, warehouse=f"{scratch}/w")
    assert {r.mismatched_rows for r in result.collect()} == {0}


def test_empty_tables_are_profiled(spark):
    empty = Tables(spark, frames={"reviews": spark.createDataFrame([], RAW_SCHEMAS["reviews"])})
    rows = integrity.column_profile(empty, ["reviews"]).collect()
    assert {r.column_name for r in rows} == set(RAW_SCHEMAS["reviews"].names)
    assert all(tuple(r)[2:] == (0, 0, 0, 0) for r in rows)


def test_large_money_is_averaged_to_the_cent(spark):
    rows = [(Decimal(10**14 + i * 7919) / 100, i % 97 + 1) for i in range(2000)]
    frame = spark.createDataFrame(rows, "total decimal(18,2), n long")
    for r in frame.withColumn("mean", half_up_ratio("total", "n")).collect():
        cents = int(r.total * 100)
        assert r.mean == float(Decimal((2 * cents + r.n) // (2 * r.n)) / 100)


def test_recommendations_are_new_to_the_customer_and_reach_rare_products(spark, data_dir):
    tables = read_tables(spark, f"{data_dir}/sf0.001")
    owned = {(r.customer_id, r.product_id) for r in ml.interactions(tables).collect()}
    found = ml.product_recommendations(tables, n=10).collect()
    assert not owned & {(r.customer_id, r.product_id) for r in found}
    products = {p for _, p in owned}
    left = {c: min(10, len(products) - sum(c == x for x, _ in owned)) for c in {c for c, _ in owned}}
    per_customer = {c: [] for c in left}
    for r in found:
        per_customer[r.customer_id].append(r.recommendation_rank)
    assert all(sorted(ranks) == list(range(1, left[c] + 1)) for c, ranks in per_customer.items())


def test_heavy_buyers_get_the_same_recommendations_from_whole_rankings(spark, data_dir, monkeypatch):
    tables = read_tables(spark, f"{data_dir}/sf0.001")
    from_lists = ml.product_recommendations(tables, n=5)
    assert "sequence(" not in from_lists._jdf.queryExecution().optimizedPlan().toString()  # no row for each product owned
    expected = {(r.customer_id, r.recommendation_rank): r.product_id for r in from_lists.collect()}
    monkeypatch.setattr(ml, "SHORT_LIST", 12)
    found = {(r.customer_id, r.recommendation_rank): r.product_id for r in ml.product_recommendations(tables, n=5).collect()}
    assert found == expected


def test_a_feed_with_other_repeated_events_is_merged_too(spark, scratch):
    """Two feeds of equal length, each with one event delivered twice: neither is taken for the other."""
    moment = datetime.datetime(2024, 1, 1)
    event = {o: (o, o, "Shipped", moment, moment, "web") for o in (1, 2, 3)}
    orders = spark.createDataFrame([(o, 10, None, None, "Pending", None) for o in event], RAW_SCHEMAS["shop_orders"])
    results = []
    for feed in ([1, 2, 2], [1, 3, 3]):
        folder = f"{scratch}/{feed[1]}"
        orders.write.parquet(f"{folder}/shop_orders.parquet")
        spark.createDataFrame([event[o] for o in feed], RAW_SCHEMAS["order_updates"]).write.parquet(f"{folder}/order_updates.parquet")
        table = jobs.order_status_upsert(spark, folder, warehouse=f"{scratch}/store")
        results.append({r.order_id for r in table.where("source = 'update'").collect()})
    assert results == [{1, 2}, {1, 2, 3}]
