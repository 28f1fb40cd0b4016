"""Loads, snapshots, CSV round trips and the status table on rows built here."""

from __future__ import annotations

import datetime
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.plans import events, loading
from basketry.plans.order_status import StatusStore
from basketry.sources.csv_io import read_csv, write_csv
from basketry.sources.schemas import CUSTOMERS, ORDER_UPDATES, ORDERS, PRODUCTS, REVIEWS, ORDER_ITEMS
from basketry.sources.tables import Tables, read_tables
from basketry.sources.warehouse import SnapshotStore

D = datetime.date


def _clean_tables(spark):
    # A small valid dataset made up for the tests.
    customers = spark.createDataFrame(
        [
            (1, "Ana", "Lee", "ana@example.com", None, None, None, None, "00501", None, D(2023, 1, 2)),
            (2, " Bo ", "Çelik", "bo@example.com", "555", "1 \"Main\", Apt 2", "X\nY", "NA", "NA", "", None),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [(7, "Lamp", "Home & Garden", "bright, warm\n\"nice\"", Decimal("19.99"), 3, "S", D(2023, 1, 1))],
        PRODUCTS,
    )
    orders = spark.createDataFrame(
        [(10, 1, D(2023, 2, 1), Decimal("39.98"), "Shipped", "PayPal")], ORDERS
    )
    items = spark.createDataFrame([(100, 10, 7, 2, Decimal("19.99"), Decimal("39.98"))], ORDER_ITEMS)
    reviews = spark.createDataFrame([(1000, 7, 1, 5, "  Great lamp  ", D(2023, 2, 9))], REVIEWS)
    return Tables(
        spark,
        frames={
            "customers": customers,
            "products": products,
            "shop_orders": orders,
            "order_items": items,
            "reviews": reviews,
        },
    )


def _dirty_tables(spark):
    tables = _clean_tables(spark)
    bad_reviews = tables["reviews"].unionByName(
        spark.createDataFrame([(1001, 99, 1, 6, None, None)], REVIEWS)
    )
    return tables.with_frames(reviews=bad_reviews)


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    tables = _clean_tables(spark)
    for name in ["customers", "products", "reviews"]:
        schema = tables[name].schema
        write_csv(tables[name], f"{scratch}/{name}")
        back = read_csv(spark, f"{scratch}/{name}", schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tables[name].collect()))


def test_csv_columns_are_found_by_name(spark, scratch):
    orders = _clean_tables(spark)["shop_orders"]
    others = orders.select(F.lit("a\nb").alias("note"), *reversed(orders.columns), F.lit(1).alias("extra"))
    write_csv(others.withColumnRenamed("status", "Status"), f"{scratch}/others")
    back = read_csv(spark, f"{scratch}/others", ORDERS)
    assert back.schema.fieldNames() == ORDERS.fieldNames() and back.collect() == orders.collect()
    assert back.select("order_id").collect() == orders.select("order_id").collect()


def test_csv_read_fails_on_missing_column_missing_file_and_bad_value(spark, scratch):
    tables = _clean_tables(spark)
    write_csv(tables["shop_orders"].drop("status"), f"{scratch}/lacking")
    with pytest.raises(ValueError, match="status"):
        read_csv(spark, f"{scratch}/lacking", ORDERS)
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/missing", ORDERS).collect()
    bad = tables["shop_orders"].select(
        F.lit("ten").alias("order_id"), *[F.col(c) for c in ORDERS.fieldNames()[1:]]
    )
    write_csv(bad, f"{scratch}/bad")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad", ORDERS).collect()


def test_export_writes_header_for_empty_result(spark, scratch):
    empty = spark.createDataFrame([], "customer_id bigint, total_revenue double")
    back = loading.export_report(spark, empty, f"{scratch}/empty")
    assert back.count() == 0
    files = glob.glob(f"{scratch}/empty/part-*.csv")
    assert files and open(files[0]).read().startswith("customer_id,total_revenue")


def test_export_keeps_row_order_and_plain_money(spark, scratch):
    result = spark.createDataFrame(
        [(3, 15000000.0), (1, 0.1), (2, None)], "customer_id bigint, total_revenue double"
    )
    back = loading.export_report(spark, result, f"{scratch}/out")
    assert [tuple(r) for r in back.collect()] == [(3, 15000000.0), (1, 0.1), (2, None)]
    text = open(glob.glob(f"{scratch}/out/part-*.csv")[0]).read()
    assert "15000000.00" in text and "E7" not in text


def test_conform_binds_by_name_and_rejects_missing_columns(spark):
    tables = _clean_tables(spark)
    shuffled = tables["shop_orders"].select(*reversed(ORDERS.fieldNames()), F.lit(1).alias("extra"))
    assert loading.conform(shuffled, ORDERS).columns == ORDERS.fieldNames()
    with pytest.raises(loading.SchemaMismatch):
        loading.conform(shuffled.drop("status"), ORDERS)


def test_validated_load_publishes_only_clean_snapshots(spark, scratch):
    clean = loading.validated_load(spark, _clean_tables(spark), scratch)
    assert clean.published
    assert clean.audit.count() == 27
    assert clean.audit.where("violations > 0").count() == 0
    store = SnapshotStore(spark, scratch)
    assert store.current() == clean.snapshot_id
    dirty = loading.validated_load(spark, _dirty_tables(spark), scratch)
    assert not dirty.published
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in dirty.audit.where("violations > 0").collect()}
    assert found == {("reviews", "foreign_key", "product_id"): 1, ("reviews", "range", "rating"): 1}
    assert store.current() == clean.snapshot_id
    with pytest.raises(loading.LoadRejected):
        loading.validated_load(spark, _dirty_tables(spark), scratch, raise_on_violation=True)
    assert store.read("reviews").count() == 1


def test_validated_load_fails_before_writing_when_a_table_is_missing(spark, scratch):
    missing = Tables(spark, folder=f"{scratch}/nowhere")
    with pytest.raises(Exception):
        loading.validated_load(spark, missing, f"{scratch}/root")
    assert not os.path.exists(f"{scratch}/root")


def test_full_refresh_twice_keeps_one_copy(spark, scratch):
    tables = _dirty_tables(spark)
    loading.full_refresh_load(spark, tables, scratch)
    counts = {r.table_name: r.row_count for r in loading.full_refresh_load(spark, tables, scratch).collect()}
    assert counts == {"customers": 2, "products": 1, "orders": 1, "order_items": 1, "reviews": 2}


def test_quarantine_splits_input_without_losing_rows(spark):
    tables = _dirty_tables(spark)
    extra = spark.createDataFrame(
        [(1, "Ana", "Lee", "ana@example.com", None, None, None, None, "00501", None, D(2023, 1, 2)),
         (2, "Other", "Row", None, None, None, None, None, None, None, None),
         (None, "No", "Key", "n@example.com", None, None, None, None, None, None, None)],
        CUSTOMERS,
    )
    tables = tables.with_frames(customers=tables["customers"].unionByName(extra))
    split = loading.quarantine_bad_rows(tables)
    clean, _rejected, quarantined = split["customers"]
    reasons = {(r.row_key, r.reason, r.column_name) for r in quarantined.collect()}
    assert reasons == {
        (2, "duplicate_key", "customer_id"),
        (2, "not_null", "email"),
        (None, "null_key", "customer_id"),
    }
    assert [r.customer_id for r in clean.collect()] == [1]
    review_reasons = {(r.row_key, r.reason, r.column_name) for r in split["reviews"].reasons.collect()}
    assert review_reasons == {(1001, "bad_reference", "product_id"), (1001, "out_of_range", "rating")}


def _updates(spark, rows):
    return spark.createDataFrame(rows, ORDER_UPDATES)


def test_status_upsert_is_idempotent_and_batch_order_free(spark, scratch):
    t = datetime.datetime
    orders = spark.createDataFrame(
        [(1, 11, D(2024, 1, 1), None, "Pending", None), (2, 22, D(2024, 1, 1), None, "Shipped", None)], ORDERS
    )
    rows = [
        (1, 1, "Processing", t(2024, 1, 2), t(2024, 1, 2), "app"),
        (2, 1, " delivered ", t(2024, 1, 5), t(2024, 1, 9), "app"),
        (3, 1, "Shipped", t(2024, 1, 4), t(2024, 1, 4), "web"),
        (4, 3, "CANCELLED", t(2024, 1, 3), t(2024, 1, 3), "web"),
        (5, 3, "Lost", t(2024, 1, 8), t(2024, 1, 8), "web"),
        (6, 3, "Pending", t(2024, 1, 3), t(2024, 1, 3), "web"),
    ]
    whole = StatusStore(spark, f"{scratch}/whole")
    whole.initialise(orders)
    whole.apply_batch("all", _updates(spark, rows))
    assert not whole.apply_batch("all", _updates(spark, rows))
    pieces = StatusStore(spark, f"{scratch}/pieces")
    pieces.initialise(orders)
    pieces.apply_batch("late", _updates(spark, rows[1:2] + rows[4:]))
    pieces.apply_batch("early", _updates(spark, rows[:1] + rows[2:4]))
    expected = {
        (1, 11, "Delivered", t(2024, 1, 5), "update"),
        (2, 22, "Shipped", None, "snapshot"),
        (3, None, "Pending", t(2024, 1, 3), "update"),
    }
    for store in (whole, pieces):
        got = {tuple(r) for r in store.current_table().drop("update_id").collect()}
        assert got == expected
    merged_again = events.merge_status_events(whole.current_table(), _updates(spark, rows))
    assert {tuple(r) for r in merged_again.drop("update_id").collect()} == expected


def test_quarantine_judges_each_row_once(spark, odd):
    for parts in loading.quarantine_bad_rows(read_tables(spark, odd)).values():
        for rows in (parts.clean, parts.rejected):
            assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_quarantine_clean_plus_rejected_is_the_deduplicated_input(spark, odd, scratch):
    tables = read_tables(spark, odd)
    loading.write_quarantine(spark, tables, scratch)
    for raw in ["customers", "products", "shop_orders", "order_items", "reviews"]:
        source = tables[raw].distinct()
        clean = spark.read.parquet(f"{scratch}/clean/{raw}")
        rejected = spark.read.parquet(f"{scratch}/rejected/{raw}").drop("reasons")
        back = clean.unionByName(rejected)
        assert back.count() == source.count()
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
        assert clean.intersect(rejected).count() == 0
