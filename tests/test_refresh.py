"""Refreshing the stored warehouse: changes against comparing rows in Python, stops on the way, and reruns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.plans import refresh
from basketry.sources.schemas import PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from basketry.sources.warehouse import SnapshotStore


def made_tables(spark, seed: int) -> dict:
    """Rows made up for the test: keys 1 to 40 with gaps, and values that are often missing or equal."""
    rng, tables = random.Random(seed), {}
    for table, schema in WAREHOUSE_SCHEMAS.items():
        texts = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
        rows = [(k, *[rng.choice(["", "a", "A", "a ", None]) for _ in texts]) for k in range(1, 41) if rng.random() < 0.8]
        frame = spark.createDataFrame(rows, ", ".join([f"{PRIMARY_KEYS[table]} long", *[f"{t} string" for t in texts]]))
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in frame.columns]
        tables[table] = frame.select("*", *others).select(schema.fieldNames())
    return tables


def rows_by_key(frame, key: str) -> dict:
    return {r[key]: tuple(r) for r in frame.collect()}


def test_tables_follow_three_extracts(spark, scratch):
    store = SnapshotStore(spark, scratch)
    first, *later = (made_tables(spark, seed) for seed in (1, 2, 3))
    store.write("first", first)
    store.publish("first")
    before = {t: rows_by_key(first[t], key) for t, key in PRIMARY_KEYS.items()}
    for extract in later:
        changes = {tuple(r) for r in refresh.refresh_warehouse(spark, extract, scratch).collect()}
        after = {t: rows_by_key(extract[t], key) for t, key in PRIMARY_KEYS.items()}
        expected = set()
        for table in PRIMARY_KEYS:
            old, new = before[table], after[table]
            expected |= {(table, k, "inserted") for k in new.keys() - old.keys()} | {(table, k, "deleted") for k in old.keys() - new.keys()}
            expected |= {(table, k, "updated") for k in old.keys() & new.keys() if old[k] != new[k]}
            assert rows_by_key(store.read(table), PRIMARY_KEYS[table]) == new
        assert changes == expected
        published = store.current()
        assert refresh.refresh_warehouse(spark, extract, scratch).count() == 0 and store.current() == published
        before = after
    assert store.read("orders", "first").count() == first["orders"].count()
    compacted = store.compact(list(PRIMARY_KEYS))
    assert store.with_bases() == [compacted]
    assert rows_by_key(store.read("customers"), "customer_id") == before["customers"]


def test_a_refresh_that_stops_changes_no_table(spark, scratch, monkeypatch):
    store = SnapshotStore(spark, scratch)
    old, new = made_tables(spark, 4), made_tables(spark, 5)
    store.write("first", old)
    store.publish("first")
    whole_write = SnapshotStore.write

    def failing_write(self, snapshot_id, tables):
        if "order_items" in tables:
            raise OSError("the disk is gone")
        whole_write(self, snapshot_id, tables)

    monkeypatch.setattr(SnapshotStore, "write", failing_write)
    with pytest.raises(OSError, match="gone"):
        refresh.refresh_warehouse(spark, new, scratch)
    for table, key in PRIMARY_KEYS.items():
        assert rows_by_key(store.read(table), key) == rows_by_key(old[table], key)
    monkeypatch.setattr(SnapshotStore, "write", whole_write)
    refresh.refresh_warehouse(spark, new, scratch)
    for table, key in PRIMARY_KEYS.items():
        assert rows_by_key(store.read(table), key) == rows_by_key(new[table], key)


def test_nulls_in_other_columns_differ_and_repeated_keys_are_errors(spark):
    old = spark.createDataFrame([(1, "x", None), (2, None, None)], "k long, a string, b string")
    new = spark.createDataFrame([(1, None, "x"), (2, None, None)], old.schema)
    assert list(map(tuple, refresh.find_changes(old, new, "k").collect())) == [(1, "updated")]
    for rows in ([(1, "x", None), (1, "y", None)], [(None, "x", None)]):
        with pytest.raises(refresh.RepeatedKeys):
            refresh.find_changes(old, spark.createDataFrame(rows, old.schema), "k")
