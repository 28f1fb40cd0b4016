"""Schema description, report export run, parameterised SQL and the watermarked stream."""

from __future__ import annotations

import datetime
import glob
import os

import oracle
from basketry import jobs
from basketry.plans import reports
from basketry.plans.sql import run_sql
from basketry.sources.schemas import ORDER_UPDATES, WAREHOUSE_SCHEMAS, is_required
from basketry.sources.tables import read_tables
from basketry.streaming import jobs as streaming


def test_conform_schema_describes_declared_tables(spark, sf001):
    rows = [tuple(r) for r in jobs.conform_schema(spark, sf001).collect()]
    expected = [
        (table, position, field.name, field.dataType.simpleString(), is_required(table, field.name))
        for table, schema in WAREHOUSE_SCHEMAS.items()
        for position, field in enumerate(schema.fields, start=1)
    ]
    assert rows == expected
    assert sum(r[4] for r in rows) == 20


def test_run_all_reports_writes_each_report(spark, sf001, scratch):
    counts = {r.query: r.row_count for r in jobs.run_all_reports(spark, sf001, warehouse=scratch).collect()}
    tables = read_tables(spark, sf001)
    expected = {name: build(tables).count() for name, build in reports.REPORTS.items()}
    assert counts == expected
    for name in reports.REPORTS:
        files = sorted(glob.glob(f"{scratch}/{name}/part-*.csv"))
        assert files and open(files[0]).readline().strip().split(",") == reports.REPORTS[name](tables).columns


def test_parameterised_sql_binds_positional_values(spark, sf001):
    tables = read_tables(spark, sf001)
    got = run_sql(
        spark, tables, "SELECT count(*) FROM shop_orders WHERE order_date >= ? AND status = ?",
        args=[datetime.date(2024, 6, 1), "Delivered"],
    ).first()[0]
    con = oracle.duck(sf001)
    expected = con.execute(
        "SELECT count(*) FROM shop_orders WHERE order_date >= DATE '2024-06-01' AND status = 'Delivered'"
    ).fetchall()[0][0]
    assert got == expected


def test_watermark_drops_events_later_than_the_allowance(spark, scratch):
    t = datetime.datetime
    source = f"{scratch}/source"
    os.makedirs(source)

    def write(rows, name):
        frame = spark.createDataFrame(rows, ORDER_UPDATES)
        frame.coalesce(1).write.parquet(f"{scratch}/{name}")
        (part,) = glob.glob(f"{scratch}/{name}/part-*.parquet")
        os.rename(part, f"{source}/{name}.parquet")

    first = [
        (1, 1, "Pending", t(2024, 1, 1, 10, 5), t(2024, 1, 1, 10, 6), "app"),
        (2, 1, "Shipped", t(2024, 1, 1, 10, 40), t(2024, 1, 1, 10, 41), "app"),
        (3, 2, "pending ", t(2024, 1, 1, 15, 0), t(2024, 1, 1, 15, 1), "app"),
    ]
    second = [
        (4, 3, "Pending", t(2024, 1, 1, 10, 50), t(2024, 1, 1, 16, 0), "app"),  # five hours late: dropped
        (5, 3, "Shipped", t(2024, 1, 1, 14, 30), t(2024, 1, 1, 16, 0), "app"),  # within two hours: kept
        (6, 4, "Pending", t(2024, 1, 1, 20, 0), t(2024, 1, 1, 20, 1), "app"),
        (2, 1, "Shipped", t(2024, 1, 1, 10, 40), t(2024, 1, 1, 10, 41), "app"),  # redelivered
    ]
    write(first, "a")

    def run():
        stream = streaming.read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger=1)
        streaming.run_watermarked_status_counts(stream, f"{scratch}/counts", f"{scratch}/cp")

    run()
    write(second, "b")
    run()
    got = {(r.window_start, r.status): r.events for r in spark.read.parquet(f"{scratch}/counts").collect()}
    # Windows close once event time passes them by two hours; 20:00 stays open.
    assert got == {
        (t(2024, 1, 1, 10), "Pending"): 1,
        (t(2024, 1, 1, 10), "Shipped"): 1,
        (t(2024, 1, 1, 14), "Shipped"): 1,
        (t(2024, 1, 1, 15), "Pending"): 1,
    }
