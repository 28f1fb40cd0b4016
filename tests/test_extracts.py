"""Loading extracts with faulty rows, and reports over what was published."""

from __future__ import annotations

import datetime
import re
from decimal import Decimal

import pytest

from basketry.plans import extracts, reports
from basketry.sources.schemas import RAW_SCHEMAS
from basketry.sources.tables import read_tables

DAY = datetime.date(2024, 5, 1)


def _frame(spark, table, rows):
    """Rows made up for the test; columns they leave out are null."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _customer(key, email, **more):
    return {"customer_id": key, "first_name": "A", "last_name": "B", "email": email} | more


def _order(key, customer):
    return {"order_id": key, "customer_id": customer, "order_date": DAY}


def test_faulty_rows_and_their_dependents_are_set_aside(spark, scratch):
    one = Decimal("1.00")
    line = {"quantity": 1, "unit_price": one, "subtotal": one}
    tables = {
        "customers": [_customer(1, "a"), _customer(1, "a"), _customer(2, "b"), _customer(3, "b"), _customer(4, None), _customer(5, "B")],
        "products": [
            {"product_id": 1, "product_name": "x", "category": "Books", "price": one},
            {"product_id": 2, "product_name": "x", "category": "Books", "price": one},
            {"product_id": 2, "product_name": "y", "category": "Books", "price": one},
        ],
        "shop_orders": [_order(1, 1), _order(2, 2), _order(3, 99), _order(4, None)],
        "order_items": [{"order_item_id": i, "order_id": o, "product_id": p} | line for i, o, p in [(1, 1, 1), (2, 2, 1), (3, 1, 2)]],
        "reviews": [{"review_id": i, "product_id": 1, "customer_id": c, "rating": r} for i, c, r in [(1, 1, 5), (2, 1, 6), (3, 3, 6), (4, 3, None)]],
    }
    with pytest.raises(FileNotFoundError):
        extracts.published_tables(spark, scratch)
    got = extracts.load_extracts(spark, {name: _frame(spark, name, rows) for name, rows in tables.items()}, scratch)
    assert {tuple(r) for r in got.collect()} == {
        ("customers", 6, 1, 3, 0, 2),
        ("products", 3, 0, 2, 0, 1),
        ("orders", 4, 0, 1, 2, 1),
        ("order_items", 3, 0, 0, 2, 1),
        ("reviews", 4, 0, 2, 1, 1),
    }
    published = extracts.published_tables(spark, scratch)
    assert [r.customer_id for r in published["customers"].orderBy("customer_id").collect()] == [1, 5]


def test_reports_read_the_snapshot_in_their_own_order(spark, odd, scratch):
    extracts.load_extracts(spark, read_tables(spark, odd), scratch)
    tables = extracts.published_tables(spark, scratch)
    got = extracts.snapshot_reports(spark, scratch, f"{scratch}/reports").collect()
    for name, build in reports.REPORTS.items():
        item, _ = extracts.REPORT_ITEMS[name]
        want = [str(r[item]) for r in build(tables).collect()]
        assert [r.item for r in sorted((r for r in got if r.report == name), key=lambda r: r.position)] == want
        assert sorted(r.position for r in got if r.report == name) == list(range(1, len(want) + 1))


def test_rows_move_once_to_find_repeats_and_shared_keys(spark, capsys):
    rows = _frame(spark, "products", [{"product_id": 1, "product_name": "x"}] * 2)
    extracts._judge("products", extracts._distinct_by_key("products", rows), {}).explain()
    moves = re.findall(r"Exchange \S+", capsys.readouterr().out)
    assert len(moves) == 1 and "product_id" in moves[0]
