"""Generator invariants and reproducibility."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from basketry.plans import generate
from basketry.sources.schemas import PAYMENT_METHODS, STATUSES

START, END = datetime.date(2023, 1, 1), datetime.date(2024, 11, 30)


def _customers(spark):
    # Ids with gaps, a repeated row, a missing and a late registration.
    rows = [
        (5, datetime.date(2024, 3, 1)),
        (70, None),
        (70, None),
        (900, datetime.date(2025, 1, 1)),
        (10**12, datetime.date(2023, 6, 1)),
    ]
    return spark.createDataFrame(rows, "customer_id long, registration_date date")


def test_generate_orders_invariants_and_reproducibility(spark):
    customers = _customers(spark)
    orders = generate.generate_orders(customers, n=400, seed=3)
    rows = orders.collect()
    assert sorted(r.order_id for r in rows) == list(range(1, 401))
    registered = {5: datetime.date(2024, 3, 1), 70: None, 900: datetime.date(2025, 1, 1), 10**12: datetime.date(2023, 6, 1)}
    for r in rows:
        first = registered[r.customer_id]
        low = first if first is not None and first <= END else START
        assert low <= r.order_date <= END
        assert r.status in STATUSES and r.payment_method in PAYMENT_METHODS
        assert r.total_amount == 0
    assert {r.customer_id for r in rows} == set(registered)
    again = generate.generate_orders(customers.repartition(3), n=400, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_generate_order_items_covers_every_order(spark):
    orders = spark.createDataFrame([(i * 10,) for i in range(1, 31)], "order_id long")
    products = spark.createDataFrame(
        [(1, 5.0), (1, 4.0), (2, None), (3, 9.99)], "product_id long, price double"
    ).select("product_id", F.col("price").cast("decimal(18,2)").alias("price"))
    few = generate.generate_order_items(orders, products, n=10).collect()
    assert len(few) == 30 and {r.order_id for r in few} == {i * 10 for i in range(1, 31)}
    lines = generate.generate_order_items(orders, products, n=200).collect()
    assert sorted(r.order_item_id for r in lines) == list(range(1, 201))
    prices = {1: 4.0, 3: 9.99}
    for r in lines:
        assert r.product_id in prices and float(r.unit_price) == prices[r.product_id]
        assert 1 <= r.quantity <= 5 and r.subtotal == r.quantity * r.unit_price


def test_generate_reviews_follow_purchases(spark):
    orders = spark.createDataFrame(
        [(1, 100, datetime.date(2024, 11, 29)), (2, 200, None), (3, 300, datetime.date(2023, 5, 5))],
        "order_id long, customer_id long, order_date date",
    )
    items = spark.createDataFrame(
        [(1, 1, 7), (1, 1, 7), (2, 2, 8), (3, 3, None), (4, 3, 9)],
        "order_item_id long, order_id long, product_id long",
    )
    reviews = generate.generate_reviews(items, orders, n=300, seed=1).collect()
    assert sorted(r.review_id for r in reviews) == list(range(1, 301))
    dates = {(100, 7): datetime.date(2024, 11, 29), (300, 9): datetime.date(2023, 5, 5)}
    for r in reviews:
        assert (r.customer_id, r.product_id) in dates
        assert dates[(r.customer_id, r.product_id)] <= r.review_date <= END
        assert 1 <= r.rating <= 5 and r.review_text.strip()


def test_sample_with_replacement_is_exact_uniform_and_stable(spark):
    items = spark.createDataFrame([(i * 3,) for i in range(1, 11)] + [(3,)], "order_item_id long")
    sample = generate.sample_with_replacement(items, n=20000, seed=5).collect()
    assert sorted(r.draw for r in sample) == list(range(1, 20001))
    counts = {}
    for r in sample:
        counts[r.order_item_id] = counts.get(r.order_item_id, 0) + 1
    assert set(counts) == {i * 3 for i in range(1, 11)}
    # 2000 expected per member, standard deviation about 42.
    assert all(abs(c - 2000) < 5 * 43 for c in counts.values())
    again = generate.sample_with_replacement(items.repartition(4), n=20000, seed=5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))
    assert generate.sample_with_replacement(items, n=0).count() == 0


def test_generate_dataset_is_consistent(spark):
    tables = generate.generate_dataset(spark, customers=50, products=20, orders=80, order_items=150, reviews=40)
    counts = {k: v.count() for k, v in tables.items()}
    assert counts == {"customers": 50, "products": 20, "orders": 80, "order_items": 150, "reviews": 40}
    emails = tables["customers"].select("email").distinct().count()
    assert emails == 50
    totals = tables["orders"].join(
        tables["order_items"].groupBy("order_id").agg(F.sum("subtotal").alias("s")), "order_id"
    )
    assert totals.where(F.col("total_amount") != F.col("s")).count() == 0


def test_seeded_draws_do_not_depend_on_input_partitioning(spark):
    ids = spark.createDataFrame([(i * 7,) for i in range(1, 500)] + [(7,)], "order_item_id long")
    one = sorted(map(tuple, generate.seeded_draws(ids.coalesce(1), "order_item_id").collect()))
    many = sorted(map(tuple, generate.seeded_draws(ids.repartition(9), "order_item_id").collect()))
    assert one == many and len(one) == 499
    assert len({r[1] for r in one}) > 50 and all(1 <= r[1] <= 100 for r in one)
