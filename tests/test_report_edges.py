"""The five reports on small rows built here, with the awkward cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

from basketry.plans import analytics, reports
from basketry.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS
from basketry.sources.tables import Tables

D = datetime.date


def _tables(spark, orders=None):
    # Made-up customers, products and orders for the test.
    customers = spark.createDataFrame(
        [
            (1, "Ana", "Lee", "ana@example.com", None, None, None, None, None, None, D(2023, 1, 1)),
            (1, "Ana", "Lee", "ana@example.com", None, None, None, None, None, None, D(2023, 1, 1)),
            (2, "Bo", None, "bo@example.com", None, None, None, None, None, None, D(2023, 1, 1)),
            (3, "Cy", "Dee", None, None, None, None, None, None, None, D(2023, 1, 1)),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (10, "Lamp", "Home & Garden", None, Decimal("1.00"), 5, "S", D(2023, 1, 1)),
            (10, "Anchor Lamp", "Home & Garden", None, Decimal("2.00"), 5, "S", D(2023, 1, 1)),
            (11, "Book", None, None, Decimal("3.00"), 5, "S", D(2023, 1, 1)),
            (12, "Unsold", "Sports", None, Decimal("4.00"), 5, "S", D(2023, 1, 1)),
        ],
        PRODUCTS,
    )
    if orders is None:
        orders = spark.createDataFrame(
            [
                (100, 1, D(2024, 11, 30), None, "Cancelled", "PayPal"),
                (101, 1, D(2024, 10, 30), None, "Shipped", "PayPal"),
                (102, 2, D(2024, 10, 31), None, "Shipped", "PayPal"),
                (103, 3, D(2024, 11, 1), None, "Pending", "PayPal"),
                (104, 99, D(2024, 11, 2), None, "Pending", "PayPal"),
            ],
            ORDERS,
        )
    items = spark.createDataFrame(
        [
            (1, 100, 10, 1, Decimal("5703.73"), Decimal("5703.73")),
            (1, 100, 10, 1, Decimal("5703.73"), Decimal("5703.73")),
            (2, 101, 11, 2, Decimal("2851.865"), Decimal("5703.73")),
            (3, 102, 10, 1, Decimal("11407.46"), Decimal("11407.46")),
            (4, 103, 11, 1, None, None),
            (5, 104, 10, 1, Decimal("7.00"), Decimal("7.00")),
            (6, 555, 11, 3, Decimal("1.00"), Decimal("3.00")),
        ],
        ORDER_ITEMS,
    )
    reviews = spark.createDataFrame(
        [
            (1, 10, 1, 5, "ok", D(2024, 12, 1)),
            (2, 10, 1, 4, "fine", D(2024, 12, 1)),
            (2, 10, 1, 4, "fine", D(2024, 12, 1)),
            (3, 10, 2, None, None, None),
            (4, 11, 1, 6, "odd", None),
        ],
        REVIEWS,
    )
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


def test_top_customers_ties_nulls_and_rounding(spark):
    rows = [tuple(r) for r in reports.top_customers_by_revenue(_tables(spark)).collect()]
    assert rows == [
        (1, "Ana Lee", "ana@example.com", 2, 11407.46),
        (2, None, "bo@example.com", 1, 11407.46),
        (3, "Cy Dee", None, 1, None),
    ]


def test_engagement_rounds_half_cents_up_and_keeps_reviewless_buyers(spark):
    rows = [tuple(r) for r in reports.customer_engagement_metrics(_tables(spark)).collect()]
    # 11407.46 over 2 orders is 5703.73; reviews 5 and 4 and 6 average 5.0.
    assert rows == [(1, "Ana Lee", 2, 11407.46, 5703.73, 3, 5.0)]
    one_order = reports.customer_engagement_metrics(_tables(spark), min_orders=1).collect()
    assert [(r.customer_id, r.total_reviews, r.average_rating_given) for r in one_order] == [
        (1, 3, 5.0),
        (2, 1, 0.0),
        (3, 0, 0.0),
    ]


def test_product_performance_zero_defaults_and_smallest_name(spark):
    rows = {r.product_id: tuple(r) for r in reports.product_performance_with_reviews(_tables(spark)).collect()}
    assert rows[10] == (10, "Anchor Lamp", "Home & Garden", 3, 17118.19, 4.5, 3)
    assert rows[11] == (11, "Book", None, 6, 5706.73, 6.0, 1)
    assert rows[12] == (12, "Unsold", "Sports", 0, 0.0, 0.0, 0)
    ordered = [r.product_id for r in reports.product_performance_with_reviews(_tables(spark)).collect()]
    assert ordered == [10, 11, 12]


def test_category_summary_groups_null_category(spark):
    rows = [tuple(r) for r in reports.category_sales_summary(_tables(spark)).collect()]
    assert rows == [
        ("Home & Garden", 3, 3, 17118.19, 5706.06),
        (None, 3, 6, 5706.73, 1902.24),
    ]


def test_recent_lines_window_and_empty_orders(spark):
    rows = [tuple(r) for r in reports.complete_order_details(_tables(spark), days=30).collect()]
    # 2024-10-31 to 2024-11-30, both ends included; order 104's customer does not exist.
    assert [r[0] for r in rows] == [100, 103, 102]
    assert rows[0] == (100, D(2024, 11, 30), "Ana Lee", "Anchor Lamp", 1, 5703.73, "Cancelled")
    assert rows[1][5] is None
    assert [r[0] for r in reports.complete_order_details(_tables(spark), days=29).collect()] == [100, 103]
    assert [r[0] for r in reports.complete_order_details(_tables(spark), days=31).collect()] == [100, 103, 102, 101]
    empty = _tables(spark, orders=spark.createDataFrame([], ORDERS))
    assert reports.complete_order_details(empty).count() == 0
    assert reports.top_customers_by_revenue(empty).count() == 0


def test_customer_360_favourite_category_ties_and_empty_profiles(spark):
    from basketry.plans import analytics

    tables = _tables(spark)
    extra_items = spark.createDataFrame(
        [(7, 101, 12, 1, Decimal("5703.73"), Decimal("5703.73"))], ORDER_ITEMS
    )
    tables = tables.with_frames(order_items=tables["order_items"].unionByName(extra_items))
    rows = {r.customer_id: r for r in analytics.customer_360(tables).collect()}
    # Customer 1: Home & Garden 5703.73 (order 100), Sports 5703.73 (order 101), null
    # category 5703.73 (order 101) ignored: the tie goes to the smaller name.
    assert rows[1].favorite_category == "Home & Garden"
    assert (rows[1].orders, rows[1].lines, rows[1].revenue) == (2, 3, 17111.19)
    assert rows[1].reviews == 3 and rows[1].average_rating == 5.0
    # Customer 3's only line has no subtotal and its product no category.
    assert (rows[3].revenue, rows[3].favorite_category) == (0.0, None)
    assert rows[2].customer_name is None and rows[2].reviews == 1 and rows[2].average_rating is None
    assert set(rows) == {1, 2, 3}


def test_category_months_count_orders_without_a_table_of_them(spark, capsys):
    may, june = D(2024, 5, 3), D(2024, 6, 9)
    orders = [(1, 1, may, None, None, None), (2, 1, june, None, None, None), (3, 1, None, None, None, None)]
    products = [(1, "A", "Toys"), (2, "B", "Books"), (3, "C", None), (4, "D", "Toys")]
    items = [(1, 1, 1, 10), (1, 1, 1, 10), (2, 1, 4, 5), (3, 1, 2, 7), (4, 1, 3, None), (5, 2, 3, 2), (6, 3, 1, 99), (7, 2, 9, 99)]

    def tables(lines):
        return Tables(spark, frames={
            "shop_orders": spark.createDataFrame(orders, ORDERS),
            "products": spark.createDataFrame(
                products, "product_id long, product_name string, category string"
            ).selectExpr("*", "'S' supplier", "1 price", "1 stock_quantity"),
            "order_items": spark.createDataFrame(
                lines, "order_item_id long, order_id long, product_id long, cents long"
            ).selectExpr("order_item_id", "order_id", "product_id", "2 quantity", "cast(cents as decimal(18,2)) subtotal"),
        })

    result = analytics.revenue_rollup_category_month(tables(items))
    first_of_may, first_of_june = may.replace(day=1), june.replace(day=1)
    assert {tuple(r) for r in result.collect()} == {
        ("category_month", "Toys", first_of_may, 1, 15.0), ("category_month", "Books", first_of_may, 1, 7.0),
        ("category_month", None, first_of_may, 1, None), ("category_month", None, first_of_june, 1, 2.0),
        ("category", "Toys", None, 1, 15.0), ("category", "Books", None, 1, 7.0), ("category", None, None, 2, 2.0),
        ("all", None, None, 2, 24.0),
    }
    monthly = analytics.monthly_category_revenue(tables(items))
    assert (first_of_may, "Toys", 1, 4, 15.0) in {tuple(r) for r in monthly.collect()}
    for frame in (result, monthly):
        frame.explain()
        grouped = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(keys=" in line]
        assert grouped and not any("order_i" in line.split("functions=")[0] for line in grouped)
    assert [tuple(r) for r in analytics.revenue_rollup_category_month(tables([])).collect()] == [("all", None, None, 0, None)]
