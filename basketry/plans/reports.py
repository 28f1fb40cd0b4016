"""The five retail reports.

Shared rules:

* Revenue is the exact sum of order line subtotals, never the stored order
  total. Cancelled orders count like any other.
* Each order line, customer and review counts once even when the extract
  repeats it.
* Every sort ends on a unique key, so ties are broken the same way on
  every run.

Plans aggregate before they join: lines are summed per order before they
meet the order table, so a join carries one row per order rather than one
per line, and the per-customer sums use plain counts instead of a distinct
count (which would cost an extra shuffle).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import half_up_ratio, money
from basketry.functions.text import full_name
from basketry.operators.keys import distinct_lines, distinct_reviews, product_attributes

Tables = Mapping[str, DataFrame]


def customer_spend(tables: Tables) -> DataFrame:
    """Per customer: distinct orders with a line, and exact spend.

    Only lines whose order exists and whose order's customer exists count.
    Existence is checked against customer ids alone, so the wide customer
    columns are not shuffled here.
    """
    per_order = (
        distinct_lines(tables["order_items"])
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("spend"))
    )
    orders = tables["shop_orders"].select("order_id", "customer_id")
    per_customer = (
        per_order.join(orders, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("spend").alias("spend"))
    )
    known = tables["customers"].select("customer_id")
    return per_customer.join(known, "customer_id", "left_semi")


def with_customer_columns(ranked: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """A small ranked frame with ``columns`` of its customers added.

    ``ranked`` is a top-k result, so it is broadcast into a scan of the
    customers and only the matching rows (repeats of a customer are
    identical) are deduplicated; the wide customer columns of everyone
    else are never shuffled.
    """
    return ranked.join(customers.select("customer_id", *columns), "customer_id").distinct()


def review_activity(reviews: DataFrame, key: str) -> DataFrame:
    """Per key: review count (null ratings included), rating sum and rated count."""
    return (
        distinct_reviews(reviews)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
    )


def top_customers_by_revenue(tables: Tables, n: int = 20) -> DataFrame:
    """The n customers who spent the most on order lines.

    Customers are ranked first and named afterwards, so names and emails
    are looked up for n customers only.
    """
    order = [F.desc_nulls_last("total_revenue"), F.asc("customer_id")]
    top = (
        customer_spend(tables)
        .select("customer_id", "total_orders", money("spend").alias("total_revenue"))
        .orderBy(*order)
        .limit(n)
    )
    return (
        with_customer_columns(top, tables["customers"], ["first_name", "last_name", "email"])
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            "email",
            "total_orders",
            "total_revenue",
        )
        .orderBy(*order)
    )


def product_performance_with_reviews(tables: Tables) -> DataFrame:
    """Units, revenue, average rating and review count for every product."""
    products = product_attributes(tables["products"]).select(
        "product_id", "product_name", "category"
    )
    sales = (
        distinct_lines(tables["order_items"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    ratings = review_activity(tables["reviews"], "product_id")
    return (
        products.join(sales, "product_id", "left")
        .join(ratings, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            F.coalesce("units", F.lit(0).cast("long")).alias("total_units_sold"),
            F.coalesce(money("revenue"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce(half_up_ratio("rating_sum", "rated"), F.lit(0.0)).alias("average_rating"),
            F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_name"), F.asc("product_id"))
    )


def complete_order_details(tables: Tables, days: int = 30, limit: int = 100) -> DataFrame:
    """The newest order lines of the last ``days`` days before the latest order.

    The window ends at the latest order date in the data and includes both
    ends. The limit counts lines, so it may cut through an order.
    """
    orders = tables["shop_orders"]
    end = orders.agg(F.max("order_date")).scalar()
    recent = orders.where(
        (F.col("order_date") >= F.date_sub(end, days)) & (F.col("order_date") <= end)
    ).select("order_id", "customer_id", "order_date", "status")
    # Join the few recent orders to their lines first, then drop repeated lines:
    # copies of a line join to identical rows, so a plain distinct removes them
    # and only the recent lines are shuffled for it.
    lines = (
        tables["order_items"]
        .select("order_item_id", "order_id", "product_id", "quantity", "subtotal")
        .join(recent, "order_id")
        .distinct()
    )
    # Rank the lines whose customer and product exist (checked on ids alone),
    # then look up names for the kept lines only.
    order = [F.desc("order_date"), F.desc("order_id"), F.asc("order_item_id")]
    top = (
        lines.join(tables["customers"].select("customer_id"), "customer_id", "left_semi")
        .join(tables["products"].select("product_id"), "product_id", "left_semi")
        .orderBy(*order)
        .limit(limit)
    )
    named = with_customer_columns(top, tables["customers"], ["first_name", "last_name"])
    with_product = (
        named.join(tables["products"].select("product_id", "product_name"), "product_id")
        .groupBy(*named.columns)
        .agg(F.min("product_name").alias("product_name"))
    )
    return (
        with_product.orderBy(*order)
        .select(
            "order_id",
            "order_date",
            full_name().alias("customer_name"),
            "product_name",
            "quantity",
            F.col("subtotal").cast("double").alias("subtotal"),
            "status",
        )
    )


def category_sales_summary(tables: Tables) -> DataFrame:
    """Orders, units, revenue and average order value per product category.

    An order counts once in every category it touches; its value within a
    category is the revenue of its lines in that category.
    """
    categories = product_attributes(tables["products"]).select("product_id", "category")
    per_order = (
        distinct_lines(tables["order_items"])
        .join(categories, "product_id")
        .groupBy("category", "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    return (
        per_order.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("units").alias("total_units_sold"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "category",
            "total_orders",
            "total_units_sold",
            money("revenue").alias("total_revenue"),
            half_up_ratio("revenue", "total_orders").alias("average_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("category"))
    )


def customer_engagement_metrics(tables: Tables, min_orders: int = 2, n: int = 50) -> DataFrame:
    """Top repeat buyers by spend, with order value and review activity.

    Buyers are ranked first and named afterwards, so names are looked up
    for the n ranked customers only.
    """
    order = [F.desc_nulls_last("total_spent"), F.asc("customer_id")]
    top = (
        customer_spend(tables)
        .where(F.col("total_orders") >= min_orders)
        .select(
            "customer_id",
            "total_orders",
            money("spend").alias("total_spent"),
            half_up_ratio("spend", "total_orders").alias("average_order_value"),
        )
        .orderBy(*order)
        .limit(n)
    )
    reviews = review_activity(tables["reviews"], "customer_id")
    return (
        with_customer_columns(top, tables["customers"], ["first_name", "last_name"])
        .join(reviews, "customer_id", "left")
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            "total_orders",
            "total_spent",
            "average_order_value",
            F.coalesce("review_count", F.lit(0).cast("long")).alias("total_reviews"),
            F.coalesce(half_up_ratio("rating_sum", "rated"), F.lit(0.0)).alias(
                "average_rating_given"
            ),
        )
        .orderBy(*order)
    )


# Report name and builder, in the order a full report run executes them.
REPORTS = {
    "top_customers_by_revenue": top_customers_by_revenue,
    "product_performance_with_reviews": product_performance_with_reviews,
    "complete_order_details": complete_order_details,
    "category_sales_summary": category_sales_summary,
    "customer_engagement_metrics": customer_engagement_metrics,
}

# Reports whose size is bounded by a limit or by the number of categories.
BOUNDED_REPORTS = {
    "top_customers_by_revenue",
    "complete_order_details",
    "category_sales_summary",
    "customer_engagement_metrics",
}


# DuckDB SQL stating what each report returns, over views named like the raw
# tables. Ratios use integer cents so they round exactly like the reports.
TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
cust AS (SELECT DISTINCT * FROM customers),
spend AS (
  SELECT o.customer_id, count(DISTINCT l.order_id) AS total_orders, sum(l.subtotal) AS spend
  FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
  JOIN cust c ON c.customer_id = o.customer_id
  GROUP BY o.customer_id)
SELECT s.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       s.total_orders::BIGINT AS total_orders, round(s.spend, 2)::DOUBLE AS total_revenue
FROM spend s JOIN cust c USING (customer_id)
ORDER BY total_revenue DESC NULLS LAST, customer_id
LIMIT 20
"""

PRODUCT_PERFORMANCE_WITH_REVIEWS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
revs AS (SELECT DISTINCT * FROM reviews),
prod AS (SELECT product_id, min(product_name) AS product_name, min(category) AS category
         FROM products GROUP BY product_id),
sales AS (SELECT product_id, sum(quantity) AS units, sum(subtotal) AS revenue
          FROM lines GROUP BY product_id),
rat AS (SELECT product_id, count(*) AS n, sum(rating) AS s, count(rating) AS c
        FROM revs GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category,
       coalesce(sales.units, 0)::BIGINT AS total_units_sold,
       coalesce(round(sales.revenue, 2)::DOUBLE, 0.0) AS total_revenue,
       coalesce(CASE WHEN rat.c > 0 THEN
         (sign(rat.s) * ((2 * abs(rat.s) * 100 + rat.c) // (2 * rat.c)))::DOUBLE / 100 END, 0.0)
         AS average_rating,
       coalesce(rat.n, 0)::BIGINT AS review_count
FROM prod p LEFT JOIN sales USING (product_id) LEFT JOIN rat USING (product_id)
ORDER BY total_revenue DESC, product_name ASC NULLS FIRST, product_id
"""

COMPLETE_ORDER_DETAILS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
cust AS (SELECT DISTINCT * FROM customers),
prod AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id),
recent AS (SELECT * FROM shop_orders
           WHERE order_date >= (SELECT max(order_date) FROM shop_orders) - 30
             AND order_date <= (SELECT max(order_date) FROM shop_orders))
SELECT o.order_id, o.order_date, c.first_name || ' ' || c.last_name AS customer_name,
       p.product_name, l.quantity, l.subtotal::DOUBLE AS subtotal, o.status
FROM recent o JOIN cust c ON c.customer_id = o.customer_id
JOIN lines l ON l.order_id = o.order_id
JOIN prod p ON p.product_id = l.product_id
ORDER BY o.order_date DESC, o.order_id DESC, l.order_item_id
LIMIT 100
"""

CATEGORY_SALES_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
prod AS (SELECT product_id, min(category) AS category FROM products GROUP BY product_id),
agg AS (
  SELECT p.category, count(DISTINCT l.order_id) AS n, sum(l.quantity) AS units,
         sum(l.subtotal) AS revenue
  FROM lines l JOIN prod p USING (product_id) GROUP BY p.category)
SELECT category, n::BIGINT AS total_orders, units::BIGINT AS total_units_sold,
       round(revenue, 2)::DOUBLE AS total_revenue,
       (sign(revenue) * ((2 * abs(revenue * 100)::HUGEINT + n) // (2 * n)))::DOUBLE / 100
         AS average_order_value
FROM agg
ORDER BY total_revenue DESC, category ASC NULLS FIRST
"""

CUSTOMER_ENGAGEMENT_METRICS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
cust AS (SELECT DISTINCT * FROM customers),
revs AS (SELECT DISTINCT * FROM reviews),
spend AS (
  SELECT o.customer_id, count(DISTINCT l.order_id) AS n, sum(l.subtotal) AS spend
  FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
  JOIN cust c ON c.customer_id = o.customer_id
  GROUP BY o.customer_id HAVING count(DISTINCT l.order_id) >= 2),
rat AS (SELECT customer_id, count(*) AS r, sum(rating) AS s, count(rating) AS c
        FROM revs GROUP BY customer_id)
SELECT s.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       s.n::BIGINT AS total_orders, round(s.spend, 2)::DOUBLE AS total_spent,
       (sign(s.spend) * ((2 * abs(s.spend * 100)::HUGEINT + s.n) // (2 * s.n)))::DOUBLE / 100
         AS average_order_value,
       coalesce(rat.r, 0)::BIGINT AS total_reviews,
       coalesce(CASE WHEN rat.c > 0 THEN
         (sign(rat.s) * ((2 * abs(rat.s) * 100 + rat.c) // (2 * rat.c)))::DOUBLE / 100 END, 0.0)
         AS average_rating_given
FROM spend s JOIN cust c USING (customer_id) LEFT JOIN rat USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, s.customer_id
LIMIT 50
"""
