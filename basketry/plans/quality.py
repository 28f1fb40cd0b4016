"""Data-quality lists: rows that break a business rule of the raw extracts.

Each function returns the offending rows with enough context to fix them.
Filters are applied before deduplication wherever the filter only looks at
one row, so the dedupe shuffle carries only the candidates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import canonical_category, normalized_email
from basketry.operators.asof import latest_at_or_before
from basketry.operators.keys import distinct_customers, distinct_lines, distinct_reviews

Tables = Mapping[str, DataFrame]
MONEY = "decimal(18,2)"


def line_totals(order_items: DataFrame) -> DataFrame:
    """Per order_id: exact subtotal sum (null if none) and distinct line count."""
    return (
        distinct_lines(order_items)
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("line_total"), F.count(F.lit(1)).alias("line_count"))
    )


def rollup_order_totals(tables: Tables) -> DataFrame:
    """Orders with total_amount recomputed as the sum of their line subtotals."""
    orders = tables["shop_orders"]
    totals = line_totals(tables["order_items"])
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce(F.col("line_total"), F.lit(0)).cast(MONEY).alias("total_amount"),
        "status",
        "payment_method",
    )


def order_total_reconciliation(tables: Tables) -> DataFrame:
    """Orders whose stored total is null or differs from their line subtotals."""
    totals = line_totals(tables["order_items"])
    joined = tables["shop_orders"].join(totals, "order_id", "left").select(
        "order_id",
        F.col("total_amount").alias("stored_total"),
        F.coalesce(F.col("line_total"), F.lit(0)).cast(MONEY).alias("line_total"),
        F.coalesce(F.col("line_count"), F.lit(0).cast("long")).alias("line_count"),
    )
    return joined.where(
        F.col("stored_total").isNull() | (F.col("stored_total") != F.col("line_total"))
    ).select(
        "order_id",
        "stored_total",
        "line_total",
        (F.col("stored_total") - F.col("line_total")).cast(MONEY).alias("difference"),
        "line_count",
    )


def orders_before_registration(tables: Tables) -> DataFrame:
    """Orders dated before their customer registered."""
    customers = distinct_customers(
        tables["customers"].where(F.col("registration_date").isNotNull())
    ).select("customer_id", "registration_date")
    return (
        tables["shop_orders"]
        .where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", "order_date")
        .join(customers, "customer_id")
        .where(F.col("order_date") < F.col("registration_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "registration_date",
            F.datediff("registration_date", "order_date").alias("days_early"),
        )
    )


def item_price_mismatch(tables: Tables) -> DataFrame:
    """Order lines whose unit price is none of their product's catalog prices."""
    prices = (
        tables["products"]
        .where(F.col("price").isNotNull())
        .select("product_id", F.col("price").alias("unit_price"))
        .distinct()
    )
    catalog = prices.groupBy("product_id").agg(F.min("unit_price").alias("catalog_price"))
    lines = tables["order_items"].where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
    ).select("order_item_id", "product_id", "unit_price")
    off = lines.join(prices, ["product_id", "unit_price"], "left_anti").join(catalog, "product_id")
    return distinct_lines(off).select(
        "order_item_id",
        "product_id",
        "unit_price",
        "catalog_price",
        (F.col("unit_price") - F.col("catalog_price")).cast(MONEY).alias("difference"),
    )


def subtotal_mismatch(tables: Tables) -> DataFrame:
    """Order lines whose subtotal is not quantity times unit price."""
    expected = (F.col("quantity") * F.col("unit_price")).cast("decimal(30,2)")
    lines = tables["order_items"].where(
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("subtotal").isNotNull()
        & (F.col("subtotal") != expected)
    )
    return distinct_lines(lines).select(
        "order_item_id",
        "order_id",
        "quantity",
        "unit_price",
        "subtotal",
        expected.cast(MONEY).alias("expected_subtotal"),
    )


def purchases(tables: Tables) -> DataFrame:
    """(customer_id, product_id, order_date) of every purchase, with any status."""
    orders = tables["shop_orders"].select("order_id", "customer_id", "order_date")
    return (
        tables["order_items"]
        .where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(orders, "order_id")
        .select("customer_id", "product_id", "order_date")
        .distinct()
    )


def reviews_without_purchase(tables: Tables) -> DataFrame:
    """Reviews not backed by a purchase of the product by the reviewer.

    A purchase backs a review when it is dated on or before the review; a
    review without a date is backed by any purchase, and a purchase without
    a date backs only reviews without a date.
    """
    bought = purchases(tables).groupBy("customer_id", "product_id").agg(
        F.min("order_date").alias("first_purchase"),
        F.lit(True).alias("bought"),
    )
    reviews = distinct_reviews(tables["reviews"]).select(
        "review_id", "product_id", "customer_id", "review_date"
    )
    joined = reviews.join(bought, ["customer_id", "product_id"], "left")
    backed = F.when(F.col("review_date").isNull(), F.col("bought").isNotNull()).otherwise(
        F.coalesce(F.col("first_purchase") <= F.col("review_date"), F.lit(False))
    )
    return joined.where(~backed).select("review_id", "product_id", "customer_id", "review_date")


def review_lag_days(tables: Tables) -> DataFrame:
    """Reviews per number of days since the latest earlier purchase."""
    reviews = distinct_reviews(tables["reviews"].where(F.col("review_date").isNotNull())).select(
        "review_id", "customer_id", "product_id", "review_date"
    )
    matched = latest_at_or_before(
        reviews,
        purchases(tables),
        ["customer_id", "product_id"],
        "review_date",
        "order_date",
        "purchase_date",
    )
    return (
        matched.where(F.col("purchase_date").isNotNull())
        .groupBy(F.datediff("review_date", "purchase_date").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def orders_without_items(tables: Tables) -> DataFrame:
    """Orders that have no order lines."""
    return (
        tables["shop_orders"]
        .join(tables["order_items"].select("order_id"), "order_id", "left_anti")
        .select("order_id", "customer_id", "order_date", "status", "total_amount")
    )


def duplicate_customers_by_email(tables: Tables) -> DataFrame:
    """Customers who share an email once case and outer spaces are ignored."""
    holders = (
        tables["customers"]
        .select(normalized_email("email").alias("normalized_email"), "customer_id", "email")
        .where(F.col("normalized_email").isNotNull())
        .distinct()
    )
    return (
        holders.groupBy("normalized_email")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
            F.count_distinct("email").alias("variants"),
        )
        .where(F.col("customers") >= 2)
    )


def product_relisting_conflicts(tables: Tables) -> DataFrame:
    """Product ids stored with more than one distinct row, and their prices."""
    versions = tables["products"].distinct()
    return (
        versions.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.count_distinct("price") >= 2).alias("price_changed"),
        )
        .where(F.col("versions") >= 2)
    )


def category_normalization(tables: Tables) -> DataFrame:
    """Every stored category spelling with its canonical category."""
    return (
        tables["products"]
        .groupBy(F.col("category").alias("raw_category"))
        .agg(F.count_distinct("product_id").alias("products"))
        .select(
            "raw_category",
            canonical_category("raw_category").alias("canonical_category"),
            "products",
        )
    )


ROLLUP_ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, sum(subtotal) AS s FROM lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date,
       coalesce(t.s, 0)::DECIMAL(18,2) AS total_amount, o.status, o.payment_method
FROM shop_orders o LEFT JOIN t USING (order_id)
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, sum(subtotal) AS s, count(*) AS n FROM lines GROUP BY order_id),
j AS (SELECT o.order_id, o.total_amount AS stored_total,
             coalesce(t.s, 0)::DECIMAL(18,2) AS line_total, coalesce(t.n, 0)::BIGINT AS line_count
      FROM shop_orders o LEFT JOIN t USING (order_id))
SELECT order_id, stored_total, line_total, (stored_total - line_total)::DECIMAL(18,2) AS difference,
       line_count
FROM j WHERE stored_total IS NULL OR stored_total <> line_total
"""

ORDERS_BEFORE_REGISTRATION_SQL = """
WITH cust AS (SELECT DISTINCT customer_id, registration_date FROM customers)
SELECT o.order_id, o.customer_id, o.order_date, c.registration_date,
       (c.registration_date - o.order_date)::INTEGER AS days_early
FROM shop_orders o JOIN cust c USING (customer_id)
WHERE o.order_date < c.registration_date
"""

ITEM_PRICE_MISMATCH_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items
               WHERE product_id IS NOT NULL AND unit_price IS NOT NULL),
prices AS (SELECT DISTINCT product_id, price FROM products WHERE price IS NOT NULL),
cat AS (SELECT product_id, min(price) AS catalog_price FROM prices GROUP BY product_id)
SELECT l.order_item_id, l.product_id, l.unit_price, c.catalog_price,
       (l.unit_price - c.catalog_price)::DECIMAL(18,2) AS difference
FROM lines l JOIN cat c USING (product_id)
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.product_id = l.product_id AND p.price = l.unit_price)
"""

SUBTOTAL_MISMATCH_SQL = """
SELECT DISTINCT order_item_id, order_id, quantity, unit_price, subtotal,
       (quantity * unit_price)::DECIMAL(18,2) AS expected_subtotal
FROM order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND subtotal IS NOT NULL
  AND subtotal <> quantity * unit_price
"""

REVIEWS_WITHOUT_PURCHASE_SQL = """
WITH revs AS (SELECT DISTINCT * FROM reviews),
p AS (SELECT DISTINCT o.customer_id, l.product_id, o.order_date
      FROM order_items l JOIN shop_orders o ON l.order_id = o.order_id
      WHERE l.product_id IS NOT NULL)
SELECT r.review_id, r.product_id, r.customer_id, r.review_date
FROM revs r
WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.customer_id = r.customer_id AND p.product_id = r.product_id
    AND (r.review_date IS NULL OR p.order_date <= r.review_date))
"""

REVIEW_LAG_DAYS_SQL = """
WITH revs AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL),
p AS (SELECT DISTINCT o.customer_id, l.product_id, o.order_date
      FROM order_items l JOIN shop_orders o ON l.order_id = o.order_id
      WHERE l.product_id IS NOT NULL AND o.order_date IS NOT NULL),
m AS (SELECT r.review_id, r.review_date, max(p.order_date) AS d
      FROM revs r JOIN p ON p.customer_id = r.customer_id AND p.product_id = r.product_id
       AND p.order_date <= r.review_date
      GROUP BY r.review_id, r.review_date)
SELECT (review_date - d)::INTEGER AS lag_days, count(*)::BIGINT AS reviews FROM m GROUP BY 1
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items l WHERE l.order_id = o.order_id)
"""

DUPLICATE_CUSTOMERS_BY_EMAIL_SQL = """
WITH e AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email,
                  customer_id, email FROM customers)
SELECT normalized_email, count(DISTINCT customer_id) AS customers,
       min(customer_id) AS first_customer_id, count(DISTINCT email) AS variants
FROM e WHERE normalized_email IS NOT NULL AND normalized_email <> ''
GROUP BY normalized_email HAVING count(DISTINCT customer_id) >= 2
"""

PRODUCT_RELISTING_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM products)
SELECT product_id, count(*) AS versions, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT price) >= 2 AS price_changed
FROM v GROUP BY product_id HAVING count(*) >= 2
"""
