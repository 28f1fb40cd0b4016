"""Small retail queries, one per relational building block the reports use.

Each shows one Spark built-in on the real tables (a projection, a scalar
subquery filter, a kind of join, an aggregate, a sort, a scalar function)
and has DuckDB SQL beside it stating its result, so every building block is
checked on its own as well as inside the reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import half_up_ratio, money
from basketry.functions.text import full_name
from basketry.operators.keys import distinct_customers, distinct_lines, distinct_reviews, product_attributes
from basketry.plans.sql import run_sql
from basketry.sources.tables import Tables as TableSet

Tables = Mapping[str, DataFrame]


def project_alias(tables: Tables) -> DataFrame:
    """Order lines with computed and renamed columns."""
    return distinct_lines(tables["order_items"]).select(
        "order_item_id",
        F.col("order_id").alias("order_ref"),
        (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)").alias("list_value"),
        F.col("subtotal").alias("charged"),
    )


def filter_scalar_subquery(tables: Tables, days: int = 30) -> DataFrame:
    """Orders dated within ``days`` days of the latest order date."""
    orders = tables["shop_orders"]
    latest = orders.agg(F.max("order_date")).scalar()
    return orders.where(F.col("order_date") >= F.date_sub(latest, days)).select(
        "order_id", "customer_id", "order_date"
    )


def filter_after_aggregate(tables: Tables, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` orders."""
    return (
        tables["shop_orders"]
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


NAMED_SUBQUERIES_SPARK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
sales AS (SELECT product_id, sum(quantity) AS units FROM lines GROUP BY product_id),
rated AS (SELECT product_id, count(*) AS reviews FROM (SELECT DISTINCT * FROM reviews) GROUP BY product_id)
SELECT s.product_id, s.units, coalesce(r.reviews, 0) AS reviews
FROM sales s LEFT JOIN rated r ON r.product_id = s.product_id
WHERE s.product_id IS NOT NULL
"""


def named_subqueries(tables: TableSet) -> DataFrame:
    """Units sold and reviews per sold product, written with WITH in Spark SQL."""
    return run_sql(tables.spark, tables, NAMED_SUBQUERIES_SPARK_SQL)


def join_inner(tables: Tables) -> DataFrame:
    """Order lines with their product's category (lines of unknown products drop)."""
    categories = product_attributes(tables["products"]).select("product_id", "category")
    return distinct_lines(tables["order_items"]).select("order_item_id", "product_id").join(
        categories, "product_id"
    )


def join_multiway(tables: Tables) -> DataFrame:
    """Order lines with order date, customer name and product name."""
    orders = tables["shop_orders"].select("order_id", "customer_id", "order_date")
    customers = distinct_customers(
        tables["customers"], ["customer_id", "first_name", "last_name"]
    ).select("customer_id", full_name().alias("customer_name"))
    products = product_attributes(tables["products"]).select("product_id", "product_name")
    return (
        distinct_lines(tables["order_items"])
        .select("order_item_id", "order_id", "product_id")
        .join(orders, "order_id")
        .join(customers, "customer_id")
        .join(products, "product_id")
        .select("order_item_id", "order_date", "customer_name", "product_name")
    )


def join_left_outer(tables: Tables) -> DataFrame:
    """Every product id with its review count, null when it has none."""
    reviews = distinct_reviews(tables["reviews"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    return tables["products"].select("product_id").distinct().join(reviews, "product_id", "left")


def join_lookup(tables: Tables) -> DataFrame:
    """Each line's unit price next to its product's catalog price."""
    catalog = product_attributes(tables["products"]).select("product_id", F.col("price").alias("catalog_price"))
    return (
        distinct_lines(tables["order_items"])
        .select("order_item_id", "product_id", "unit_price")
        .join(catalog, "product_id")
    )


def group_by_keys(tables: Tables) -> DataFrame:
    """Orders per payment method, order month (a computed key) and status."""
    return (
        tables["shop_orders"]
        .groupBy("payment_method", F.trunc("order_date", "month").alias("order_month"), "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def agg_sum(tables: Tables) -> DataFrame:
    """Units and exact revenue per product."""
    return distinct_lines(tables["order_items"]).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )


def agg_count(tables: Tables) -> DataFrame:
    """Reviews per product, null ratings included."""
    return distinct_reviews(tables["reviews"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def agg_count_distinct(tables: Tables) -> DataFrame:
    """Distinct orders per product, counted exactly."""
    return (
        tables["order_items"]
        .select("product_id", "order_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def agg_avg(tables: Tables) -> DataFrame:
    """Average non-null rating per product, rounded to two places."""
    return distinct_reviews(tables["reviews"]).groupBy("product_id").agg(
        half_up_ratio(F.sum("rating"), F.count("rating")).alias("average_rating")
    )


def agg_global_max(tables: Tables) -> DataFrame:
    """The latest order date."""
    return tables["shop_orders"].agg(F.max("order_date").alias("latest_order_date"))


def sort_multi_key(tables: Tables) -> DataFrame:
    """Product rows sorted by category, then price descending, then id."""
    return (
        tables["products"]
        .select("product_id", "category", "price")
        .orderBy(F.asc_nulls_first("category"), F.desc_nulls_last("price"), "product_id")
    )


def top_k(tables: Tables, k: int = 10) -> DataFrame:
    """The k most expensive product rows."""
    return (
        tables["products"]
        .where(F.col("price").isNotNull())
        .select("product_id", "price")
        .distinct()
        .orderBy(F.desc("price"), "product_id")
        .limit(k)
    )


def string_concat(tables: Tables) -> DataFrame:
    """Customer names: first, space, last; null when either part is null."""
    return distinct_customers(tables["customers"], ["customer_id", "first_name", "last_name"]).select(
        "customer_id", full_name().alias("customer_name")
    )


def date_offset(tables: Tables, days: int = 30) -> DataFrame:
    """Each order date moved back by ``days`` days."""
    return tables["shop_orders"].select(
        "order_id", F.date_sub("order_date", days).alias("window_start")
    )


def money_arithmetic(tables: Tables) -> DataFrame:
    """Per order: exact line value and average line value rounded to cents."""
    return (
        distinct_lines(tables["order_items"])
        .groupBy("order_id")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price")).alias("list_value"),
            F.sum("subtotal").alias("charged"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(
            "order_id",
            money("list_value").alias("list_value"),
            half_up_ratio("charged", "lines").alias("average_line"),
        )
    )


def coalesce_default(tables: Tables) -> DataFrame:
    """Units sold per product id, 0 for products without lines."""
    units = distinct_lines(tables["order_items"]).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        tables["products"]
        .select("product_id")
        .distinct()
        .join(units, "product_id", "left")
        .select("product_id", F.coalesce("units", F.lit(0).cast("long")).alias("units"))
    )


def case_safe_divide(tables: Tables) -> DataFrame:
    """Lines per order for each customer state; 0 where a state has no orders."""
    customers = distinct_customers(tables["customers"], ["customer_id", "state"])
    lines = distinct_lines(tables["order_items"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    per_customer = (
        tables["shop_orders"]
        .select("order_id", "customer_id")
        .join(lines, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))
    )
    per_state = customers.join(per_customer, "customer_id", "left").groupBy("state").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
    )
    return per_state.select(
        "state",
        F.when(F.col("orders") == 0, F.lit(0.0))
        .otherwise(F.col("lines") / F.col("orders"))
        .alias("lines_per_order"),
    )


# DuckDB SQL stating each result, over views named like the raw tables.

PROJECT_ALIAS_SQL = """
SELECT DISTINCT order_item_id, order_id AS order_ref,
       (quantity * unit_price)::DECIMAL(18,2) AS list_value, subtotal AS charged
FROM order_items
"""

FILTER_SCALAR_SUBQUERY_SQL = """
SELECT order_id, customer_id, order_date FROM shop_orders
WHERE order_date >= (SELECT max(order_date) FROM shop_orders) - 30
"""

FILTER_AFTER_AGGREGATE_SQL = """
SELECT customer_id, count(*) AS orders FROM shop_orders GROUP BY customer_id HAVING count(*) >= 2
"""

NAMED_SUBQUERIES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
sales AS (SELECT product_id, sum(quantity)::BIGINT AS units FROM lines GROUP BY product_id),
rated AS (SELECT product_id, count(*) AS reviews FROM (SELECT DISTINCT * FROM reviews) GROUP BY product_id)
SELECT s.product_id, s.units, coalesce(r.reviews, 0) AS reviews
FROM sales s LEFT JOIN rated r ON r.product_id = s.product_id
WHERE s.product_id IS NOT NULL
"""

JOIN_INNER_SQL = """
WITH p AS (SELECT product_id, min(category) AS category FROM products GROUP BY product_id)
SELECT l.product_id, l.order_item_id, p.category
FROM (SELECT DISTINCT order_item_id, product_id FROM order_items) l JOIN p USING (product_id)
"""

JOIN_MULTIWAY_SQL = """
WITH p AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id),
c AS (SELECT DISTINCT customer_id, first_name || ' ' || last_name AS customer_name FROM customers)
SELECT l.order_item_id, o.order_date, c.customer_name, p.product_name
FROM (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items) l
JOIN shop_orders o USING (order_id) JOIN c USING (customer_id) JOIN p USING (product_id)
"""

JOIN_LEFT_OUTER_SQL = """
WITH r AS (SELECT product_id, count(*) AS reviews FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1)
SELECT p.product_id, r.reviews FROM (SELECT DISTINCT product_id FROM products) p
LEFT JOIN r USING (product_id)
"""

JOIN_LOOKUP_SQL = """
WITH p AS (SELECT product_id, min(price) AS catalog_price FROM products GROUP BY product_id)
SELECT l.product_id, l.order_item_id, l.unit_price, p.catalog_price
FROM (SELECT DISTINCT order_item_id, product_id, unit_price FROM order_items) l JOIN p USING (product_id)
"""

GROUP_BY_KEYS_SQL = """
SELECT payment_method, date_trunc('month', order_date)::DATE AS order_month, status, count(*) AS orders
FROM shop_orders GROUP BY 1, 2, 3
"""

AGG_SUM_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS units, sum(subtotal) AS revenue
FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id
"""

AGG_COUNT_SQL = """
SELECT product_id, count(*) AS reviews FROM (SELECT DISTINCT * FROM reviews) GROUP BY product_id
"""

AGG_COUNT_DISTINCT_SQL = """
SELECT product_id, count(DISTINCT order_id) AS orders FROM order_items GROUP BY product_id
"""

AGG_AVG_SQL = """
SELECT product_id,
       CASE WHEN count(rating) > 0 THEN (sign(sum(rating)) * ((2 * abs(sum(rating)) * 100 + count(rating))
            // (2 * count(rating))))::DOUBLE / 100 END AS average_rating
FROM (SELECT DISTINCT * FROM reviews) GROUP BY product_id
"""

AGG_GLOBAL_MAX_SQL = "SELECT max(order_date) AS latest_order_date FROM shop_orders"

SORT_MULTI_KEY_SQL = """
SELECT product_id, category, price FROM products
ORDER BY category ASC NULLS FIRST, price DESC NULLS LAST, product_id
"""

TOP_K_SQL = """
SELECT DISTINCT product_id, price FROM products WHERE price IS NOT NULL
ORDER BY price DESC, product_id LIMIT 10
"""

STRING_CONCAT_SQL = """
SELECT DISTINCT customer_id, first_name || ' ' || last_name AS customer_name FROM customers
"""

DATE_OFFSET_SQL = "SELECT order_id, order_date - 30 AS window_start FROM shop_orders"

MONEY_ARITHMETIC_SQL = """
WITH a AS (SELECT order_id, sum(quantity * unit_price) AS v, sum(subtotal) AS s, count(*) AS n
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT order_id, round(v, 2)::DOUBLE AS list_value,
       CASE WHEN s IS NOT NULL THEN (sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DOUBLE / 100 END
         AS average_line
FROM a
"""

COALESCE_DEFAULT_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT p.product_id, coalesce(u.units, 0)::BIGINT AS units
FROM (SELECT DISTINCT product_id FROM products) p LEFT JOIN u USING (product_id)
"""

CASE_SAFE_DIVIDE_SQL = """
WITH c AS (SELECT DISTINCT customer_id, state FROM customers),
l AS (SELECT order_id, count(*) AS lines FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
pc AS (SELECT o.customer_id, count(*) AS orders, sum(l.lines) AS lines
       FROM shop_orders o JOIN l USING (order_id) GROUP BY 1),
ps AS (SELECT c.state, coalesce(sum(pc.orders), 0) AS orders, coalesce(sum(pc.lines), 0) AS lines
       FROM c LEFT JOIN pc USING (customer_id) GROUP BY c.state)
SELECT state, CASE WHEN orders = 0 THEN 0.0 ELSE lines / orders END AS lines_per_order FROM ps
"""
