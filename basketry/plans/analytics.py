"""Sales, customer and review analytics over the raw tables.

Common building blocks: ``order_lines`` (each line once, joined to its
order) and ``product_attributes`` (one row per product id). Measures that
count distinct orders are computed by first aggregating to one row per
(group, order) and then counting rows, which lets Spark combine partial
aggregates before each shuffle instead of expanding rows for a distinct
count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import half_up_ratio, money
from basketry.functions.text import full_name, words
from basketry.operators.keys import (
    distinct_customers,
    distinct_lines,
    distinct_reviews,
    product_attributes,
)
from basketry.operators.topk import top_k_per_group

Tables = Mapping[str, DataFrame]


def order_lines(tables: Tables, dated: bool = False) -> DataFrame:
    """Each order line once, joined to its existing order.

    Columns: the line's columns plus the order's customer_id, order_date,
    status and payment_method. With ``dated`` only orders with a date.
    """
    orders = tables["shop_orders"].select(
        "order_id", "customer_id", "order_date", "status", "payment_method"
    )
    if dated:
        orders = orders.where(F.col("order_date").isNotNull())
    return distinct_lines(tables["order_items"]).join(orders, "order_id")


def month_of(column: str) -> F.Column:
    return F.trunc(F.col(column), "month")


def _category_months(tables: Tables) -> DataFrame:
    """Orders, units and revenue per category and month, in one pass over the lines of each order.

    ``first_orders`` counts each order once over all categories. The lines are
    sorted within their order, copies next to each other, so distinct lines and
    orders are told by the line before and no table of all orders is held in memory.
    """
    categories = product_attributes(tables["products"]).select("product_id", "category")
    orders = tables["shop_orders"].where(F.col("order_date").isNotNull())
    lines = (
        tables["order_items"]
        .select("order_item_id", "order_id", "product_id", "quantity", "subtotal")
        .join(categories, "product_id")
        .join(orders.select("order_id", month_of("order_date").alias("month")), "order_id")
    )
    in_order = Window.partitionBy("order_id").orderBy("category", "order_item_id")
    place = F.row_number().over(in_order)
    marked = lines.select(
        "category",
        "month",
        "quantity",
        "subtotal",
        (place == 1).alias("new_order"),
        (place == F.rank().over(in_order)).alias("new_line"),
        F.lag("category").over(in_order).eqNullSafe(F.col("category")).alias("same_category"),
    )
    return marked.groupBy("category", "month").agg(
        F.count_if(F.col("new_order") | ~F.col("same_category")).alias("orders"),
        F.count_if("new_order").alias("first_orders"),
        F.sum(F.when(F.col("new_line"), F.col("quantity"))).alias("units"),
        F.sum(F.when(F.col("new_line"), F.col("subtotal"))).alias("revenue"),
    )


def monthly_category_revenue(tables: Tables) -> DataFrame:
    """Orders, units and revenue per calendar month and product category."""
    return _category_months(tables).select("month", "category", "orders", "units", money("revenue").alias("revenue"))


def revenue_rollup_category_month(tables: Tables) -> DataFrame:
    """Revenue by category and month, per category, and in total, in one result.

    An order falls in exactly one month, so a category's distinct orders
    are the sum of its monthly distinct orders; the grand total counts
    distinct orders across categories separately.
    """
    months = _category_months(tables)
    no_category, no_month = F.lit(None).cast("string").alias("category"), F.lit(None).cast("date").alias("month")

    def level(name: str, category: F.Column, month: F.Column, orders: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("rollup_level"), category, month, orders.alias("orders"))

    levels = F.array(
        level("category_month", F.col("category"), F.col("month"), F.col("orders")),
        level("category", F.col("category"), no_month, F.col("orders")),
        level("all", no_category, no_month, F.col("first_orders")),
    )
    # The grand total is there even without any line.
    total = months.sparkSession.range(1).select(
        F.lit("all").alias("rollup_level"), no_category, no_month, F.lit(0).alias("orders"), F.lit(None).alias("revenue")
    )
    return (
        months.select(F.explode(levels).alias("level"), "revenue")
        .select("level.*", "revenue")
        .unionByName(total)
        .groupBy("rollup_level", "category", "month")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .select("rollup_level", "category", "month", "orders", money("revenue").alias("revenue"))
    )


def _buying_orders(tables: Tables) -> DataFrame:
    """Per order with a line and an existing customer: customer, date, spend."""
    per_order = (
        distinct_lines(tables["order_items"])
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("spend"), F.count(F.lit(1)).alias("lines"))
    )
    orders = tables["shop_orders"].select("order_id", "customer_id", "order_date")
    customers = distinct_customers(tables["customers"]).select("customer_id")
    return per_order.join(orders, "order_id").join(customers, "customer_id")


def customer_rfm(tables: Tables) -> DataFrame:
    """Recency, frequency and monetary value for every buying customer."""
    as_of = tables["shop_orders"].agg(F.max("order_date")).scalar()
    return (
        _buying_orders(tables)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("spend").alias("spend"),
        )
        .select(
            "customer_id",
            "last_order_date",
            F.datediff(as_of, F.col("last_order_date")).alias("recency_days"),
            "frequency",
            money("spend").alias("monetary"),
        )
    )


def registration_cohort_retention(tables: Tables) -> DataFrame:
    """Customers of each registration-month cohort ordering in each later month."""
    customers = (
        distinct_customers(tables["customers"].where(F.col("registration_date").isNotNull()))
        .select("customer_id", month_of("registration_date").alias("cohort_month"))
    )
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (
        tables["shop_orders"]
        .where(F.col("order_date").isNotNull())
        .select("customer_id", month_of("order_date").alias("order_month"))
        .distinct()
        .join(customers, "customer_id")
        .select(
            "cohort_month",
            "customer_id",
            (
                (F.year("order_month") - F.year("cohort_month")) * 12
                + F.month("order_month")
                - F.month("cohort_month")
            ).alias("months_since"),
        )
        .where(F.col("months_since") >= 0)
    )
    return (
        months.groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def basket_size_distribution(tables: Tables) -> DataFrame:
    """Number of orders (and their units) for each number of lines per order."""
    per_order = (
        distinct_lines(tables["order_items"])
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return (
        tables["shop_orders"]
        .select("order_id")
        .join(per_order, "order_id", "left")
        .groupBy(F.coalesce("lines", F.lit(0)).cast("int").alias("lines_per_order"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        )
    )


def product_revenue(tables: Tables) -> DataFrame:
    """Per product with lines: exact units and revenue, with its attributes."""
    sales = (
        distinct_lines(tables["order_items"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    return product_attributes(tables["products"]).join(sales, "product_id")


def top_products_per_category(tables: Tables, k: int = 10) -> DataFrame:
    """The k highest-revenue products of each category."""
    ranked = top_k_per_group(
        product_revenue(tables),
        ["category"],
        [F.desc_nulls_last("revenue"), F.asc("product_id")],
        k,
        salt_col="product_id",
        rank_col="product_rank",
    )
    return ranked.select(
        "category",
        F.col("product_rank").cast("int").alias("product_rank"),
        "product_id",
        "product_name",
        money("revenue").alias("revenue"),
    )


def supplier_performance(tables: Tables) -> DataFrame:
    """Products, units, revenue, reviews and average rating per supplier."""
    products = product_attributes(tables["products"]).select("product_id", "supplier")
    sales = (
        distinct_lines(tables["order_items"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    ratings = (
        distinct_reviews(tables["reviews"])
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
    )
    per_supplier = (
        products.join(sales, "product_id", "left")
        .join(ratings, "product_id", "left")
        .groupBy("supplier")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rated").alias("rated"),
        )
    )
    return per_supplier.select(
        "supplier",
        "products",
        F.coalesce("units", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(money("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        half_up_ratio("rating_sum", "rated").alias("average_rating"),
    )


def payment_status_breakdown(tables: Tables) -> DataFrame:
    """Orders, orders with lines and revenue per payment method and status."""
    per_order = (
        distinct_lines(tables["order_items"])
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("revenue"))
    )
    return (
        tables["shop_orders"]
        .select("order_id", "payment_method", "status")
        .join(per_order.withColumn("has_lines", F.lit(1)), "order_id", "left")
        .groupBy("payment_method", "status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("has_lines").alias("orders_with_lines"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "payment_method",
            "status",
            "orders",
            "orders_with_lines",
            F.coalesce(money("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def state_revenue(tables: Tables) -> DataFrame:
    """Buyers, orders and revenue per customer state."""
    states = distinct_customers(tables["customers"], ["customer_id", "state"])
    per_order = (
        distinct_lines(tables["order_items"])
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("spend"))
        .join(tables["shop_orders"].select("order_id", "customer_id"), "order_id")
    )
    per_buyer = (
        per_order.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("spend").alias("spend"))
        .join(states, "customer_id")
    )
    return per_buyer.groupBy("state").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders").cast("long").alias("orders"),
        money(F.sum("spend")).alias("revenue"),
    )


def category_rating_summary(tables: Tables) -> DataFrame:
    """Review counts, valid ratings and their average per product category."""
    categories = product_attributes(tables["products"]).select("product_id", "category")
    valid = F.col("rating").between(1, 5)
    return (
        distinct_reviews(tables["reviews"])
        .select("review_id", "product_id", "rating")
        .join(categories, "product_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(valid).alias("rated"),
            F.count_if(F.col("rating").isNotNull() & ~valid).alias("invalid"),
            F.avg(F.when(valid, F.col("rating"))).alias("average_rating"),
            F.count_if(F.col("rating") == 5).alias("fives"),
        )
        .select(
            "category",
            "reviews",
            "rated",
            "invalid",
            "average_rating",
            F.when(F.col("rated") > 0, F.col("fives") / F.col("rated")).alias("five_star_share"),
        )
    )


def daily_revenue_running_total(tables: Tables) -> DataFrame:
    """Daily revenue with a running total and a trailing seven-day average.

    The windows run over one row per calendar day, a result bounded by the
    date range rather than by the data, so a single ordered partition is
    cheap at any scale.
    """
    daily = (
        order_lines(tables, dated=True)
        .groupBy("order_date")
        .agg(F.sum("subtotal").alias("revenue"))
        .withColumn("day", F.unix_date("order_date"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("day").rangeBetween(-6, 0)
    return daily.select(
        "order_date",
        F.col("revenue").cast("double").alias("revenue"),
        F.sum("revenue").over(running).cast("double").alias("running_revenue"),
        (F.coalesce(F.sum("revenue").over(trailing), F.lit(0)).cast("double") / 7).alias(
            "trailing_7d_avg"
        ),
    )


def days_to_first_order(tables: Tables) -> DataFrame:
    """Days from each customer's registration to their first order."""
    first = (
        tables["shop_orders"]
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    customers = distinct_customers(
        tables["customers"].where(F.col("registration_date").isNotNull())
    ).select("customer_id", "registration_date")
    return customers.join(first, "customer_id").select(
        "customer_id",
        "registration_date",
        "first_order_date",
        F.datediff("first_order_date", "registration_date").alias("days_to_first_order"),
    )


def low_stock_best_sellers(tables: Tables, days: int = 30, cover_days: float = 14.0) -> DataFrame:
    """Products whose sales of the last 31 days would exhaust stock within two weeks."""
    orders = tables["shop_orders"]
    end = orders.agg(F.max("order_date")).scalar()
    recent = orders.where(
        (F.col("order_date") >= F.date_sub(end, days)) & (F.col("order_date") <= end)
    ).select("order_id")
    units = (
        tables["order_items"]
        .select("order_item_id", "order_id", "product_id", "quantity")
        .join(recent, "order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_last_31_days"))
    )
    window_days = days + 1
    return (
        product_attributes(tables["products"])
        .select("product_id", "product_name", "stock_quantity")
        .join(units, "product_id")
        .where(F.col("stock_quantity").isNotNull() & (F.col("units_last_31_days") > 0))
        .withColumn(
            "days_of_cover",
            F.col("stock_quantity").cast("double") * window_days / F.col("units_last_31_days"),
        )
        .where(F.col("days_of_cover") < cover_days)
    )


def repeat_purchase_rate_monthly(tables: Tables) -> DataFrame:
    """Per month, buyers and how many of them had bought in an earlier month."""
    months = (
        tables["shop_orders"]
        .where(F.col("order_date").isNotNull())
        .select("customer_id", month_of("order_date").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_id")
    return (
        months.withColumn("first_month", F.min("month").over(first))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("first_month") < F.col("month")).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def cancellation_rate_by_payment(tables: Tables) -> DataFrame:
    """Share of cancelled orders per payment method."""
    cancelled = F.lower(F.regexp_replace("status", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")) == "cancelled"
    return (
        tables["shop_orders"]
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.coalesce(cancelled, F.lit(False))).alias("cancelled"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))
    )


def customer_360(tables: Tables) -> DataFrame:
    """One profile row per customer: orders, spend, reviews, favourite category."""
    customers = distinct_customers(
        tables["customers"],
        ["customer_id", "first_name", "last_name", "email", "registration_date"],
    ).select("customer_id", full_name().alias("customer_name"), "email", "registration_date")
    orders = tables["shop_orders"].select("order_id", "customer_id", "order_date")
    order_stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    categories = product_attributes(tables["products"]).select("product_id", "category")
    lines = distinct_lines(tables["order_items"]).select(
        "order_item_id", "order_id", "product_id", "subtotal"
    ).join(orders.select("order_id", "customer_id"), "order_id")
    line_stats = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("subtotal").alias("revenue")
    )
    favourite = (
        lines.join(categories.where(F.col("category").isNotNull()), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("subtotal").alias("category_revenue"))
        .groupBy("customer_id")
        .agg(
            F.min_by(
                "category",
                F.struct(
                    F.col("category_revenue").isNull(),
                    -F.col("category_revenue"),
                    F.col("category"),
                ),
            ).alias("favorite_category")
        )
    )
    review_stats = (
        distinct_reviews(tables["reviews"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("average_rating"))
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(line_stats, "customer_id", "left")
        .join(review_stats, "customer_id", "left")
        .join(favourite, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "email",
            "registration_date",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            "first_order_date",
            "last_order_date",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce(money("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
            "average_rating",
            "favorite_category",
        )
    )


def review_word_counts(tables: Tables) -> DataFrame:
    """Occurrences and distinct reviews of each word, per rating."""
    exploded = (
        distinct_reviews(
            tables["reviews"].where(F.col("review_text").isNotNull()),
            ["review_id", "rating", "review_text"],
        ).select("review_id", "rating", F.explode(words("review_text")).alias("word"))
    )
    return (
        exploded.groupBy("rating", "word", "review_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("rating", "word")
        .agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))
    )


def order_lines_enriched(tables: Tables) -> DataFrame:
    """One wide row per order line with its order, customer and product."""
    customers = distinct_customers(
        tables["customers"], ["customer_id", "first_name", "last_name"]
    ).select("customer_id", full_name().alias("customer_name"))
    products = product_attributes(tables["products"]).select(
        "product_id", "product_name", "category"
    )
    return (
        order_lines(tables)
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "subtotal",
            "customer_id",
            "order_date",
            "status",
            "payment_method",
            month_of("order_date").alias("order_month"),
            "customer_name",
            "product_name",
            "category",
        )
    )


# DuckDB SQL stating the results, over views named like the raw tables.

_LINES = "lines AS (SELECT DISTINCT * FROM order_items)"
_PROD = (
    "prod AS (SELECT product_id, min(product_name) AS product_name, min(category) AS category, "
    "min(supplier) AS supplier, min(price) AS price, min(stock_quantity) AS stock_quantity "
    "FROM products GROUP BY product_id)"
)
_CAT_LINES = f"""{_LINES}, {_PROD},
cl AS (SELECT l.*, o.customer_id, o.order_date, date_trunc('month', o.order_date)::DATE AS month,
              p.category
       FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
       JOIN prod p ON p.product_id = l.product_id
       WHERE o.order_date IS NOT NULL)"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {_CAT_LINES}
SELECT month, category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       round(sum(subtotal), 2)::DOUBLE AS revenue
FROM cl GROUP BY month, category
"""

REVENUE_ROLLUP_CATEGORY_MONTH_SQL = f"""
WITH {_CAT_LINES}
SELECT CASE WHEN grouping(category) = 1 THEN 'all'
            WHEN grouping(month) = 1 THEN 'category' ELSE 'category_month' END AS rollup_level,
       category, month, count(DISTINCT order_id) AS orders,
       round(sum(subtotal), 2)::DOUBLE AS revenue
FROM cl GROUP BY ROLLUP (category, month)
"""

CUSTOMER_RFM_SQL = f"""
WITH {_LINES}, cust AS (SELECT DISTINCT customer_id FROM customers),
b AS (SELECT o.customer_id, l.order_id, o.order_date, l.subtotal
      FROM lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN cust USING (customer_id)),
a AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
             sum(subtotal) AS s FROM b GROUP BY customer_id)
SELECT customer_id, last_order_date,
       ((SELECT max(order_date) FROM shop_orders) - last_order_date)::INTEGER AS recency_days,
       frequency, round(s, 2)::DOUBLE AS monetary
FROM a
"""

REGISTRATION_COHORT_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month
           FROM customers WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
m AS (SELECT DISTINCT c.cohort_month, c.customer_id,
             ((year(o.order_date) - year(c.cohort_month)) * 12
               + month(o.order_date) - month(c.cohort_month))::INTEGER AS months_since
      FROM shop_orders o JOIN c USING (customer_id) WHERE o.order_date IS NOT NULL)
SELECT m.cohort_month, m.months_since, s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM m JOIN sizes s USING (cohort_month) WHERE m.months_since >= 0
GROUP BY m.cohort_month, m.months_since, s.cohort_size
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_LINES},
p AS (SELECT order_id, count(*) AS n, sum(quantity) AS u FROM lines GROUP BY order_id),
o AS (SELECT coalesce(p.n, 0)::INTEGER AS lines_per_order, p.u FROM shop_orders s
      LEFT JOIN p USING (order_id))
SELECT lines_per_order, count(*) AS orders, coalesce(sum(u), 0)::BIGINT AS units
FROM o GROUP BY lines_per_order
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_LINES}, {_PROD},
r AS (SELECT p.category, p.product_id, p.product_name, sum(l.subtotal) AS revenue
      FROM lines l JOIN prod p USING (product_id) GROUP BY p.category, p.product_id, p.product_name),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST,
                                   product_id) AS product_rank FROM r)
SELECT category, product_rank::INTEGER AS product_rank, product_id, product_name,
       round(revenue, 2)::DOUBLE AS revenue
FROM k WHERE product_rank <= 10
"""

SUPPLIER_PERFORMANCE_SQL = f"""
WITH {_LINES}, {_PROD}, revs AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT product_id, sum(quantity) AS u, sum(subtotal) AS r FROM lines GROUP BY product_id),
v AS (SELECT product_id, count(*) AS n, sum(rating) AS rs, count(rating) AS rc
      FROM revs GROUP BY product_id),
a AS (SELECT p.supplier, count(*) AS products, sum(s.u) AS u, sum(s.r) AS r, sum(v.n) AS n,
             sum(v.rs) AS rs, sum(v.rc) AS rc
      FROM prod p LEFT JOIN s USING (product_id) LEFT JOIN v USING (product_id)
      GROUP BY p.supplier)
SELECT supplier, products, coalesce(u, 0)::BIGINT AS units_sold,
       coalesce(round(r, 2)::DOUBLE, 0.0) AS revenue, coalesce(n, 0)::BIGINT AS review_count,
       CASE WHEN rc > 0 THEN (sign(rs) * ((2 * abs(rs) * 100 + rc) // (2 * rc)))::DOUBLE / 100 END
         AS average_rating
FROM a
"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
WITH {_LINES}, p AS (SELECT order_id, sum(subtotal) AS r FROM lines GROUP BY order_id)
SELECT o.payment_method, o.status, count(*) AS orders, count(p.order_id) AS orders_with_lines,
       coalesce(round(sum(p.r), 2)::DOUBLE, 0.0) AS revenue
FROM shop_orders o LEFT JOIN p USING (order_id)
GROUP BY o.payment_method, o.status
"""

STATE_REVENUE_SQL = f"""
WITH {_LINES}, cust AS (SELECT DISTINCT customer_id, state FROM customers)
SELECT c.state, count(DISTINCT c.customer_id) AS buyers, count(DISTINCT l.order_id) AS orders,
       round(sum(l.subtotal), 2)::DOUBLE AS revenue
FROM lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN cust c ON c.customer_id = o.customer_id
GROUP BY c.state
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH {_PROD}, revs AS (SELECT DISTINCT * FROM reviews)
SELECT p.category, count(*) AS reviews, count_if(r.rating BETWEEN 1 AND 5) AS rated,
       count_if(r.rating IS NOT NULL AND NOT (r.rating BETWEEN 1 AND 5)) AS invalid,
       avg(CASE WHEN r.rating BETWEEN 1 AND 5 THEN r.rating END) AS average_rating,
       CASE WHEN count_if(r.rating BETWEEN 1 AND 5) > 0
            THEN count_if(r.rating = 5) / count_if(r.rating BETWEEN 1 AND 5) END AS five_star_share
FROM revs r JOIN prod p USING (product_id)
GROUP BY p.category
"""

DAYS_TO_FIRST_ORDER_SQL = """
WITH c AS (SELECT DISTINCT customer_id, registration_date FROM customers
           WHERE registration_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM shop_orders
      WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, registration_date, first_order_date,
       (first_order_date - registration_date)::INTEGER AS days_to_first_order
FROM c JOIN f USING (customer_id)
"""

LOW_STOCK_BEST_SELLERS_SQL = f"""
WITH {_LINES}, {_PROD},
w AS (SELECT order_id FROM shop_orders
      WHERE order_date BETWEEN (SELECT max(order_date) FROM shop_orders) - 30
                           AND (SELECT max(order_date) FROM shop_orders)),
u AS (SELECT product_id, sum(quantity) AS units FROM lines JOIN w USING (order_id)
      GROUP BY product_id)
SELECT p.product_id, p.product_name, p.stock_quantity, u.units AS units_last_31_days,
       p.stock_quantity::DOUBLE * 31 / u.units AS days_of_cover
FROM prod p JOIN u USING (product_id)
WHERE p.stock_quantity IS NOT NULL AND u.units > 0
  AND p.stock_quantity::DOUBLE * 31 / u.units < 14
"""

REPEAT_PURCHASE_RATE_MONTHLY_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY customer_id)
SELECT month, count(*) AS buyers, count_if(first_month < month) AS repeat_buyers,
       count_if(first_month < month) / count(*) AS repeat_rate
FROM m JOIN f USING (customer_id) GROUP BY month
"""

CANCELLATION_RATE_BY_PAYMENT_SQL = """
SELECT payment_method, count(*) AS orders,
       count_if(coalesce(lower(trim(status)) = 'cancelled', false)) AS cancelled,
       count_if(coalesce(lower(trim(status)) = 'cancelled', false)) / count(*) AS cancel_rate
FROM shop_orders GROUP BY payment_method
"""

CUSTOMER_360_SQL = f"""
WITH {_LINES}, {_PROD}, cust AS (SELECT DISTINCT * FROM customers),
revs AS (SELECT DISTINCT * FROM reviews),
os AS (SELECT customer_id, count(*) AS n, min(order_date) AS f, max(order_date) AS l
       FROM shop_orders GROUP BY customer_id),
cl AS (SELECT o.customer_id, l.order_item_id, l.subtotal, p.category
       FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
       LEFT JOIN prod p ON p.product_id = l.product_id),
ls AS (SELECT customer_id, count(*) AS n, sum(subtotal) AS r FROM cl GROUP BY customer_id),
cr AS (SELECT customer_id, category, sum(subtotal) AS r FROM cl WHERE category IS NOT NULL
       GROUP BY customer_id, category),
fav AS (SELECT customer_id, category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id
                                       ORDER BY r DESC NULLS LAST, category) AS k FROM cr)
        WHERE k = 1),
rs AS (SELECT customer_id, count(*) AS n, avg(rating) AS a FROM revs GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       c.registration_date, coalesce(os.n, 0)::BIGINT AS orders, os.f AS first_order_date,
       os.l AS last_order_date, coalesce(ls.n, 0)::BIGINT AS lines,
       coalesce(round(ls.r, 2)::DOUBLE, 0.0) AS revenue, coalesce(rs.n, 0)::BIGINT AS reviews,
       rs.a AS average_rating, fav.category AS favorite_category
FROM cust c LEFT JOIN os USING (customer_id) LEFT JOIN ls USING (customer_id)
LEFT JOIN rs USING (customer_id) LEFT JOIN fav USING (customer_id)
"""

ORDER_LINES_ENRICHED_SQL = f"""
WITH {_LINES}, {_PROD}, cust AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers)
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.subtotal,
       o.customer_id, o.order_date, o.status, o.payment_method,
       date_trunc('month', o.order_date)::DATE AS order_month,
       c.first_name || ' ' || c.last_name AS customer_name, p.product_name, p.category
FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN cust c ON c.customer_id = o.customer_id
LEFT JOIN prod p ON p.product_id = l.product_id
"""
