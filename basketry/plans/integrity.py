"""Integrity checks: the warehouse's key, uniqueness, NOT NULL, foreign key
and range rules, run as distributed queries that return the offenders.

Parquet tables cannot enforce constraints, so the rules are checked as
data-quality queries. Each check reads only the columns it needs; rows are
counted as stored, so an exact repeated row violates a primary key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.keys import distinct_reviews
from basketry.sources.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RANGE_CHECKS,
    RAW_NAME,
    REQUIRED_COLUMNS,
)

Tables = Mapping[str, DataFrame]

AUDIT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(tables: Tables) -> DataFrame:
    """Key values that are null or occur in more than one row, per table."""
    found = []
    for table, key in PRIMARY_KEYS.items():
        raw = RAW_NAME[table]
        counts = tables[raw].groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        found.append(
            counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
                F.lit(raw).alias("table_name"),
                F.col(key).cast("long").alias("key_value"),
                "occurrences",
            )
        )
    return union_all(found)


def check_unique_email(tables: Tables) -> DataFrame:
    """Emails, compared exactly, held by two or more distinct customer ids."""
    holders = (
        tables["customers"]
        .where(F.col("email").isNotNull())
        .select("email", "customer_id")
        .distinct()
    )
    return (
        holders.groupBy("email")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= 2)
    )


def _required_by_table() -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for table, column in REQUIRED_COLUMNS:
        grouped.setdefault(table, []).append(column)
    return grouped


def null_counts(frame: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Null rows per column of one table, from a single scan."""
    totals = frame.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return totals.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"
    )


def check_not_null(tables: Tables) -> DataFrame:
    """Null rows in each of the 15 required non-key columns, zeros included."""
    return union_all(
        [
            null_counts(tables[RAW_NAME[table]], RAW_NAME[table], columns)
            for table, columns in _required_by_table().items()
        ]
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    parents = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def check_foreign_key(tables: Tables) -> DataFrame:
    """Orphan rows and distinct orphan values on the five relationships."""
    found = []
    for table, column, parent_table, parent_column in FOREIGN_KEYS:
        child_raw, parent_raw = RAW_NAME[table], RAW_NAME[parent_table]
        lost = orphans(tables[child_raw].select(column), column, tables[parent_raw], parent_column)
        found.append(
            lost.agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.count_distinct(column).alias("orphan_keys"),
            ).select(
                F.lit(child_raw).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(parent_raw).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    return union_all(found)


def check_rating_range(tables: Tables) -> DataFrame:
    """Reviews whose non-null rating lies outside 1 to 5."""
    bad = tables["reviews"].where(
        F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)
    )
    return distinct_reviews(bad).select("review_id", "product_id", "customer_id", "rating")


# Tables counted by table_row_counts and profiled by column_profile.
COUNTED_TABLES = ["customers", "products", "shop_orders", "order_items", "reviews", "order_updates"]


def table_row_counts(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """Rows of each table as stored, repeats included."""
    return union_all(
        [
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in names or COUNTED_TABLES
        ]
    )


def _short_value(column: str) -> Column:
    """A cell as text that is equal for equal values, at most 64 characters long."""
    text = F.col(column).cast("string")
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))


def unpivot_values(frame: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, value as text, is_blank) for every cell; long texts as digests."""
    string_columns = {f.name for f in frame.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    _short_value(c).alias("value"),
                    (F.col(c).rlike(r"^[\s\p{Z}]*$") if c in string_columns else F.lit(False)).alias("is_blank"),
                )
                for c in frame.columns
            ]
        )
    ).alias("cell")
    return frame.select(F.lit(table_name).alias("table_name"), cells).select("table_name", "cell.*")


def column_profile(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """Rows, nulls, exact distinct values and blanks for every column of every table.

    All tables are unpivoted into (table, column, value) cells and grouped
    together: one shuffle finds the distinct values of every column (its
    partial aggregate collapses repeated values within each task) and a
    second, over one row per distinct value, totals them per column. The
    columns of an empty table are listed with zeros.
    """
    names = names or COUNTED_TABLES
    cells = union_all([unpivot_values(tables[name], name) for name in names])
    listed = ",".join(f"{name}.{column}" for name in names for column in tables[name].columns)
    columns = cells.sparkSession.range(1).select(F.explode(F.split(F.lit(listed), ",")).alias("c")).select(
        F.split_part("c", F.lit("."), F.lit(1)).alias("table_name"), F.split_part("c", F.lit("."), F.lit(2)).alias("column_name")
    )
    values = cells.groupBy("table_name", "column_name", "value", "is_blank").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = values.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("is_blank"), F.col("n"))), F.lit(0)).cast("long").alias("blank_count"),
    )
    counts = ["row_count", "null_count", "distinct_count", "blank_count"]
    return columns.join(totals, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def exact_row_counts(source: DataFrame, deduplicated: DataFrame, table_name: str) -> DataFrame:
    """rows_in, rows_out and removed for one table and its deduplicated copy."""
    rows_in = source.agg(F.count(F.lit(1)).alias("rows_in")).select(
        F.lit(table_name).alias("table_name"), "rows_in"
    )
    rows_out = deduplicated.agg(F.count(F.lit(1)).alias("rows_out")).select(
        F.lit(table_name).alias("table_name"), "rows_out"
    )
    return rows_in.join(rows_out, "table_name").select(
        "table_name", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed")
    )


# The 27 rules as one audit: (table_name, rule, column_name, violations).


def audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every warehouse rule over tables keyed by warehouse name.

    Primary key and unique rules count rows whose value is null (keys only)
    or occurs in more than one row; NOT NULL counts null rows; foreign keys
    count child rows whose non-null reference has no parent row; the range
    rule counts non-null values outside the bounds.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        counts = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counts.agg(
                F.coalesce(
                    F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)
                ).cast("long").alias("violations")
            ).select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.lit(key).alias("column_name"),
                "violations",
            )
        )
    emails = (
        tables["customers"].where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    )
    parts.append(
        emails.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")
        ).select(
            F.lit("customers").alias("table_name"),
            F.lit("unique").alias("rule"),
            F.lit("email").alias("column_name"),
            "violations",
        )
    )
    for table, columns in _required_by_table().items():
        parts.append(
            null_counts(tables[table], table, columns).select(
                "table_name",
                F.lit("not_null").alias("rule"),
                "column_name",
                F.col("null_rows").alias("violations"),
            )
        )
    for table, column, parent_table, parent_column in FOREIGN_KEYS:
        lost = orphans(tables[table].select(column), column, tables[parent_table], parent_column)
        parts.append(
            lost.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(table).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(column).alias("column_name"),
                "violations",
            )
        )
    for table, column, low, high in RANGE_CHECKS:
        parts.append(
            tables[table]
            .agg(
                F.count_if(F.col(column).isNotNull() & ~F.col(column).between(low, high)).alias(
                    "violations"
                )
            )
            .select(
                F.lit(table).alias("table_name"),
                F.lit("range").alias("rule"),
                F.lit(column).alias("column_name"),
                "violations",
            )
        )
    return union_all(parts)


CHECK_PRIMARY_KEY_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS occurrences
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products', product_id, count(*) FROM products GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'shop_orders', order_id, count(*) FROM shop_orders GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_items', order_item_id, count(*) FROM order_items GROUP BY order_item_id
HAVING order_item_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'reviews', review_id, count(*) FROM reviews GROUP BY review_id
HAVING review_id IS NULL OR count(*) > 1
"""

CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, count(DISTINCT customer_id) AS customers
FROM customers WHERE email IS NOT NULL
GROUP BY email HAVING count(DISTINCT customer_id) >= 2
"""

CHECK_NOT_NULL_SQL = """
SELECT 'customers' AS table_name, 'first_name' AS column_name, count_if(first_name IS NULL) AS null_rows FROM customers
UNION ALL SELECT 'customers', 'last_name', count_if(last_name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'email', count_if(email IS NULL) FROM customers
UNION ALL SELECT 'products', 'product_name', count_if(product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'category', count_if(category IS NULL) FROM products
UNION ALL SELECT 'products', 'price', count_if(price IS NULL) FROM products
UNION ALL SELECT 'shop_orders', 'customer_id', count_if(customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_date', count_if(order_date IS NULL) FROM shop_orders
UNION ALL SELECT 'order_items', 'order_id', count_if(order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', count_if(product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'quantity', count_if(quantity IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'unit_price', count_if(unit_price IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'subtotal', count_if(subtotal IS NULL) FROM order_items
UNION ALL SELECT 'reviews', 'product_id', count_if(product_id IS NULL) FROM reviews
UNION ALL SELECT 'reviews', 'customer_id', count_if(customer_id IS NULL) FROM reviews
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys
FROM shop_orders c WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'order_items', 'order_id', 'shop_orders', count(*), count(DISTINCT order_id)
FROM order_items c WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_items', 'product_id', 'products', count(*), count(DISTINCT product_id)
FROM order_items c WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'reviews', 'product_id', 'products', count(*), count(DISTINCT product_id)
FROM reviews c WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'reviews', 'customer_id', 'customers', count(*), count(DISTINCT customer_id)
FROM reviews c WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
"""

CHECK_RATING_RANGE_SQL = """
SELECT DISTINCT review_id, product_id, customer_id, rating
FROM reviews WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'order_updates', count(*) FROM order_updates
"""
