"""One row per key for the raw tables.

The raw extracts repeat some rows. Where the tables promise that rows
sharing a key are exact copies (customers, order lines, reviews, order
events), one row per key is the whole row. Products are different: a
re-listed product id carries several distinct rows, so its attributes are
resolved by a rule (the smallest value, in binary order).

Without ``columns`` the dedupe groups by the key and keeps the first value
of each other column; Catalyst drops the columns a query never reads, so
the shuffle carries only those. With ``columns`` (which must include the
key) the projection is deduplicated as a whole: copies project to equal
rows, and grouping on all columns stays a hash aggregate even for text,
where keeping a first value of a string would fall back to sorting.
Either way the partial aggregate drops copies within a task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_per_key(frame: DataFrame, key: str, columns: list[str] | None) -> DataFrame:
    if columns:
        if key not in columns:
            raise ValueError(f"columns must include the key {key}")
        return frame.select(*columns).distinct()
    return frame.dropDuplicates([key])


def distinct_lines(order_items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order lines, each order_item_id once."""
    return _one_per_key(order_items, "order_item_id", columns)


def distinct_customers(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Customers, each customer_id once."""
    return _one_per_key(customers, "customer_id", columns)


def distinct_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reviews, each review_id once."""
    return _one_per_key(reviews, "review_id", columns)


def distinct_updates(order_updates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order status events, each update_id once."""
    return _one_per_key(order_updates, "update_id", columns)


def product_attributes(products: DataFrame) -> DataFrame:
    """One row per product_id with its resolved attributes.

    Name, category and supplier are the smallest non-null values among the
    product's rows; price and stock are the smallest non-null values too.
    """
    return products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.min("category").alias("category"),
        F.min("supplier").alias("supplier"),
        F.min("price").alias("price"),
        F.min("stock_quantity").alias("stock_quantity"),
    )
