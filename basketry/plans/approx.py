"""Approximate aggregates: distinct buyers, order value quantiles, hot products.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch per group, so the shuffle carries sketches, not
customer ids, and a sketch counts small groups exactly (it keeps the
hashed ids themselves until the group grows large). Quantiles use
``percentile_approx``, whose rank error is 1/accuracy of the group size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.keys import distinct_lines, product_attributes

Tables = Mapping[str, DataFrame]

# log2 of the number of HLL buckets: 2**14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct(column: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_distinct_buyers_per_category(tables: Tables) -> DataFrame:
    """Estimated distinct buying customers per product category."""
    categories = product_attributes(tables["products"]).select("product_id", "category")
    orders = tables["shop_orders"].select("order_id", "customer_id")
    return (
        tables["order_items"]
        .select("order_id", "product_id")
        .join(orders, "order_id")
        .join(categories, "product_id")
        .groupBy("category")
        .agg(approx_distinct("customer_id").alias("buyers"))
    )


def approx_daily_active_buyers(tables: Tables) -> DataFrame:
    """Estimated distinct customers placing orders on each day."""
    return (
        tables["shop_orders"]
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(approx_distinct("customer_id").alias("buyers"))
    )


def approx_order_value_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per payment method."""
    values = (
        distinct_lines(tables["order_items"])
        .where(F.col("subtotal").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("order_value"))
        .join(tables["shop_orders"].select("order_id", "payment_method"), "order_id")
    )
    quantiles = F.percentile_approx(
        F.col("order_value").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        values.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("q"))
        .select(
            "payment_method",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_hot_products(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their line counts.

    Counting lines per product is a partial-aggregated group-by whose
    output has one row per product, so the exact counts cost no more than
    a sketch would; only products above the share are returned.
    """
    lines = distinct_lines(tables["order_items"].where(F.col("product_id").isNotNull()))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("estimated_lines"))
        .where(F.col("estimated_lines") >= total * F.lit(min_share))
    )
