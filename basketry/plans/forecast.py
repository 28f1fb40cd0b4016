"""How many units of each product will sell next, from its share of all recent sales.

Most products sell too little for a trend of their own. So the trend is that of all
sales together, and a product is told by its share of them, averaged over six
periods of four weeks. The fewer lines a product has, the more its share is drawn
towards the average of its category.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import canonical_category
from basketry.operators.keys import distinct_lines, product_attributes

PERIOD_DAYS = 28
PERIODS = 6
CATEGORY_LINES = 5.0  # a category's average weighs as much as so many lines of the product
MOST_GROWTH = 2.0  # from one period to the next


def product_demand_forecast(tables: Mapping[str, DataFrame], cutoff: datetime.date | None = None) -> DataFrame:
    """(product_id, forecast_units) over the 28 days after ``cutoff``, for every product.

    Only orders dated on or before ``cutoff`` count, whatever their status; by
    default it lies 28 days before the latest order. Without any sales in the
    four weeks up to ``cutoff`` all forecasts are 0.
    """
    orders = tables["shop_orders"].where(F.col("order_date").isNotNull())
    if cutoff is None:
        latest = orders.agg(F.max("order_date")).first()[0]
        cutoff = (latest or datetime.date(1970, 1, 1)) - datetime.timedelta(days=PERIOD_DAYS)
    age = F.datediff(F.lit(cutoff), "order_date")
    recent = orders.where((age >= 0) & (age < PERIODS * PERIOD_DAYS)).select("order_id", F.floor(age / PERIOD_DAYS).cast("int").alias("period"))
    lines = distinct_lines(tables["order_items"], ["order_item_id", "order_id", "product_id", "quantity"])
    sold = lines.join(recent, "order_id").groupBy("product_id", "period").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    totals = {r.period: r.units for r in sold.groupBy("period").agg(F.sum("units").alias("units")).collect() if (r.units or 0) > 0}  # six at most
    now, before = totals.get(0, 0), totals.get(1, 0)
    growth = min(max(now / before, 1 / MOST_GROWTH), MOST_GROWTH) if before else 1.0

    total_of = F.coalesce(*[F.when(F.col("period") == period, F.lit(float(total))) for period, total in totals.items()], F.lit(None).cast("double"))
    own = sold.groupBy("product_id").agg((F.sum(F.col("units") / total_of) / max(1, len(totals))).alias("share"), F.sum("lines").alias("lines"))
    products = product_attributes(tables["products"]).select("product_id", F.coalesce(canonical_category("category"), F.lit("")).alias("category"))
    shares = products.join(own, "product_id", "left").select(
        "product_id", "category", F.coalesce("share", F.lit(0.0)).alias("share"), F.coalesce("lines", F.lit(0)).alias("lines")
    )
    usual = shares.groupBy("category").agg(F.avg("share").alias("usual"))
    weight = F.col("lines") / (F.col("lines") + CATEGORY_LINES)
    expected = now * growth * (weight * F.col("share") + (1 - weight) * F.col("usual"))
    return shares.join(usual, "category").select("product_id", F.greatest(expected, F.lit(0.0)).alias("forecast_units"))
