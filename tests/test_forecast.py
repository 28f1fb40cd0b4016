"""Demand forecasts against what was really sold, and on rows built here."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from basketry.plans.forecast import product_demand_forecast
from basketry.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS
from basketry.sources.tables import Tables, read_tables


def sold_between(tables, first: datetime.date, last: datetime.date) -> dict:
    orders = tables["shop_orders"].where(F.col("order_date").between(first, last)).select("order_id")
    lines = tables["order_items"].dropDuplicates(["order_item_id"]).join(orders, "order_id")
    return {r[0]: r[1] or 0 for r in lines.groupBy("product_id").agg(F.sum("quantity")).collect()}


def test_forecast_beats_repeating_the_last_four_weeks(spark, sf001):
    tables = read_tables(spark, sf001)
    latest = tables["shop_orders"].agg(F.max("order_date")).first()[0]
    cutoff = latest - datetime.timedelta(days=28)
    forecast = {r[0]: r[1] for r in product_demand_forecast(tables).collect()}
    assert forecast.keys() == {r[0] for r in tables["products"].select("product_id").distinct().collect()}
    assert all(math.isfinite(units) and units >= 0 for units in forecast.values())
    real = sold_between(tables, cutoff + datetime.timedelta(days=1), latest)
    before = sold_between(tables, cutoff - datetime.timedelta(days=27), cutoff)
    error, plain = (sum(abs(guess.get(p, 0) - real.get(p, 0)) for p in forecast) for guess in (forecast, before))
    assert error <= 0.8 * plain
    blind = tables.with_frames(shop_orders=tables["shop_orders"].where(F.col("order_date") <= cutoff))
    again = {r[0]: r[1] for r in product_demand_forecast(blind, cutoff).collect()}
    assert again == pytest.approx(forecast)


# Orders and products made up for the test.
def made_tables(spark, days_and_units: list[tuple[int, int | None]]) -> Tables:
    day = datetime.date(2024, 6, 1)
    orders = [(i, 1, day - datetime.timedelta(days=d), None, None, None) for i, (d, _) in enumerate(days_and_units)]
    items = [(i, i, 1, units, None, None) for i, (_, units) in enumerate(days_and_units)]
    products = [(p, None, "Books" if p < 3 else None, None, None, None, None, day) for p in (1, 2, 3, 3)]
    return Tables(
        spark,
        frames={
            "shop_orders": spark.createDataFrame(orders, ORDERS),
            "order_items": spark.createDataFrame(items + items[:1], ORDER_ITEMS),
            "products": spark.createDataFrame(products, PRODUCTS),
        },
    )


def test_shares_growth_and_products_without_sales(spark):
    day = datetime.date(2024, 6, 1)
    found = dict(map(tuple, product_demand_forecast(made_tables(spark, [(0, 9), (27, None), (28, 6), (300, 99)]), day).collect()))
    weight = 3 / (3 + 5)  # three lines; the category has another product without any
    assert found == pytest.approx({1: 9 * 1.5 * (weight + (1 - weight) / 2), 2: 9 * 1.5 / 2, 3: 0})


@pytest.mark.parametrize("sales", [[], [(40, 5)], [(0, None)], [(0, -4)]])
def test_without_recent_sales_nothing_is_expected(spark, sales):
    found = dict(map(tuple, product_demand_forecast(made_tables(spark, sales), datetime.date(2024, 6, 1)).collect()))
    assert found == {1: 0, 2: 0, 3: 0}
