"""Caller-supplied Spark SQL over the raw tables, with positional parameters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.tables import Tables

# Orders and line revenue per status since a given date (one ``?`` parameter).
ORDERS_SINCE_SQL = """
SELECT o.status, count(DISTINCT o.order_id) AS orders, sum(l.subtotal) AS revenue
FROM shop_orders o
JOIN (SELECT DISTINCT * FROM order_items) l ON l.order_id = o.order_id
WHERE o.order_date >= ?
GROUP BY o.status
"""


def run_sql(
    spark: SparkSession, tables: Tables, sql: str, args: Sequence[Any] | None = None
) -> DataFrame:
    """Register the raw tables as views and run ``sql``, binding ``?`` to ``args``.

    Parameters are bound as literals by Spark's parser, never spliced into
    the text, so values cannot change the statement.
    """
    tables.register_views()
    return spark.sql(sql, args=list(args) if args else None)
