"""Retail order analytics on Spark.

Generate, validate, load and report on customers, products, orders,
order lines, reviews and order status events, with DataFrame plans that
scale from a laptop to a cluster.
"""

__version__ = "0.1.0"
