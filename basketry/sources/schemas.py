"""Declared schemas and integrity rules of the five warehouse tables.

The raw extracts arrive as ``customers``, ``products``, ``shop_orders``,
``order_items``, ``reviews`` and the ``order_updates`` change feed. In the
warehouse the order table is called ``orders``; ``RAW_NAME`` maps it back.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("total_amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("subtotal", MONEY),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
)

ORDER_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
    ]
)

# Warehouse tables in load order (parents first) with their declared schemas.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "reviews": REVIEWS,
}

# Raw extract that feeds each warehouse table.
RAW_NAME = {
    "customers": "customers",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
    "reviews": "reviews",
}

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "reviews": REVIEWS,
    "order_updates": ORDER_UPDATES,
}

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "reviews": "review_id",
}

# The 15 NOT NULL columns besides the keys, in declaration order.
REQUIRED_COLUMNS = [
    ("customers", "first_name"),
    ("customers", "last_name"),
    ("customers", "email"),
    ("products", "product_name"),
    ("products", "category"),
    ("products", "price"),
    ("orders", "customer_id"),
    ("orders", "order_date"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "quantity"),
    ("order_items", "unit_price"),
    ("order_items", "subtotal"),
    ("reviews", "product_id"),
    ("reviews", "customer_id"),
]

# The single UNIQUE column.
UNIQUE_COLUMNS = [("customers", "email")]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
]

# Range checks: (table, column, low, high), bounds inclusive; NULL passes.
RANGE_CHECKS = [("reviews", "rating", 1, 5)]

# The five canonical product categories.
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Sports", "Books"]

# The five order statuses of the order lifecycle.
STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]

# The four payment methods.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Cash on Delivery"]


def is_required(table: str, column: str) -> bool:
    """True for a table's primary key and its NOT NULL columns."""
    return PRIMARY_KEYS.get(table) == column or (table, column) in REQUIRED_COLUMNS
