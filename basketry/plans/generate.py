"""Synthetic retail data generated as Spark jobs.

Tables are built from ``spark.range`` and joins, never from Python loops,
so any row count is generated in parallel. Every random value is a hash of
(seed, field, row id) (see ``basketry.functions.draws``), so the same seed
and inputs give identical rows at any partition count.

Drawing "a random existing customer" from ids with gaps uses a dense
numbering of the distinct ids (``dense_index``) and an equi-join on a
drawn index, which picks every member with equal probability.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.draws import (
    choice,
    date_literal,
    draw_bits,
    uniform_date,
    uniform_index,
    uniform_int,
    uniform_price,
)
from basketry.operators.dense_index import dense_index
from basketry.operators.keys import distinct_lines
from basketry.operators.sampling import draw_rows
from basketry.sources.csv_io import write_csv
from basketry.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENT_METHODS,
    PRODUCTS,
    REVIEWS,
    STATUSES,
)

Tables = Mapping[str, DataFrame]

# Generated dates fall in this range.
START_DATE = datetime.date(2023, 1, 1)
END_DATE = datetime.date(2024, 11, 30)

DEFAULT_SEED = 42

# Word lists for generated text, invented for this generator.
FIRST_NAMES = [
    "Ada", "Bruno", "Celia", "Dario", "Elif", "Farah", "Goran", "Hana", "Ivo", "Jonas",
    "Kira", "Lior", "Mara", "Nils", "Odile", "Pavel", "Quinn", "Rosa", "Sami", "Tove",
    "Umar", "Vera", "Wren", "Yusuf",
]
LAST_NAMES = [
    "Abbott", "Brennan", "Castillo", "Dunmore", "Ekwueme", "Fairbanks", "Galloway",
    "Holloway", "Ingram", "Jovanovic", "Kowalski", "Lindqvist", "Marchetti", "Nakamura",
    "Okafor", "Pemberton", "Quintero", "Rasmussen", "Sorensen", "Thackeray", "Underwood",
    "Valdez", "Whitlock", "Yamada",
]
STREETS = ["Oak Street", "Mill Road", "Harbor Way", "Elm Avenue", "Ridge Lane", "Kings Court"]
CITIES = ["Ashford", "Brookvale", "Clearwater", "Dunmere", "Eastleigh", "Fairhaven", "Glenrock"]
STATES = ["Arden", "Belmont", "Calder", "Dorset", "Everly"]
COUNTRIES = ["United States", "Canada", "Mexico"]
SUPPLIERS = ["Northwind Supply", "Bluehill Trading", "Crescent Goods", "Summit Wholesale"]
PRODUCT_ADJECTIVES = ["Classic", "Compact", "Deluxe", "Eco", "Portable", "Smart", "Vintage"]
PRODUCT_NOUNS = {
    "Electronics": ["Speaker", "Headphones", "Charger", "Camera", "Keyboard"],
    "Clothing": ["Jacket", "Sweater", "Scarf", "Sneakers", "Shirt"],
    "Home & Garden": ["Lamp", "Planter", "Blanket", "Kettle", "Rug"],
    "Sports": ["Yoga Mat", "Dumbbell", "Tennis Racket", "Water Bottle", "Helmet"],
    "Books": ["Cookbook", "Novel", "Atlas", "Field Guide", "Poetry Collection"],
}
DESCRIPTION_WORDS = ["durable", "light", "everyday", "gift", "quality", "simple", "bright", "soft"]
REVIEW_WORDS_GOOD = ["great", "love", "excellent", "sturdy", "fast", "perfect", "recommend"]
REVIEW_WORDS_BAD = ["broken", "poor", "cheap", "late", "flimsy", "disappointing", "returned"]
REVIEW_WORDS_NEUTRAL = ["the", "it", "was", "delivery", "size", "color", "box", "price"]


def _words(seed: int, field: str, row_id: str, words: list[str], low: int, high: int) -> F.Column:
    """A phrase of low..high words drawn from ``words``."""
    count = uniform_int(seed, f"{field}_len", row_id, low, high)
    pool = F.array(*[F.lit(w) for w in words])
    picks = F.transform(
        F.sequence(F.lit(1), count),
        lambda i: F.element_at(
            pool, (F.pmod(draw_bits(seed, field, F.col(row_id), i), F.lit(len(words))) + 1).cast("int")
        ),
    )
    return F.array_join(picks, " ")


def _sentence_case(text: F.Column) -> F.Column:
    """Upper-case the first letter only."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30))


def generate_customers(spark: SparkSession, n: int = 1_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """n customers with ids 1..n, unique emails and registration dates."""
    rows = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    first = choice(seed, "first_name", "customer_id", FIRST_NAMES)
    last = choice(seed, "last_name", "customer_id", LAST_NAMES)
    return rows.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("customer_id").cast("string"),
                 F.lit("@example.com")).alias("email"),
        F.format_string(
            "+1-%03d-555-%04d",
            uniform_int(seed, "area", "customer_id", 200, 999),
            uniform_int(seed, "line", "customer_id", 0, 9999),
        ).alias("phone"),
        F.concat(uniform_int(seed, "house", "customer_id", 1, 9999).cast("string"), F.lit(" "),
                 choice(seed, "street", "customer_id", STREETS)).alias("address"),
        choice(seed, "city", "customer_id", CITIES).alias("city"),
        choice(seed, "state", "customer_id", STATES).alias("state"),
        F.format_string("%05d", uniform_int(seed, "zip", "customer_id", 501, 99950)).alias("zip_code"),
        choice(seed, "country", "customer_id", COUNTRIES).alias("country"),
        uniform_date(seed, "registration_date", "customer_id", date_literal(START_DATE),
                     date_literal(END_DATE)).alias("registration_date"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMERS.fields])


def generate_products(spark: SparkSession, n: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """n products with ids 1..n, prices 5.00 to 500.00 and one of five categories."""
    rows = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    category = choice(seed, "category", "product_id", CATEGORIES)
    nouns = F.create_map(
        *[item for c in CATEGORIES for item in (F.lit(c), F.array(*[F.lit(x) for x in PRODUCT_NOUNS[c]]))]
    )
    noun = F.element_at(
        F.element_at(nouns, category),
        (uniform_index(seed, "noun", "product_id", 5) + 1).cast("int"),
    )
    return rows.select(
        "product_id",
        F.concat_ws(" ", choice(seed, "adjective", "product_id", PRODUCT_ADJECTIVES), noun).alias(
            "product_name"
        ),
        category.alias("category"),
        F.concat(_sentence_case(_words(seed, "description", "product_id", DESCRIPTION_WORDS, 4, 12)),
                 F.lit(".")).alias("description"),
        uniform_price(seed, "price", "product_id", "5.00", "500.00").alias("price"),
        uniform_int(seed, "stock", "product_id", 0, 1000).alias("stock_quantity"),
        choice(seed, "supplier", "product_id", SUPPLIERS).alias("supplier"),
        uniform_date(seed, "created_date", "product_id", date_literal(START_DATE),
                     date_literal(END_DATE)).alias("created_date"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTS.fields])


def generate_orders(customers: DataFrame, n: int = 2_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """n orders for customers drawn uniformly with replacement.

    Each order is dated uniformly between its customer's registration and
    the end date (the whole date range when the registration is unknown or
    later), with a status and payment method, and a total of 0.00 until
    line totals are rolled up.
    """
    spark = customers.sparkSession
    members, count = dense_index(
        customers.groupBy("customer_id").agg(F.min("registration_date").alias("registration_date")),
        "customer_id",
        "customer_idx",
    )
    if n <= 0 or count == 0:
        return spark.createDataFrame([], ORDERS)
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        uniform_index(seed, "customer", "id", count).alias("customer_idx"),
    )
    start = date_literal(START_DATE)
    end = date_literal(END_DATE)
    registered = F.col("registration_date")
    first_day = F.when(registered.isNotNull() & (registered <= end), registered).otherwise(start)
    return (
        draws.join(members, "customer_idx")
        .select(
            "order_id",
            "customer_id",
            uniform_date(seed, "order_date", "order_id", first_day, end).alias("order_date"),
            F.lit(0).cast("decimal(18,2)").alias("total_amount"),
            choice(seed, "status", "order_id", STATUSES).alias("status"),
            choice(seed, "payment_method", "order_id", PAYMENT_METHODS).alias("payment_method"),
        )
        .select(*[F.col(f.name).cast(f.dataType) for f in ORDERS.fields])
    )


def generate_order_items(
    orders: DataFrame, products: DataFrame, n: int = 5_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """max(n, orders) order lines: one per order, the rest on random orders.

    Products are drawn uniformly from ids with a price; the unit price is
    the product's (smallest) price and the subtotal is quantity times unit
    price. Products may repeat within an order.
    """
    spark = orders.sparkSession
    order_ids, order_count = dense_index(orders.select("order_id").distinct(), "order_id", "order_idx")
    catalog, product_count = dense_index(
        products.where(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.min("price").alias("unit_price")),
        "product_id",
        "product_idx",
    )
    total = max(n, order_count)
    if total <= 0 or order_count == 0 or product_count == 0:
        return spark.createDataFrame([], ORDER_ITEMS)
    lines = spark.range(1, total + 1).select(
        F.col("id").alias("order_item_id"),
        F.when(F.col("id") <= order_count, F.col("id") - 1)
        .otherwise(uniform_index(seed, "order", "id", order_count))
        .alias("order_idx"),
        uniform_index(seed, "product", "id", product_count).alias("product_idx"),
        uniform_int(seed, "quantity", "id", 1, 5).alias("quantity"),
    )
    return (
        lines.join(order_ids, "order_idx")
        .join(catalog, "product_idx")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)").alias("subtotal"),
        )
        .select(*[F.col(f.name).cast(f.dataType) for f in ORDER_ITEMS.fields])
    )


def generate_reviews(
    order_items: DataFrame, orders: DataFrame, n: int = 1_500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """n reviews, each of a purchase drawn uniformly from the dated order lines.

    The review is by the ordering customer, dated between the order date
    and the end date, with a rating of 1 to 5 and a short text whose words
    lean positive or negative with the rating.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    lines = order_items.where(F.col("product_id").isNotNull()).select("order_item_id", "order_id", "product_id")
    # Orders are hashed, so that the far more numerous lines need no sort.
    purchases = lines.join(dated.hint("shuffle_hash"), "order_id")
    draws = draw_rows(purchases, "order_item_id", n, seed, rows=order_items.count())
    draws = draws.withColumnRenamed("draw", "review_id").withColumn("rating", uniform_int(seed, "rating", "review_id", 1, 5))
    good = _words(seed, "good", "review_id", REVIEW_WORDS_GOOD + REVIEW_WORDS_NEUTRAL, 4, 14)
    bad = _words(seed, "bad", "review_id", REVIEW_WORDS_BAD + REVIEW_WORDS_NEUTRAL, 4, 14)
    mixed = _words(
        seed, "mixed", "review_id", REVIEW_WORDS_GOOD + REVIEW_WORDS_BAD + REVIEW_WORDS_NEUTRAL, 4, 14
    )
    text = F.when(F.col("rating") >= 4, good).when(F.col("rating") <= 2, bad).otherwise(mixed)
    end = date_literal(END_DATE)
    return (
        draws.select(
            "review_id",
            "product_id",
            "customer_id",
            "rating",
            F.concat(_sentence_case(text), F.lit(".")).alias("review_text"),
            F.when(
                F.col("order_date") >= end, F.col("order_date")
            ).otherwise(uniform_date(seed, "review_date", "review_id", F.col("order_date"), end))
            .alias("review_date"),
        )
        .select(*[F.col(f.name).cast(f.dataType) for f in REVIEWS.fields])
    )


def rollup_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders with total_amount set to the sum of their line subtotals (0.00 without)."""
    totals = distinct_lines(order_items).groupBy("order_id").agg(F.sum("subtotal").alias("s"))
    return orders.join(totals, "order_id", "left").select(
        *[
            F.coalesce(F.col("s"), F.lit(0)).cast("decimal(18,2)").alias("total_amount")
            if c == "total_amount"
            else F.col(c)
            for c in orders.columns
        ]
    )


def sample_with_replacement(order_items: DataFrame, n: int = 1_500, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly n draws of order lines, uniform with replacement: (draw, order_item_id)."""
    return draw_rows(order_items.select("order_item_id"), "order_item_id", n, seed)


def seeded_draws(ids: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per distinct id: a uniform integer 1..100, price, category and date."""
    rows = ids.select(F.col(key).alias("row_id")).distinct()
    return rows.select(
        "row_id",
        uniform_int(seed, "int", "row_id", 1, 100).alias("uniform_int"),
        uniform_price(seed, "price", "row_id", "5.00", "500.00").alias("price"),
        choice(seed, "category", "row_id", CATEGORIES).alias("category"),
        uniform_date(seed, "date", "row_id", date_literal(START_DATE), date_literal(END_DATE)).alias(
            "drawn_date"
        ),
    )


def generate_dataset(
    spark: SparkSession,
    customers: int = 1_000,
    products: int = 500,
    orders: int = 2_000,
    order_items: int = 5_000,
    reviews: int = 1_500,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """All five tables in dependency order, totals rolled up from the lines."""
    customer_rows = generate_customers(spark, customers, seed)
    product_rows = generate_products(spark, products, seed)
    order_rows = generate_orders(customer_rows, orders, seed)
    item_rows = generate_order_items(order_rows, product_rows, order_items, seed)
    review_rows = generate_reviews(item_rows, order_rows, reviews, seed)
    return {
        "customers": customer_rows,
        "products": product_rows,
        "orders": rollup_totals(order_rows, item_rows),
        "order_items": item_rows,
        "reviews": review_rows,
    }


def table_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and an order-insensitive checksum per table."""
    parts = []
    for name, frame in tables.items():
        row_hash = F.xxhash64(*[F.col(c) for c in frame.columns])
        parts.append(
            frame.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)).cast("string").alias("checksum"),
            ).select(F.lit(name).alias("table_name"), "row_count", "checksum")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Generated table name -> name of the raw extract it stands for.
EXTRACT_NAMES = {
    "customers": "customers",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
    "reviews": "reviews",
}


def write_dataset_csv(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write a generated dataset as one headed CSV output per extract under ``root``."""
    for name, frame in tables.items():
        write_csv(frame, f"{root}/{EXTRACT_NAMES[name]}")
