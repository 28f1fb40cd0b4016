"""Merge customer accounts that share an email, and move their orders and reviews along."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import normalized_email
from basketry.operators.keys import distinct_customers

Tables = Mapping[str, DataFrame]


def customer_merge(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Write merged customers, orders and reviews below ``root``; one row per person with what they own.

    The smallest customer_id of an email survives, with its own details and the
    earliest registration date of all accounts. Accounts without an email stay
    alone. Orders and reviews of unknown customers keep their id.
    """
    customers = distinct_customers(tables["customers"])
    emails = customers.select("customer_id", normalized_email("email").alias("key"))
    first = emails.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("customer_id").alias("survivor"))
    emails.join(first, "key", "left").select(
        "customer_id", F.coalesce("survivor", "customer_id").alias("survivor")
    ).write.mode("overwrite").parquet(f"{root}/survivors")
    survivors = spark.read.parquet(f"{root}/survivors")

    people = (
        customers.select("customer_id", "registration_date")
        .join(survivors, "customer_id")
        .groupBy(F.col("survivor").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("accounts"), F.min("registration_date").alias("registration_date"))
    )
    merged = customers.drop("registration_date").join(people, "customer_id")
    merged.select(*customers.columns, "accounts").write.mode("overwrite").parquet(f"{root}/customers")
    for name in ["shop_orders", "reviews"]:
        moved = tables[name].join(survivors, "customer_id", "left")
        moved = moved.withColumn("customer_id", F.coalesce("survivor", "customer_id")).select(*tables[name].columns)
        moved.write.mode("overwrite").parquet(f"{root}/{name}")

    orders = spark.read.parquet(f"{root}/shop_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    written = spark.read.parquet(f"{root}/reviews").select("customer_id", "review_id").distinct()
    reviews = written.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews"))
    details = ["first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "country"]
    return (
        spark.read.parquet(f"{root}/customers")
        .join(orders, "customer_id", "left")
        .join(reviews, "customer_id", "left")
        .select(
            "customer_id",
            "accounts",
            *details,
            "registration_date",
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
        )
    )


CUSTOMER_MERGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
s AS (SELECT *, CASE WHEN trim(email) <> '' THEN min(customer_id) OVER (PARTITION BY lower(trim(email)))
                ELSE customer_id END AS survivor FROM c),
p AS (SELECT survivor, count(*) AS accounts, min(registration_date) AS registered FROM s GROUP BY survivor),
o AS (SELECT survivor, count(*) AS orders FROM shop_orders JOIN s USING (customer_id) GROUP BY survivor),
r AS (SELECT survivor, count(DISTINCT review_id) AS reviews FROM reviews JOIN s USING (customer_id) GROUP BY survivor)
SELECT c.customer_id, accounts, first_name, last_name, email, phone, address, city, state, zip_code, country,
       registered, coalesce(orders, 0), coalesce(reviews, 0)
FROM c JOIN p ON p.survivor = c.customer_id LEFT JOIN o ON o.survivor = c.customer_id LEFT JOIN r ON r.survivor = c.customer_id
"""
