"""Lists that call for action: customers drifting away, late orders, a growing backlog, weak suppliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import canonical_category, canonical_status
from basketry.operators.keys import distinct_reviews, distinct_updates, product_attributes
from basketry.plans.events import _VALID_EVENTS, MICROS_PER_HOUR, micros_between, valid_events

Tables = Mapping[str, DataFrame]

OPEN_STATUSES = ["Pending", "Processing", "Shipped"]


def customer_churn_risk(tables: Tables) -> DataFrame:
    """Customers whose time since their last order exceeds their own median gap between purchase days.

    Orders of one date are one purchase day, so a customer's window holds at
    most one row per calendar day. A single purchase day has no gap.
    """
    orders = tables["shop_orders"].where(F.col("order_date").isNotNull())
    latest = orders.agg(F.max("order_date")).scalar()
    known = tables["customers"].select("customer_id").distinct()
    days = orders.select("customer_id", "order_date").distinct().join(known, "customer_id", "left_semi")
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    habits = (
        days.withColumn("gap", F.date_diff("order_date", previous))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("purchase_days"),
            F.median("gap").alias("typical_gap_days"),
        )
        .withColumn("days_since_last", F.date_diff(latest, "last_order_date"))
    )
    return habits.where(F.col("days_since_last") > F.col("typical_gap_days")).withColumn(
        "overdue_ratio", F.col("days_since_last") / F.col("typical_gap_days")
    )


def order_status_sla_breaches(tables: Tables, ship_hours: int = 72, deliver_hours: int = 120) -> DataFrame:
    """Orders shipped or delivered later than allowed, with how often their channel breaches that limit."""
    events = (
        distinct_updates(tables["order_updates"], ["update_id", "order_id", "status", "changed_at", "channel"])
        .withColumn("status", canonical_status("status"))
        .where(F.col("status").isNotNull())
    )

    def first(status: str, hours: int) -> F.Column:
        reached = F.min(F.when(F.col("status") == status, F.col("changed_at")))
        return F.struct(F.lit(status).alias("milestone"), reached.alias("reached_at"), F.lit(hours).alias("allowed"))

    reached = (
        events.groupBy("order_id")
        .agg(
            F.min("changed_at").alias("placed_at"),
            F.min_by("channel", F.struct("changed_at", "update_id")).alias("channel"),
            F.array(first("Shipped", ship_hours), first("Delivered", deliver_hours)).alias("milestones"),
        )
        .select("order_id", "placed_at", "channel", F.inline("milestones"))
        .where(F.col("reached_at").isNotNull())
        .withColumn("taken", micros_between("placed_at", "reached_at"))
        .withColumn("late", F.col("taken") > F.col("allowed") * F.lit(MICROS_PER_HOUR))
    )
    rates = reached.groupBy(F.col("channel").alias("_channel"), F.col("milestone").alias("_milestone")).agg(
        (F.count_if("late") / F.count(F.lit(1))).alias("channel_breach_rate")
    )
    same = F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("milestone") == F.col("_milestone"))
    return (
        reached.where("late")
        .join(rates, same)
        .select(
            "order_id",
            "milestone",
            "channel",
            "placed_at",
            "reached_at",
            (F.col("taken") / F.lit(MICROS_PER_HOUR)).alias("hours"),
            "channel_breach_rate",
        )
    )


def daily_order_backlog(tables: Tables) -> DataFrame:
    """Orders in each open status at the end of every day, days without events included.

    Each order adds one to a status on the day it enters it and takes one away
    on the day it leaves; a running total over the days gives the backlog. So
    the work grows with the events, not with orders times days.
    """
    events = valid_events(tables["order_updates"]).withColumn("day", F.to_date("changed_at"))
    at_night = events.groupBy("order_id", "day").agg(F.max_by("status", F.struct("changed_at", "update_id")).alias("status"))
    left = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    moves = (
        at_night.withColumn("left", left)
        .where(F.col("status").isin(OPEN_STATUSES))
        .select(
            "status",
            F.inline(
                F.array(
                    F.struct(F.col("day"), F.lit(1).alias("change")),
                    F.struct(F.col("left").alias("day"), F.lit(-1).alias("change")),
                )
            ),
        )
        .groupBy("day", "status")
        .agg(F.sum("change").alias("change"))
    )
    days = events.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, OPEN_STATUSES))).alias("status")
    )
    so_far = Window.partitionBy("status").orderBy("day")
    return calendar.join(moves, ["day", "status"], "left").select(
        "day", "status", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("orders")
    )


def supplier_return_signals(tables: Tables) -> DataFrame:
    """Suppliers with more low ratings and more cancelled orders than their product category as a whole."""
    products = (
        product_attributes(tables["products"])
        .select("product_id", "supplier", canonical_category("category").alias("category"))
        .where(F.col("category").isNotNull())
    )
    rated = (
        distinct_reviews(tables["reviews"], ["review_id", "product_id", "rating"])
        .where(F.col("rating").between(1, 5))
        .join(products, "product_id")
        .groupBy("category", "supplier")
        .agg(F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("rating") <= 2).alias("low"))
    )
    orders = tables["shop_orders"].select("order_id", F.coalesce(canonical_status("status") == "Cancelled", F.lit(False)).alias("cancelled"))
    bought = (
        tables["order_items"]
        .select("order_id", "product_id")
        .distinct()
        .join(products, "product_id")
        .select("order_id", "category", "supplier")
        .distinct()
        .join(orders, "order_id")
    )
    share = F.count_if("cancelled") / F.count(F.lit(1))
    by_supplier = bought.groupBy("category", "supplier").agg(F.count(F.lit(1)).alias("orders"), share.alias("cancelled_share"))
    by_category = (
        bought.select("order_id", "category", "cancelled").distinct().groupBy("category").agg(share.alias("category_cancelled_share"))
    )
    low_by_category = rated.groupBy("category").agg((F.sum("low") / F.sum("ratings")).alias("category_low_rating_share"))
    return (
        rated.withColumn("low_rating_share", F.col("low") / F.col("ratings"))
        .join(by_supplier, ["category", "supplier"])
        .join(low_by_category, "category")
        .join(by_category, "category")
        .where(F.col("low_rating_share") > F.col("category_low_rating_share"))
        .where(F.col("cancelled_share") > F.col("category_cancelled_share"))
        .select(
            "supplier",
            "category",
            "ratings",
            "low_rating_share",
            "category_low_rating_share",
            "orders",
            "cancelled_share",
            "category_cancelled_share",
        )
    )


CUSTOMER_CHURN_RISK_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM shop_orders
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d),
h AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS purchase_days,
             median(gap) AS typical_gap_days,
             (SELECT max(order_date) FROM shop_orders) - max(order_date) AS days_since_last
      FROM g GROUP BY customer_id)
SELECT *, days_since_last / typical_gap_days AS overdue_ratio FROM h WHERE days_since_last > typical_gap_days
"""

ORDER_STATUS_SLA_BREACHES_SQL = f"""
WITH {_VALID_EVENTS},
p AS (SELECT e.order_id, e.changed_at AS placed_at, u.channel,
             row_number() OVER (PARTITION BY e.order_id ORDER BY e.changed_at, e.update_id) AS k
      FROM e JOIN (SELECT DISTINCT update_id, channel FROM order_updates) u USING (update_id)),
r AS (SELECT order_id, status AS milestone, min(changed_at) AS reached_at FROM e
      WHERE status IN ('Shipped', 'Delivered') GROUP BY order_id, status),
m AS (SELECT order_id, milestone, channel, placed_at, reached_at,
             (epoch_us(reached_at) - epoch_us(placed_at)) / 3600000000 AS hours
      FROM r JOIN p USING (order_id) WHERE k = 1),
s AS (SELECT *, hours > CASE milestone WHEN 'Shipped' THEN 72 ELSE 120 END AS late FROM m),
c AS (SELECT *, count_if(late) OVER (PARTITION BY channel, milestone)
                / count(*) OVER (PARTITION BY channel, milestone) AS channel_breach_rate FROM s)
SELECT order_id, milestone, channel, placed_at, reached_at, hours, channel_breach_rate FROM c WHERE late
"""

DAILY_ORDER_BACKLOG_SQL = f"""
WITH {_VALID_EVENTS},
n AS (SELECT order_id, status, changed_at::DATE AS day,
             row_number() OVER (PARTITION BY order_id, changed_at::DATE ORDER BY changed_at DESC, update_id DESC) AS k
      FROM e),
s AS (SELECT order_id, status, day, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS next_day FROM n WHERE k = 1),
c AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT c.day, o.status, count(s.order_id) AS orders
FROM c CROSS JOIN (VALUES ('Pending'), ('Processing'), ('Shipped')) o(status)
LEFT JOIN s ON s.status = o.status AND s.day <= c.day AND coalesce(s.next_day > c.day, true)
GROUP BY c.day, o.status
"""

SUPPLIER_RETURN_SIGNALS_SQL = r"""
WITH p AS (SELECT product_id, min(supplier) AS supplier,
             CASE lower(regexp_replace(trim(min(category)), '\s+', ' ', 'g')) WHEN 'electronics' THEN 'Electronics'
               WHEN 'clothing' THEN 'Clothing' WHEN 'home & garden' THEN 'Home & Garden'
               WHEN 'sports' THEN 'Sports' WHEN 'books' THEN 'Books' END AS category
           FROM products GROUP BY product_id),
r AS (SELECT DISTINCT review_id, rating, supplier, category FROM reviews JOIN p USING (product_id) WHERE rating BETWEEN 1 AND 5),
o AS (SELECT DISTINCT order_id, coalesce(lower(trim(status)) = 'cancelled', false) AS cancelled, supplier, category
      FROM order_items JOIN p USING (product_id) JOIN shop_orders USING (order_id)),
rs AS (SELECT supplier, category, count(*) AS ratings, avg((rating <= 2)::INT) AS low FROM r GROUP BY ALL),
rc AS (SELECT category, avg((rating <= 2)::INT) AS category_low FROM r GROUP BY ALL),
os AS (SELECT supplier, category, count(*) AS orders, avg(cancelled::INT) AS lost FROM o GROUP BY ALL),
oc AS (SELECT category, avg(cancelled::INT) AS category_lost FROM (SELECT DISTINCT order_id, cancelled, category FROM o) GROUP BY ALL)
SELECT supplier, category, ratings, low, category_low, orders, lost, category_lost
FROM rs JOIN os USING (supplier, category) JOIN rc USING (category) JOIN oc USING (category)
WHERE low > category_low AND lost > category_lost
"""
