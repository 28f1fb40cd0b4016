"""Batch jobs over the order status change feed (``order_updates``).

Events arrive in ingestion order; some arrive late and some twice. Every
job first keeps each update_id once. Status values are matched to the five
lifecycle statuses ignoring case and outer spaces; anything else is not a
valid event.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import canonical_status
from basketry.operators.keys import distinct_updates

Tables = Mapping[str, DataFrame]

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def micros_between(start: str, end: str) -> F.Column:
    """Microseconds from ``start`` to ``end``, two timestamps without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def valid_events(order_updates: DataFrame) -> DataFrame:
    """Each update_id once, with status in canonical spelling; invalid ones dropped."""
    return (
        distinct_updates(order_updates, ["update_id", "order_id", "status", "changed_at"])
        .withColumn("status", canonical_status("status"))
        .where(F.col("status").isNotNull())
    )


def late_event_report(tables: Tables, lateness_seconds: int = 3_600) -> DataFrame:
    """Events, late events and the largest delay per day of event time."""
    events = distinct_updates(tables["order_updates"]).select(
        F.to_date("changed_at").alias("event_day"),
        micros_between("changed_at", "ingested_at").alias("delay_us"),
    )
    return events.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us") > lateness_seconds * MICROS_PER_SECOND).alias("late_events"),
        F.floor(F.max("delay_us") / MICROS_PER_SECOND).cast("long").alias("max_delay_seconds"),
    )


def order_fulfillment_times(tables: Tables) -> DataFrame:
    """Hours from an order's first status event to its first delivery event."""
    events = valid_events(tables["order_updates"])
    return (
        events.groupBy("order_id")
        .agg(
            F.min("changed_at").alias("placed_at"),
            F.min(F.when(F.col("status") == "Delivered", F.col("changed_at"))).alias("delivered_at"),
        )
        .where(F.col("delivered_at").isNotNull())
        .select(
            "order_id",
            "placed_at",
            "delivered_at",
            (micros_between("placed_at", "delivered_at") / MICROS_PER_HOUR).alias(
                "hours_to_deliver"
            ),
        )
    )


def _moves_of_range(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for a sorted range of events: its transitions, and its first and last event."""
    moves: Counter[tuple[str, str]] = Counter()
    first, order_id, status = None, np.empty(0, np.int64), np.empty(0, object)
    for frame in frames:
        if not len(frame):
            continue
        # The last event so far comes before the new ones.
        order_id = np.concatenate((order_id[-1:], frame["order_id"].to_numpy(np.int64)))
        status = np.concatenate((status[-1:], frame["status"].to_numpy(object)))
        first = first or (order_id[0], status[0])
        same = order_id[1:] == order_id[:-1]
        moves.update(zip(status[:-1][same], status[1:][same], strict=True))
    if first:
        found = [{"from_status": old, "to_status": new, "transitions": n} for (old, new), n in moves.items()]
        yield pd.DataFrame(
            {
                "place": [TaskContext.get().partitionId()],
                "first_order": [first[0]],
                "first_status": [first[1]],
                "last_order": [order_id[-1]],
                "last_status": [status[-1]],
                "moves": [found],
            }
        )


def status_transition_counts(tables: Tables, ranges: int | None = None) -> DataFrame:
    """How often an order moves from one status to the next.

    Events are sorted by order, time and id over ranges of about equal size,
    so an order with a huge share of all events, even within one hour, is
    spread over several tasks. Each range counts its own transitions and
    returns a single row; those rows, as many as there are ranges, then link
    the last event of a range to the first of the next. Events without an
    order are left out. ``ranges`` defaults to the session's shuffle partitions.
    """
    key = ["order_id", "changed_at", "update_id"]
    events = valid_events(tables["order_updates"]).where(F.col("order_id").isNotNull()).select(*key, "status")
    spread = events.repartitionByRange(ranges, *key) if ranges else events.repartitionByRange(*key)
    move = "struct<from_status: string, to_status: string, transitions: bigint>"
    found = (
        spread.sortWithinPartitions(*key)
        .select("order_id", "status")
        .mapInPandas(
            _moves_of_range,
            "place int, first_order bigint, first_status string, last_order bigint, last_status string, "
            f"moves array<{move}>",
        )
    )
    before = Window.orderBy("place")
    across = F.struct(
        F.lag("last_status").over(before).alias("from_status"),
        F.col("first_status").alias("to_status"),
        (F.lag("last_order").over(before) == F.col("first_order")).cast("bigint").alias("transitions"),
    )
    return (
        found.select("moves", across.alias("across"))
        .select(F.inline(F.concat("moves", F.array("across"))))
        .where(F.col("transitions") > 0)
        .groupBy("from_status", "to_status")
        .agg(F.sum("transitions").alias("transitions"))
    )


# Current order status ----------------------------------------------------------


def latest_events(events: DataFrame) -> DataFrame:
    """The winning valid event per order: latest changed_at, then larger update_id."""
    return (
        valid_events(events)
        .groupBy("order_id")
        .agg(
            F.max_by(
                F.struct("status", "changed_at", "update_id"), F.struct("changed_at", "update_id")
            ).alias("w")
        )
        .select("order_id", "w.status", "w.changed_at", "w.update_id")
    )


def merge_status_events(current: DataFrame, events: DataFrame) -> DataFrame:
    """Merge a batch of events into a status table.

    An order's status moves to the batch's winning event only when that
    event is newer (by changed_at, then update_id) than the one already
    applied, so applying a batch twice, or in pieces, changes nothing.
    Orders seen only in events get a row with a null customer_id.
    """
    incoming = latest_events(events).select(
        "order_id",
        F.col("status").alias("new_status"),
        F.col("changed_at").alias("new_changed_at"),
        F.col("update_id").alias("new_update_id"),
    )
    merged = current.join(incoming, "order_id", "full_outer")
    newer = F.col("new_changed_at").isNotNull() & (
        F.col("status_changed_at").isNull()
        | (
            F.struct("new_changed_at", "new_update_id")
            > F.struct("status_changed_at", "update_id")
        )
    )
    return merged.select(
        "order_id",
        "customer_id",
        F.when(newer, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.when(newer, F.col("new_changed_at"))
        .otherwise(F.col("status_changed_at"))
        .alias("status_changed_at"),
        F.when(newer, F.lit("update")).otherwise(F.col("source")).alias("source"),
        F.when(newer, F.col("new_update_id")).otherwise(F.col("update_id")).alias("update_id"),
    )


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_updates),
d AS (SELECT changed_at::DATE AS event_day,
             epoch_us(ingested_at) - epoch_us(changed_at) AS delay_us FROM e)
SELECT event_day, count(*) AS events, count_if(delay_us > 3600000000) AS late_events,
       floor(max(delay_us) / 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY event_day
"""

_VALID_EVENTS = """
v AS (SELECT update_id, order_id, changed_at,
        CASE lower(trim(status)) WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing'
          WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered'
          WHEN 'cancelled' THEN 'Cancelled' END AS status
      FROM (SELECT DISTINCT * FROM order_updates)),
e AS (SELECT * FROM v WHERE status IS NOT NULL)"""

ORDER_FULFILLMENT_TIMES_SQL = f"""
WITH {_VALID_EVENTS},
a AS (SELECT order_id, min(changed_at) AS placed_at,
             min(CASE WHEN status = 'Delivered' THEN changed_at END) AS delivered_at
      FROM e GROUP BY order_id)
SELECT order_id, placed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 3600000000 AS hours_to_deliver
FROM a WHERE delivered_at IS NOT NULL
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {_VALID_EVENTS},
t AS (SELECT lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS from_status,
             status AS to_status FROM e)
SELECT from_status, to_status, count(*) AS transitions FROM t
WHERE from_status IS NOT NULL GROUP BY from_status, to_status
"""

ORDER_STATUS_UPSERT_SQL = f"""
WITH {_VALID_EVENTS},
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                                ORDER BY changed_at DESC, update_id DESC) AS k
                     FROM e) WHERE k = 1)
SELECT coalesce(o.order_id, w.order_id) AS order_id, o.customer_id,
       coalesce(w.status, o.status) AS status, w.changed_at AS status_changed_at,
       CASE WHEN w.order_id IS NOT NULL THEN 'update' ELSE 'snapshot' END AS source
FROM shop_orders o FULL OUTER JOIN w ON o.order_id = w.order_id
"""
