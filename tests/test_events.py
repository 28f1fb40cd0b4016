"""Order event jobs on rows built here: day boundaries, ties, invalid statuses."""

from __future__ import annotations

import datetime
import random

from basketry.plans import events
from basketry.sources.schemas import ORDER_UPDATES
from basketry.sources.tables import Tables

STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]


def _brute_transitions(rows):
    valid = {}
    for update_id, order_id, status, changed_at, _ingested, _channel in rows:
        name = (status or "").strip().lower()
        match = [s for s in STATUSES if s.lower() == name]
        if match:
            valid[update_id] = (order_id, changed_at, update_id, match[0])
    by_order = {}
    for order_id, changed_at, update_id, status in valid.values():
        by_order.setdefault(order_id, []).append((changed_at, update_id, status))
    counts = {}
    for seq in by_order.values():
        seq.sort()
        for (_, _, a), (_, _, b) in zip(seq, seq[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_transitions_of_one_busy_minute_spread_over_ranges(spark):
    at = datetime.datetime(2024, 1, 1)
    rows = [(i, 1, STATUSES[i * i % 5], at, at, "app") for i in range(1, 2_000)]
    tables = Tables(spark, frames={"order_updates": spark.createDataFrame(rows, ORDER_UPDATES)})
    got = events.status_transition_counts(tables, ranges=9).collect()
    assert {(r.from_status, r.to_status): r.transitions for r in got} == _brute_transitions(rows)
    none = Tables(spark, frames={"order_updates": spark.createDataFrame([], ORDER_UPDATES)})
    assert events.status_transition_counts(none).count() == 0


def test_transitions_across_days_match_a_plain_sequence(spark):
    rng = random.Random(4)
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for update_id in range(1, 400):
        order_id = 1 if update_id % 2 else rng.randint(2, 30)  # order 1 is busy
        changed = start + datetime.timedelta(hours=rng.randint(0, 24 * 20), minutes=rng.choice([0, 0, 30]))
        status = rng.choice(STATUSES + [" shipped ", "LOST", None])
        rows.append((update_id, order_id, status, changed, changed, "app"))
    rows.append(rows[10])  # a redelivered event
    frame = spark.createDataFrame(rows, ORDER_UPDATES)
    tables = Tables(spark, frames={"order_updates": frame})
    expected = _brute_transitions(rows)
    for ranges in (None, 1, 7, 60):
        got = {
            (r.from_status, r.to_status): r.transitions
            for r in events.status_transition_counts(tables, ranges=ranges).collect()
        }
        assert got == expected, ranges
