"""As-of lookup: for each probe row, the latest event at or before it.

Spark has no as-of join. Joining every probe to every event of its key and
keeping the latest emits all pairs within a key, which explodes on a busy
key. Here the answer is split in two exact parts:

* an event at the probe's own time: an equi-join on (key, time) with the
  distinct event times;
* the latest event strictly before: distinct event times and distinct
  probe times of a key form one timeline, and a running ``max`` carries
  the latest event time forward to each probe time.

The timeline has one row per distinct time of a key, so for calendar
dates a key's window holds at most two rows per day however many rows the
key has; a customer or product holding a third of all rows costs no more
than the length of the calendar. Probes then pick up their answer with an
equi-join on (key, time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    probe_time: str,
    event_time: str,
    result: str = "matched_time",
) -> DataFrame:
    """Probes with the latest ``event_time`` of their key at or before ``probe_time``.

    ``probes`` keep all their columns and gain ``result`` (null when no
    event of the key is at or before the probe). Probes with a null time
    get null. Events with a null time are ignored.
    """
    times = (
        events.where(F.col(event_time).isNotNull())
        .select(*keys, F.col(event_time).alias("_t"))
        .distinct()
    )
    asked = probes.where(F.col(probe_time).isNotNull()).select(*keys, F.col(probe_time).alias("_t")).distinct()
    # At equal times the event row sorts after the probe row, so the running
    # max seen by a probe covers strictly earlier events only.
    timeline = times.select(*keys, "_t", F.lit(1).alias("_kind"), F.col("_t").alias("_event")).unionByName(
        asked.select(*keys, "_t", F.lit(0).alias("_kind"), F.lit(None).cast(times.schema["_t"].dataType).alias("_event"))
    )
    running = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = (
        timeline.withColumn("_before", F.max("_event").over(running))
        .where(F.col("_kind") == 0)
        .select(*keys, "_t", "_before")
    )
    same = times.withColumn("_same", F.col("_t"))
    answers = earlier.join(same, [*keys, "_t"], "left").select(
        *keys, F.col("_t").alias(probe_time), F.coalesce("_same", "_before").alias(result)
    )
    return probes.join(answers, [*keys, probe_time], "left").select(*probes.columns, result)
