"""Deal records to shards of equal bytes through a fixed set of virtual slots.

Every record hashes to one of thousands of slots, for good. What changes is the
map from slots to shards: a table with a row per slot, kept in versions. The
first version balances the slots' bytes. When the data or the number of shards
changes, a new version moves as few slots as will restore the balance, so most
records stay where they are.

Records never leave Spark's built-in functions; only bytes per slot, a bounded
table, reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def record_slot(*columns: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def balanced_map(slot_bytes: list[int], shards: int) -> list[int]:
    """The shard of each slot: heavy slots first, each to the lightest shard."""
    loads = [(0, 0, shard) for shard in range(shards)]
    shard_of = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        load, held, shard = loads[0]
        heapq.heapreplace(loads, (load + slot_bytes[slot], held + 1, shard))
        shard_of[slot] = shard
    return shard_of


def edited_map(shard_of: list[int], slot_bytes: list[int], shards: int, slack: float = 0.01) -> list[int]:
    """A new map for the present bytes and ``shards``, moving few slots.

    Slots of shards that no longer exist move out. Then the fullest shard
    hands the emptiest the slot that best evens them out, until no shard is
    more than ``slack`` above the mean or no move helps.
    """
    edited = list(shard_of)
    own: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(edited):
        if shard < shards:
            own[shard].add(slot)
    loads = [sum(slot_bytes[s] for s in slots) for slots in own]

    def move(slot: int, to: int) -> None:
        if edited[slot] < shards:
            own[edited[slot]].discard(slot)
            loads[edited[slot]] -= slot_bytes[slot]
        own[to].add(slot)
        loads[to] += slot_bytes[slot]
        edited[slot] = to

    for slot in sorted((s for s, x in enumerate(shard_of) if x >= shards), key=lambda s: -slot_bytes[s]):
        move(slot, loads.index(min(loads)))
    mean = sum(loads) / shards
    while max(loads) > (1 + slack) * mean:
        full, free = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[free]
        helpful = [s for s in own[full] if 0 < slot_bytes[s] < gap]
        if not helpful:
            break
        move(min(helpful, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s)), free)
    return edited


def bytes_per_slot(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> list[int]:
    """Bytes of each slot, 0 for an empty one; reads one row per slot to the driver."""
    found = {r[0]: r[1] for r in records.groupBy(slot).agg(F.sum(size)).collect()}
    return [int(found.get(s) or 0) for s in range(slots)]


class SlotMaps:
    """The versions of a slot-to-shard map in a folder that the cluster shares."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def save(self, shard_of: list[int], version: int) -> DataFrame:
        """Store a version, which must be new, and return it as (slot, shard)."""
        listed = F.split(F.lit(",".join(map(str, shard_of))), ",").cast("array<int>")
        table = self.spark.range(0, len(shard_of), 1, 1).select(F.col("id").cast("int").alias("slot"))
        table.withColumn("shard", F.get(listed, F.col("slot"))).write.parquet(f"{self.folder}/version={version}")
        return self.load(version)

    def load(self, version: int) -> DataFrame:
        """(slot, shard) of a version."""
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.folder}/version={version}")

    def shards(self, version: int) -> list[int]:
        """The shard of each slot in a version."""
        return [r.shard for r in self.load(version).orderBy("slot").collect()]


def place_records(records: DataFrame, slot_map: DataFrame, slot: str, order_by: list[str]) -> DataFrame:
    """``records`` with ``shard`` (int) and ``place`` (long): from 0 without gaps in each shard.

    A shard's slots follow one another, and the records of a slot are ordered
    by ``order_by``. So each slot is ranked by itself, not the whole shard.
    """
    counts = records.groupBy(slot).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(F.broadcast(slot_map.withColumnRenamed("slot", slot)), slot).select(
        slot, "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(*order_by)) - 1
    # One row per slot at most, so the table is small whatever the number of records.
    return (
        records.withColumn("_rank", rank)
        .join(F.broadcast(starts), slot)
        .select(*records.columns, "shard", (F.col("_start") + F.col("_rank")).alias("place"))
    )
