"""Slot maps: balance, few moves, gapless places."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.llm.sharding import SlotMaps, balanced_map, bytes_per_slot, edited_map, place_records, record_slot


def loads(shard_of, sizes, shards):
    return [sum(b for s, b in zip(shard_of, sizes) if s == i) for i in range(shards)]


def test_new_versions_restore_balance_with_few_moves():
    rng = random.Random(9)
    sizes = [rng.randint(0, 10_000) for _ in range(4096)]
    first = balanced_map(sizes, 8)
    assert max(loads(first, sizes, 8)) < 1.001 * sum(sizes) / 8
    grown = edited_map(first, sizes, 9)
    moved = [s for s in range(4096) if first[s] != grown[s]]
    assert max(loads(grown, sizes, 9)) <= 1.011 * sum(sizes) / 9
    assert {grown[s] for s in moved} == {8} and len(moved) < 1.3 * 4096 / 9
    shrunk = edited_map(grown, sizes, 7)
    assert set(shrunk) == set(range(7)) and max(loads(shrunk, sizes, 7)) <= 1.011 * sum(sizes) / 7
    assert balanced_map([0] * 5, 2) and edited_map([0, 0], [0, 0], 3) == [0, 0]


def test_records_get_gapless_places(spark, scratch):
    rows = [(i // 2 if i else None, "x" * (i % 50), "s") for i in range(900)] + [(7, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard_name string")
    docs = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1).withColumn("_slot", record_slot("doc_id", "text", slots=64))
    maps = SlotMaps(spark, f"{scratch}/maps")
    sizes = bytes_per_slot(docs, "_slot", "size", 64)
    slot_map = maps.save(balanced_map(sizes, 4), 1)
    placed = place_records(docs, slot_map, "_slot", ["doc_id"]).collect()
    assert len(placed) == len(rows)
    for shard in range(4):
        own = sorted(r.place for r in placed if r.shard == shard)
        assert own == list(range(len(own))) and own
    maps.save(edited_map(maps.shards(1), sizes, 5), 2)
    assert set(maps.shards(2)) == set(range(5)) and set(maps.shards(1)) == set(range(4))
    assert place_records(docs.limit(0), slot_map, "_slot", ["doc_id"]).count() == 0
