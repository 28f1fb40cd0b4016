"""Operators checked against brute-force answers on rows built here."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from pyspark.sql import functions as F

from basketry.operators import sampling
from basketry.operators.asof import latest_at_or_before
from basketry.operators.components import connected_components, linked_components
from basketry.operators.dense_index import dense_index
from basketry.operators.frequent_pairs import top_pairs
from basketry.operators.topk import top_k_per_group


def _day(n):
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=n)


def test_asof_matches_brute_force(spark):
    rng = random.Random(3)
    events = [(rng.randint(1, 4), _day(rng.randint(0, 30))) for _ in range(60)] + [(1, None)]
    probes = [(i, rng.randint(1, 5), _day(rng.randint(0, 40)) if i % 7 else None) for i in range(80)]
    ev = spark.createDataFrame(events, "k int, d date")
    pr = spark.createDataFrame(probes, "pid int, k int, t date")
    got = {r.pid: r.m for r in latest_at_or_before(pr, ev, ["k"], "t", "d", "m").collect()}
    for pid, k, t in probes:
        candidates = [d for kk, d in events if kk == k and d is not None and t is not None and d <= t]
        assert got[pid] == (max(candidates) if candidates else None)


def test_top_k_per_group_matches_a_plain_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 7, "id", "rank", salt_buckets=8)
    expected = []
    for g in "abc":
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:7]
        expected += [(g, r[1], rank) for rank, r in enumerate(members, start=1)]
    assert sorted((r.g, r.id, r["rank"]) for r in got.collect()) == sorted(expected)


def test_dense_index_is_a_rank_independent_of_partitions(spark):
    ids = random.Random(9).sample(range(1, 10**12), 300)
    for partitions in (1, 7):
        df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(partitions)
        indexed, total = dense_index(df, "id", "idx")
        assert total == 300
        assert {(r.id, r.idx) for r in indexed.collect()} == {(i, n) for n, i in enumerate(sorted(ids))}


def test_a_chain_of_several_hundred_nodes_is_one_component(spark):
    order = [(i * 211) % 701 for i in range(701)]
    links = [(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001), (1002, 1002)]
    got = {r.node: r.component for r in linked_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(701)} | {1000: 1000, 1001: 1000, 1002: 1002}


def test_connected_components_follow_shared_keys_transitively(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "c"), (6, "z"), (3, "e")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def test_top_pairs_match_full_enumeration(spark):
    rng = random.Random(11)
    baskets = set()
    for b in range(300):
        for _ in range(rng.randint(1, 6)):
            baskets.add((b, rng.choice([1, 1, 1, 2, 2, 3] + list(range(4, 40)))))
    counts = {}
    by_basket = {}
    for b, item in baskets:
        by_basket.setdefault(b, set()).add(item)
    for items in by_basket.values():
        for x in items:
            for y in items:
                if x < y:
                    counts[(x, y)] = counts.get((x, y), 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
    df = spark.createDataFrame(sorted(baskets), "basket long, item long")
    got = [((r.item_a, r.item_b), r.baskets) for r in top_pairs(df, 25).collect()]
    assert got == expected


def _brute_pairs(baskets, k):
    by_basket = {}
    for b, item in baskets:
        by_basket.setdefault(b, set()).add(item)
    counts = {}
    for items in by_basket.values():
        ordered = sorted(items)
        for i, x in enumerate(ordered):
            for y in ordered[i + 1 :]:
                counts[(x, y)] = counts.get((x, y), 0) + 1
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def test_top_pairs_with_giant_baskets_match_full_enumeration(spark):
    rng = random.Random(23)
    baskets = set()
    for b in range(400):
        for _ in range(rng.randint(1, 5)):
            baskets.add((b, rng.choice([1, 1, 2, 2, 3, 4] + list(range(5, 60)))))
    for giant in (1000, 1001):
        for item in rng.sample(range(1, 300), 200):
            baskets.add((giant, item))
    df = spark.createDataFrame(sorted(baskets), "basket long, item long")
    for k in (5, 40):
        got = [((r.item_a, r.item_b), r.baskets) for r in top_pairs(df, k, large_basket=16).collect()]
        assert got == _brute_pairs(baskets, k)


def test_top_pairs_when_every_pair_is_seen_once(spark):
    # One giant basket and a few disjoint small ones: every count is 1, ties decide.
    baskets = {(0, i) for i in range(10, 70)} | {(1, 1), (1, 2), (2, 3), (2, 4)}
    df = spark.createDataFrame(sorted(baskets), "basket long, item long")
    got = [((r.item_a, r.item_b), r.baskets) for r in top_pairs(df, 8, large_basket=8).collect()]
    assert got == _brute_pairs(baskets, 8)


def test_drawn_rows_are_uniform_whatever_the_buckets(spark, monkeypatch):
    """Buckets of very different size, keys that repeat very often, and a chi-square of the counts."""
    monkeypatch.setattr(sampling, "LEAST_IN_BUCKET", 5)
    monkeypatch.setattr(sampling, "TRIES", 2)  # many draws need a second round
    keys = [(i, f"v{i}") for i in range(200)] + [(7, "v7")] * 3000 + [(None, "x")] * 10
    frame = spark.createDataFrame(keys, "k long, v string")
    n = 20_000
    drawn = sampling.draw_rows(frame.repartition(3), "k", n, seed=1).collect()
    assert sorted(r.draw for r in drawn) == list(range(1, n + 1))
    assert all(r.v == f"v{r.k}" for r in drawn)
    times = Counter(r.k for r in drawn)
    chi_square = sum((times[k] - n / 200) ** 2 / (n / 200) for k in range(200))
    assert 199 - 5 * 20 < chi_square < 199 + 5 * 20  # its standard deviation is about 20
    assert sorted(drawn) == sorted(sampling.draw_rows(frame.repartition(7), "k", n, seed=1).collect())
    assert sampling.draw_rows(frame.where("k is null"), "k", 5, seed=1).count() == 0
