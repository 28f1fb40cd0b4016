"""Graph search against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import graph_search


def brute_force(rows, asks, k):
    valid = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    result = {}
    for q in filter(asks, valid):
        others = [(float(np.sqrt(((valid[i] - valid[q]) ** 2).sum())), i) for i in valid if i != q and len(valid[i]) == len(valid[q])]
        result[q] = sorted(others)[:k]
    return result


def compare(spark, rows, k=10, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in graph_search.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    want = brute_force(rows, lambda i: i % 20 == 0, k)
    assert set(got) == {q for q in want if want[q]}
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in got)
    return hits / sum(map(len, want.values())), got, want


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    recall, got, want = compare(spark, rows, shard_vectors=1000)
    assert recall > 0.97
    assert all(math.isclose(got[q][0][0], want[q][0][0]) for q in got if got[q][0][1] == want[q][0][1])


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(i, [float(i), 0.5]) for i in range(300, 330)]
    rows += [(400, None), (420, []), (440, [0.0, 0.0]), (460, [1.0, None]), (480, [float("nan"), 1.0]), (500, [float("inf"), 1.0])]
    rows += [(520, [1.0, 2.0, 3.0]), (521, [1.0, 2.0, 4.0]), (None, [1.0, 1.0]), (5, [1.0, 2.0]), (540, [7.0])]
    recall, got, want = compare(spark, rows)
    assert recall == 1 and got == {q: w for q, w in want.items() if w}
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert graph_search.nearest_neighbours(empty, F.lit(True)).count() == 0


def test_equal_distances_of_different_vectors_go_by_id(spark):
    rng = np.random.default_rng(5)
    centre = np.full(16, 2.0)
    around = np.concatenate((np.eye(16), -np.eye(16))) + centre
    ids = rng.permutation(np.arange(1, 400))
    rows = [(0, centre.tolist())] + [(int(i), v.tolist()) for i, v in zip(ids, around, strict=False)]
    rows += [(int(i), (centre + 9 + rng.integers(0, 9, 16)).tolist()) for i in ids[32:]]
    for shard_vectors in (1000, 20):
        _, got, want = compare(spark, rows, shard_vectors=shard_vectors)
        assert got[0] == want[0]
