"""Approximate nearest neighbours by beam search on pruned proximity graphs.

Vectors are dealt into shards by hash, and each shard gets a directed graph.
Points enter it in growing batches. A greedy search from a central point
proposes neighbours for each new point. Pruning then keeps the nearest and
drops whatever is clearly nearer to one already kept than to the point itself;
the slack in "clearly" leaves some long edges, which keep searches short.
Queries walk every shard's graph with a beam of the best points so far, and the
shards' answers are merged. Reported distances are computed anew in double
precision on the original vectors.

Equal vectors enter a graph once, with the few smallest ids that could ever be
reported, so a vector that a third of all rows share costs no more than others.
Queries are searched in blocks, so no task holds all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.topk import top_k_per_group
from basketry.session import shared_dir

SHARD_VECTORS = 1 << 14
QUERY_BLOCK = 1 << 14
DEGREE = 32  # edges of a point at most
BUILD_BEAM = 64
SEARCH_BEAM = 160
SLACK = 1.2
STEP = 4  # points of the beam expanded together
BATCH = 512  # points searched together
NONE = -1


def _squared(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of points (B, d) to the vectors named in ids (B, C); infinite for NONE."""
    there = vectors[np.maximum(ids, 0)]
    there -= points[:, None, :]
    found = np.einsum("bcd,bcd->bc", there, there)
    found[ids == NONE] = np.inf
    return found


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the ``beam`` nearest vectors found, nearest first, and all vectors expanded.

    Both are filled up with NONE.
    """
    count = len(points)
    ids = np.full((count, beam), NONE)
    ids[:, 0] = start
    distances = _squared(vectors, ids, points)
    done = ids == NONE
    visited = []
    rows = np.arange(count)[:, None]
    while not done.all():
        place = np.argsort(done, axis=1, kind="stable")[:, :STEP]  # the nearest not yet expanded
        chosen = np.where(done[rows, place], NONE, ids[rows, place])
        done[rows, place] = True
        visited.append(chosen)
        near = np.where(chosen[:, :, None] == NONE, NONE, graph[np.maximum(chosen, 0)]).reshape(count, -1)
        ids = np.concatenate((ids, near), axis=1)
        distances = np.concatenate((distances, _squared(vectors, near, points)), axis=1)
        done = np.concatenate((done, near == NONE), axis=1)
        # Sort by distance, then id, expanded ones first; a repeated id is then next to its first copy.
        order = np.lexsort((~done, ids, distances), axis=1)
        ids, distances, done = ids[rows, order], distances[rows, order], done[rows, order]
        again = np.zeros_like(done)
        again[:, 1:] = ids[:, 1:] == ids[:, :-1]
        distances[again], ids[again], done[again] = np.inf, NONE, True
        order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
        ids, distances, done = ids[rows, order], distances[rows, order], done[rows, order]
    return ids, np.concatenate(visited, axis=1)


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int = DEGREE, slack: float = SLACK) -> np.ndarray:
    """(B, degree) diverse neighbours of the vectors ``points`` among ``candidates`` (B, C)."""
    candidates = np.sort(np.where(candidates == points[:, None], NONE, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NONE
    own = _squared(vectors, candidates, vectors[points])
    there = vectors[np.maximum(candidates, 0)]
    norms = np.einsum("bcd,bcd->bc", there, there)
    between = norms[:, :, None] + norms[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    kept, rows, left = np.full((len(points), degree), NONE), np.arange(len(points)), own.copy()
    for i in range(degree):
        nearest = left.argmin(axis=1)
        open_ = np.isfinite(left[rows, nearest])
        if not open_.any():
            break
        kept[open_, i] = candidates[rows, nearest][open_]
        left[slack**2 * between[rows, nearest] <= own] = np.inf
        left[rows, nearest] = np.inf
    return kept


def _link_back(vectors: np.ndarray, graph: np.ndarray, points: np.ndarray) -> None:
    """Add the reverse of the edges of ``points``, pruning where a point has too many."""
    sources, targets = np.repeat(points, graph.shape[1]), graph[points].ravel()
    sources, targets = sources[targets != NONE], targets[targets != NONE]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    while len(targets):
        first = np.concatenate(([True], targets[1:] != targets[:-1]))
        place = np.arange(len(targets)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        now = place < graph.shape[1]  # what is beyond one row's worth waits for the next turn
        ends = targets[first]
        new = np.full((len(ends), graph.shape[1]), NONE)
        new[(np.cumsum(first) - 1)[now], place[now]] = sources[now]
        for at in range(0, len(ends), BATCH):
            some = ends[at : at + BATCH]
            both = np.concatenate((graph[some], new[at : at + BATCH]), axis=1)
            both = both[np.arange(len(some))[:, None], np.argsort(both == NONE, axis=1, kind="stable")]
            fits = (both != NONE).sum(axis=1) <= graph.shape[1]
            graph[some[fits]] = both[fits, : graph.shape[1]]
            if not fits.all():
                graph[some[~fits]] = prune(vectors, some[~fits], both[~fits], graph.shape[1])
        sources, targets = sources[~now], targets[~now]


def build_graph(vectors: np.ndarray, seed: int = 42) -> tuple[np.ndarray, int]:
    """(neighbours of each vector, the point where searches start)."""
    count = len(vectors)
    graph = np.full((count, DEGREE), NONE)
    middle = vectors.mean(axis=0, dtype=np.float64).astype(vectors.dtype)
    start = int(np.argmin(((vectors - middle) ** 2).sum(axis=1)))
    order = np.random.default_rng(seed).permutation(count)
    order = order[order != start]
    at, size = 0, 1
    while at < len(order):
        points = order[at : at + size]
        found, visited = beam_search(vectors, graph, start, vectors[points], BUILD_BEAM)
        graph[points] = prune(vectors, points, np.concatenate((found, visited), axis=1))
        _link_back(vectors, graph, points)
        at, size = at + size, min(2 * size, BATCH)
    return graph, start


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "h1", "h2"]).reset_index(drop=True)  # so that a beam keeps the smaller id of a tie
    graph, start = build_graph(np.stack(rows["vector"]).astype(np.float32))
    return rows.assign(node=rows.index, neighbours=list(graph.astype(np.int32)), start=start)


def _searcher(k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(queries):
            return pd.DataFrame({"query_id": [], "first_id": [], "h1": [], "h2": [], "distance": []})
        index = index.sort_values("node").reset_index(drop=True)
        exact = np.stack(index["vector"]).astype(np.float64)
        vectors, graph = exact.astype(np.float32), np.stack(index["neighbours"])
        parts = []
        for at in range(0, len(queries), BATCH):
            some = queries.iloc[at : at + BATCH]
            points = np.stack(some["vector"]).astype(np.float64)
            if len(index) <= SEARCH_BEAM:  # the beam holds the whole shard
                found = np.tile(np.arange(len(index)), (len(some), 1))
            else:
                found, _ = beam_search(vectors, graph, int(index["start"][0]), points.astype(np.float32), SEARCH_BEAM)
            distances = np.sqrt(_squared(exact, found, points))
            best = np.lexsort((found, distances), axis=1)[:, :k]  # nodes are numbered by id
            rows = np.arange(len(some))[:, None]
            node, distance = found[rows, best].ravel(), distances[rows, best].ravel()
            query = np.repeat(some["query_id"].to_numpy(), best.shape[1])
            hit = node != NONE
            named = index[["id", "h1", "h2"]].iloc[node[hit]].rename(columns={"id": "first_id"}).reset_index(drop=True)
            parts.append(named.assign(query_id=query[hit], distance=distance[hit])[["query_id", "first_id", "h1", "h2", "distance"]])
        return pd.concat(parts)

    return search


def nearest_neighbours(
    embeddings: DataFrame,
    queries: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows of each row where ``queries`` holds.

    ``score`` is the Euclidean distance; ties go to the smaller id. Rows
    without an id and vectors that are null, empty or zero, or that hold null
    or non-finite components, take no part. Repeated rows count once. Vectors
    are compared with those of their own length only. Fewer than ``k`` others
    are all returned.
    """
    shared_dir(embeddings.sparkSession)
    own = F.col(vector).cast("array<double>")
    usable = F.forall(own, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(own, lambda x: x != 0)
    valid = (
        embeddings.select(F.col(id_col).cast("long").alias("id"), own.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
        .where(F.col("id").isNotNull() & usable)
        .select("*", F.size("vector").alias("length"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
        .dropDuplicates(["id", "h1", "h2"])
        .checkpoint()
    )
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest others.
    members = top_k_per_group(valid.drop("asks"), ["h1", "h2"], [F.col("id")], k + 1, salt_col="id").checkpoint()
    # Cuts among equally distant vectors go by the smallest id that has each.
    nodes = members.where(F.col("rank") == 1).select("length", "id", "vector", "h1", "h2")
    asked = valid.where("asks").select("length", F.col("id").alias("query_id"), "vector")
    shards = max(1, math.ceil(nodes.count() / shard_vectors))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    index = (
        nodes.withColumn("shard", F.pmod("h2", F.lit(shards)).cast("int"))
        .repartitionById(shards, "shard")  # a task of its own for each shard
        .groupBy("length", "shard")
        .applyInPandas(
            _build_shard,
            "length int, shard int, id long, h1 long, h2 long, vector array<double>, node long, neighbours array<int>, start long",
        )
        .checkpoint()
    )
    # Each shard meets each block of queries in a task of its own.
    task = (F.col("shard") * blocks + F.col("block")).alias("task")
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("*", task)
    spread = (
        asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .select("length", "query_id", "vector", task)
    )
    tasks = shards * blocks
    found = (
        copies.repartitionById(tasks, "task")
        .groupBy("length", "task")
        .cogroup(spread.repartitionById(tasks, "task").groupBy("length", "task"))
        .applyInPandas(_searcher(k + 1), "query_id long, first_id long, h1 long, h2 long, distance double")
    )
    best = Window.partitionBy("query_id").orderBy("distance", "first_id", "h1", "h2")
    nearest = found.withColumn("near", F.row_number().over(best)).where(F.col("near") <= k + 1).drop("near")
    rank = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        nearest.join(members.select("h1", "h2", "id"), ["h1", "h2"])
        .where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), F.col("distance").alias("score"))
    )
