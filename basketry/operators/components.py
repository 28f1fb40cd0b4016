"""Connected components by label propagation with pointer jumping.

Every node carries a label, at first the smallest id among itself and its
neighbours. In each round an edge offers the label at one end to the node at
the other end and to the node which that end's old label names, so a smaller
label reaches a whole tree of nodes at once; then every label is replaced by
its label's own label. Long chains settle in about log2(length) rounds. The
loop ends when no label changes; there is no limit on rounds.

All steps are joins and ``min`` aggregates. The aggregates combine inside
each task before the shuffle, and adaptive execution splits the joins on a
node with very many edges. Each round's labels are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import shared_dir


def linked_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that occurs in ``edges``.

    ``component`` is the smallest node id reachable. An edge from a node to
    itself keeps the node in the result; edges with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    known = edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).where("src is not null and dst is not null")
    both = (
        known.unionByName(known.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = (
        both.groupBy("src")
        .agg(F.min("dst").alias("low"))
        .select(F.col("src").alias("node"), F.least("src", "low").alias("label"))
        .checkpoint()
    )
    while True:
        ends = labels.select(F.col("node").alias("dst"), F.col("label").alias("offer"))
        offers = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .join(ends, "dst")
            .where(F.col("offer") < F.col("label"))
        )
        lowered = (
            labels.select("node", "label", F.col("label").alias("old"))
            .unionByName(offers.select(F.col("src").alias("node"), F.col("offer").alias("label")), allowMissingColumns=True)
            .unionByName(offers.select(F.col("label").alias("node"), F.col("offer").alias("label")), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        above = lowered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        updated = (
            lowered.join(above, "label").select("node", F.col("next").alias("label"), "old").checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) for every node with at least one key.

    Nodes that share a key belong together, transitively. Each key links its
    nodes to its smallest node, a star instead of all pairs, so a key shared
    by very many nodes adds one edge per node.
    """
    members = edges.select(F.col(node).alias("node"), F.col(key).alias("key"))
    centres = members.groupBy("key").agg(F.min("node").alias("centre"))
    stars = members.join(centres, "key").select("node", "centre")
    return linked_components(stars, "node", "centre").withColumnRenamed("node", node)
