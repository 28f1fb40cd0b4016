"""The trie of conversations: which of them begin alike, and how much that saves.

A node of depth d stands for the first d turns of one or more conversations. It
is told by a 128-bit hash of those turns, where each turn's hash depends on its
place.

Turns are hashed in blocks of fixed length first, and the conversations are grouped
block by block. Where all conversations of a group go on with the same block, the
nodes inside it have the same members, so nothing more needs to be compared. Only
where they part are the single turns inside the blocks looked at, once for each
distinct block however many conversations hold it.

Sums over a node's subtree need no walk along the trie. The conversation with the
smallest id in a node owns it, and so a conversation owns the nodes from some depth
on to its end. A node's subtree is then what its members own, without what its
owner has above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.mixing import word_count
from basketry.operators.dense_index import number_in_order

BLOCK_TURNS = 4
CHUNK = 1 << 16  # rows of one conversation that a window holds
HEAD = 64  # characters of a text by which turns of equal number are sorted


def _root() -> Column:
    """The key of no turns at all."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _xor(x: Column, y: Column) -> Column:
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def _running(frame: DataFrame, group: str, at: str, value: str, total: Callable, add: Callable) -> DataFrame:
    """``frame`` with ``value`` replaced by its total up to and including each row of ``group``, in order of ``at``.

    No window holds more than ``CHUNK`` places; what earlier chunks add up to is joined in.
    """
    chunks = frame.withColumn("_chunk", F.floor(F.col(at) / CHUNK))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        chunks.groupBy(group, "_chunk").agg(total(value).alias("_own"))
        .select(group, "_chunk", total("_own").over(earlier).alias("_before"))
        .where("_chunk > 0")
    )
    within = total(value).over(Window.partitionBy(group, "_chunk").orderBy(at))
    joined = chunks.withColumn(value, within).join(before, [group, "_chunk"], "left")
    return joined.withColumn(value, F.when(F.col("_before").isNull(), F.col(value)).otherwise(add(F.col(value), F.col("_before")))).drop("_chunk", "_before")


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, start, key, last, turns) of (conv_id, turn, role, text).

    ``start`` and ``key`` are the hashes of a conversation before and after the
    block, ``last`` says whether it ends there, and ``turns`` has (depth, a, b, words)
    of each turn inside.
    """
    same = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    order = ["conv_id", "turn", "role", "head", "a"]
    light = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        same[0].alias("role"),
        F.substring(same[1], 1, HEAD).alias("head"),
        F.xxhash64(*same).alias("a"),
        F.xxhash64(F.lit(1), *same).alias("b"),
        word_count(same[1]).alias("words"),
    )
    numbered = number_in_order(light.repartitionByRange(*order).sortWithinPartitions(*order), "at")
    lengths = numbered.groupBy("conv_id").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n_turns"))
    depth = F.col("at") - F.col("first") + 1
    hashed = numbered.join(lengths, "conv_id").select(
        "conv_id",
        "n_turns",
        F.floor((depth - 1) / BLOCK_TURNS).alias("block"),
        F.struct(depth.alias("depth"), *[F.xxhash64(h, depth).alias(h) for h in ("a", "b")], "words").alias("turn"),
    )
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.bit_xor("turn.a").alias("a"),
        F.bit_xor("turn.b").alias("b"),
        F.array_sort(F.collect_list("turn")).alias("turns"),
        (F.max("turn.depth") == F.first("n_turns")).alias("last"),
    )
    own = F.struct(F.col("own_a").alias("a"), F.col("own_b").alias("b"))
    ends = blocks.withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    for part in ("a", "b"):
        ends = _running(ends, "conv_id", "block", part, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    key = F.struct("a", "b")
    return ends.select("conv_id", "block", _xor(key, own).alias("start"), key.alias("key"), "last", "turns")


def _refined(places: DataFrame, totals: dict[str, Callable]) -> DataFrame:
    """Values of nodes from those of blocks: added up over blocks only where conversations part."""
    alike = places.where(~F.col("parts")).select("key", *totals)
    return alike.unionByName(places.where("parts").groupBy("key").agg(*[total(c).alias(c) for c, total in totals.items()]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations' trie, and (key, conv_id) of the node where each one ends.

    ``turns`` has (conv_id, turn, role, text). A conversation's turns are taken
    in the order of ``turn``, missing numbers first and equal ones by role and
    text; a null role or text is empty; turns that repeat are turns of their own,
    and those without ``conv_id`` are left out. ``conversations`` may name more
    ``conv_id``, those without turns; they end at the root. Without any
    conversation there are no nodes.

    Nodes have ``key``, ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` in the
    subtree, and ``saved_tokens``: words of the subtree that need not be
    processed again when each node's last turn is processed once.
    """
    blocks = conversation_blocks(turns).checkpoint()
    named = blocks.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"))
    members = named.distinct().checkpoint()
    root = members.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")).where("n > 0")

    groups = blocks.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.first("start").alias("start"), F.first("turns").alias("turns")
    ).checkpoint()
    above = groups.select(F.col("key").alias("start"), F.col("n").alias("all")).unionByName(root.select(_root().alias("start"), F.col("n").alias("all")))
    steps = F.aggregate(
        "turns", F.array("start"), lambda keys, turn: F.concat(keys, F.array(_xor(F.element_at(keys, -1), turn)))
    )
    inside = F.transform(
        "turns", lambda turn, i: F.struct(turn["depth"].alias("depth"), turn["words"].alias("words"), F.get("steps", i).alias("parent"), F.get("steps", i + 1).alias("key"))
    )
    places = (
        groups.join(above, "start")
        .withColumn("steps", steps)
        .select(F.col("key").alias("block_key"), (F.col("n") < F.col("all")).alias("parts"), "n", "conv_id", F.inline(inside))
        .checkpoint()
    )
    found = _refined(places, {"n": F.sum, "conv_id": F.min, "depth": F.first, "words": F.first, "parent": F.first})
    top = root.select(_root().alias("key"), "n", "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), F.when(F.lit(False), _root()).alias("parent"))
    nodes = found.unionByName(top).checkpoint()

    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    valued = nodes.join(children, "key", "left").select(
        *nodes.columns,
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        ((F.col("n") - 1) * F.col("words")).alias("value"),
    ).checkpoint()
    owned = valued.groupBy("conv_id").agg(F.sum("value").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = [F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")]
    per_block = blocks.select("conv_id", F.col("key").alias("block_key")).join(owned, "conv_id").groupBy("block_key").agg(*sums)
    below = _refined(places.select("block_key", "parts", "key").join(per_block, "block_key"), {"saved": F.sum, "leaves": F.sum})
    below = below.unionByName(owned.agg(*sums).select(_root().alias("key"), "saved", "leaves"))

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upto = _running(valued.withColumn("upto", F.col("value")), "conv_id", "depth", "upto", F.sum, lambda x, y: x + y)
    trie = upto.join(below, "key").join(parents, "parent", "left").select(
        "key",
        "conv_id",
        "depth",
        "parent_conv_id",
        F.col("n").alias("n_convs"),
        "n_children",
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - F.col("upto") + F.col("value")).alias("saved_tokens"),
    )
    ends = blocks.where("last").select("key", "conv_id")
    without_turns = members.join(blocks.select("conv_id"), "conv_id", "left_anti").select(_root().alias("key"), "conv_id")
    return trie, ends.unionByName(without_turns)


def end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of the ids of the conversations that end at each node, ascending, comma-joined.

    The ids stream past in order, so a node where very many end takes no more memory.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha = None, None
        for frame in frames:
            done = []
            for a, b, conversation in zip(frame["a"], frame["b"], frame["conv_id"]):
                if (a, b) != current:
                    if current:
                        done.append((*current, sha.hexdigest()))
                    current, sha = (a, b), hashlib.sha256(str(conversation).encode())
                else:
                    sha.update(b",%d" % conversation)
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, sha.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = ends.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInPandas(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with the digest of the conversations that end at each."""
    trie, ends = prefix_trie(turns, conversations)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return trie.join(end_digests(ends), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("key")
