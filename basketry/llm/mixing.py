"""Mix sources to target weights by fitting each source's word budget exactly.

Every source gets a share of the mix by its weight. A source that is to give
more words than it has repeats its documents, at most ``most`` times. What a
source still owes after whole rounds is a subset-sum problem over document
lengths: how many documents of each length add up to the budget? A first,
proportional choice takes the same part of every length. A bounded-knapsack
dynamic program over the counts left closes the gap, to the word wherever some
choice of documents can. Documents are then picked by length: the wanted
number of each, in the order of a seeded hash.

Spark counts documents per source and length, and each source is solved in a
task of its own from those counts, never from its documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
GAP = 1 << 16  # words left to the dynamic program, beyond one document's length
BLOCK = 1 << 16  # documents of one source and length that are ranked together


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words in all.

    Never takes more than ``counts`` has. The sum is ``budget`` if the last
    gap can be filled exactly, else the largest sum found below it.
    """
    total = int((lengths * counts).sum())
    if budget >= total or total == 0:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    gap = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        if lengths[i] and gap > GAP:
            more = min(int(counts[i] - taken[i]), (gap - GAP) // int(lengths[i]))
            taken[i] += more
            gap -= more * int(lengths[i])
    # Bit s of ``sums`` says that s words can be reached; counts are split into powers of two.
    sums, within, steps = 1, (1 << (gap + 1)) - 1, []
    for i in order:
        left, pack = int(min(counts[i] - taken[i], gap // lengths[i] if lengths[i] else 0)), 1
        while left and not sums >> gap & 1:
            pack = min(pack, left)
            steps.append((sums, i, pack))
            sums |= (sums << (pack * int(lengths[i]))) & within
            left, pack = left - pack, pack * 2
        if sums >> gap & 1:
            break
    reached = sums.bit_length() - 1
    for before, i, pack in reversed(steps):
        if not before >> reached & 1:
            taken[i] += pack
            reached -= pack * int(lengths[i])
    return taken


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources by code point, null last, have the weights in turn, repeating. The
    targets add up to ``share`` of all sizes. None is above ``most`` times its
    source's size: what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    # Sources reach their ceiling in the order of ceiling / weight. The level is
    # what one unit of weight gets once all sources before this one are full; the
    # first source that holds its part sets it, and from there on it only falls.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = (F.sum("source_size").over(everything) * share - full) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    reached = F.when(F.col("source_size") * most >= F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(reached).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target"),
    )


def _length_plan(rows: pd.DataFrame) -> pd.DataFrame:
    """For one source: rounds that take every document, and how many of each length once more."""
    size, budget = int(rows["source_size"].iloc[0]), round(rows["target"].iloc[0])
    rounds = budget // size if size else 0
    extra = fit_budget(rows["size"].to_numpy(np.int64), rows["documents"].to_numpy(np.int64), budget - rounds * size) if size and budget > rounds * size else 0
    return rows.assign(rounds=rounds, extra=extra)


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Rows of ``documents`` (id, source, size) with ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document: 0 up to ``most``,
    which is a whole number. Documents of size 0 add nothing and are taken as
    often as their source's whole rounds. A null source is a source of its
    own. Rows that repeat an id are documents of their own. The choice depends
    on the rows and the seed only, not on their order or partitions.
    """
    shared_dir(documents.sparkSession)
    sized = documents.select(id_col, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).checkpoint()
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    same_source = F.col("l.source").eqNullSafe(F.col("t.source"))
    planned = (
        lengths.alias("l")
        .join(targets.alias("t"), same_source)
        .select("l.source", "size", "documents", "source_size", "target")
        .groupBy("source")
        .applyInPandas(
            _length_plan,
            "source string, size long, documents long, source_size long, target double, rounds long, extra long",
        )
        .checkpoint()
    )
    # Large groups of one source and length are cut into blocks by hash; each block
    # takes whole, in part or nothing, so no task ranks more than a block.
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    block = F.pmod(order, F.ceil(F.col("documents") / BLOCK))
    same_length = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size"))
    placed = (
        sized.alias("d")
        .join(planned.alias("p"), same_length)
        .select(f"d.{id_col}", "d.source", "d.size", "source_size", "target", "rounds", "extra", order.alias("_order"), block.alias("_block"))
    )
    group = ["source", "size", "_block"]
    earlier = Window.partitionBy("source", "size").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(
        *group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")
    )
    same_block = F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size")) & (F.col("a._block") == F.col("b._block"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "_block").orderBy("_order", id_col))
    return (
        placed.alias("a")
        .join(blocks.alias("b"), same_block)
        .select("a.*", "_before")
        .withColumn("copies", F.col("rounds") + (rank + F.col("_before") <= F.col("extra")).cast("long"))
        .select(id_col, "source", "size", "source_size", "target", "copies")
    )


def mixed_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **policy,
) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as :func:`mix_sources` takes it.

    Sizes are word counts. All columns are kept. Equal rows share the copies
    that fall to them.
    """
    identity = [
        F.col(id_col).alias("_id"),
        F.col(source).alias("_source"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_version"),
    ]
    named = documents.select("*", *identity)
    key = F.struct("_id", "_source", "_version")
    sized = documents.select(*identity, word_count(F.col(text)).alias("size")).select(key.alias("_key"), F.col("_source").alias("source"), "size")
    copies = (
        mix_sources(sized, "_key", **policy).groupBy("_key").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    )
    turn = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    own = F.floor(F.col("_copies") / F.col("_rows")) + (turn <= F.col("_copies") % F.col("_rows")).cast("long")
    return (
        named.withColumn("_key", key)
        .join(copies.where("_copies > 0"), "_key")
        .withColumn("_own", own)
        .where("_own > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_own").cast("int"))))
        .select(*documents.columns)
    )
