"""The k item pairs bought together most often, counted exactly.

A pair's count is the number of baskets holding both items. Baskets are
split by size:

* small baskets (at most ``large_basket`` distinct items) form their pairs
  with a self-join on the basket, partially aggregated per task;
* large baskets never form all their pairs. For a candidate pair the
  number of large baskets holding both items is counted by looking the
  pair's items up in the large baskets' memberships.

The answer is found in rounds:

1. Items in fewer than ``t`` baskets cannot be in a pair seen ``t`` times
   (a pair occurs in at most as many baskets as its rarer item), so only
   items with at least ``t`` baskets take part.
2. The k best pairs of the small baskets get their exact total counts;
   the k-th best total ``T`` is a lower bound of the final k-th count.
3. A small-basket pair can still reach ``T`` only if its small count plus
   the fewer large baskets of its two items reaches ``T``; those pairs get
   exact totals too.
4. A pair seen in no small basket has at most as many large baskets as its
   rarer item, so only items in at least ``T`` large baskets can form such
   a pair; only their pairs inside large baskets are counted.

Every pair with a count of at least ``T`` is counted exactly by step 3 or
4, so the top k (ties broken by item ids) are exact. If fewer than k pairs
reach ``t``, ``t`` is lowered and the rounds repeat. One giant basket adds
at most 1 to any pair, so once ``T`` is 2 or more none of its pairs is
formed. Only the k-th best count returns to the driver per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import shared_dir


def _self_pairs(members: DataFrame) -> DataFrame:
    """(item_a, item_b, baskets) over baskets of ``members`` (basket, item), a < b."""
    left = members.select("basket", F.col("item").alias("item_a"))
    right = members.select("basket", F.col("item").alias("item_b"))
    return (
        left.join(right, "basket")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def _large_counts(pairs: DataFrame, large: DataFrame) -> DataFrame:
    """For each (item_a, item_b) of ``pairs``, the large baskets holding both."""
    holding_a = pairs.select("item_a", "item_b").join(
        large.select("basket", F.col("item").alias("item_a")), "item_a"
    )
    both = holding_a.join(large.select("basket", F.col("item").alias("item_b")), ["basket", "item_b"])
    return both.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("large_baskets"))


def _with_totals(pairs: DataFrame, large: DataFrame) -> DataFrame:
    """Pairs with their small count plus their exact large-basket count."""
    counted = pairs.join(_large_counts(pairs, large), ["item_a", "item_b"], "left")
    return counted.select(
        "item_a",
        "item_b",
        (F.col("small_baskets") + F.coalesce("large_baskets", F.lit(0))).alias("baskets"),
    )


def _kth_best(totals: DataFrame, k: int) -> int | None:
    best = totals.orderBy(F.desc("baskets"), "item_a", "item_b").limit(k)
    row = best.agg(F.count(F.lit(1)).alias("n"), F.min("baskets").alias("kth")).first()
    return row["kth"] if row["n"] == k else None


def top_pairs(
    baskets: DataFrame, k: int, large_basket: int = 32, start_threshold: int | None = None
) -> DataFrame:
    """(item_a, item_b, baskets) for the k most frequent pairs, item_a < item_b.

    ``baskets`` has columns (basket, item), one row per distinct item of a
    basket. Ties are broken by item_a, then item_b. The k result rows are
    materialised in the shared checkpoint folder; the intermediates are
    held only while the result is computed.
    """
    shared_dir(baskets.sparkSession)
    held: list[DataFrame] = []

    def hold(frame: DataFrame) -> DataFrame:
        held.append(frame.persist())
        return frame

    sizes = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("_size"))
    tagged = hold(
        baskets.join(sizes, "basket").select(
            "basket", "item", (F.col("_size") > large_basket).alias("large")
        )
    )
    items = hold(
        tagged.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.count_if("large").alias("large_n"))
    )
    top_items = items.orderBy(F.desc("n")).limit(k).agg(F.min("n").alias("kth")).first()
    any_large = tagged.where(F.col("large")).limit(1).count() > 0
    if start_threshold is None:
        # The k-th most frequent item bounds what a top-k pair can reach.
        start_threshold = max(1, (top_items["kth"] or 1) // 4)
    threshold = start_threshold
    while True:
        frequent = items.where(F.col("n") >= threshold).select("item")
        kept = tagged.join(frequent, "item")
        small = kept.where(~F.col("large")).select("basket", "item")
        large = hold(kept.where(F.col("large")).select("basket", "item"))
        small_pairs = hold(_self_pairs(small).withColumnRenamed("baskets", "small_baskets"))
        seed = small_pairs.orderBy(F.desc("small_baskets"), "item_a", "item_b").limit(k)
        seed_totals = _with_totals(seed, large) if any_large else seed.withColumnRenamed(
            "small_baskets", "baskets"
        )
        bound = _kth_best(seed_totals, k)
        if bound is not None and bound >= threshold:
            break
        if threshold == 1:
            bound = bound or 1
            break
        # A found k-th total is a valid lower bound; otherwise count everything.
        threshold = bound if bound is not None else 1
    if not any_large:
        # Without large baskets the small counts are the totals: every pair
        # reaching the bound is among the seed.
        result = seed_totals.checkpoint()
        for frame in held:
            frame.unpersist()
        return result.orderBy(F.desc("baskets"), "item_a", "item_b")
    large_n = items.select("item", "large_n")
    reachable = (
        small_pairs.join(large_n.withColumnRenamed("item", "item_a").withColumnRenamed("large_n", "la"), "item_a")
        .join(large_n.withColumnRenamed("item", "item_b").withColumnRenamed("large_n", "lb"), "item_b")
        .where(F.col("small_baskets") + F.least("la", "lb") >= bound)
        .select("item_a", "item_b", "small_baskets")
    )
    from_small = _with_totals(reachable, large)
    busy = items.where(F.col("large_n") >= bound).select("item")
    large_only = _self_pairs(large.join(busy, "item")).join(
        small_pairs.select("item_a", "item_b"), ["item_a", "item_b"], "left_anti"
    )
    counted = from_small.unionByName(large_only).where(F.col("baskets") >= bound)
    result = counted.orderBy(F.desc("baskets"), "item_a", "item_b").limit(k).checkpoint()
    for frame in held:
        frame.unpersist()
    return result.orderBy(F.desc("baskets"), "item_a", "item_b")
