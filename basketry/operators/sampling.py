"""Rows drawn uniformly with replacement, without sorting or numbering the table.

Keys are hashed into buckets, and only the buckets' sizes are counted. A draw
picks a bucket and a place below the size of the largest bucket. If the bucket
has no such place, the draw tries again, so every key is equally likely. Then the
keys of the buckets that were hit are ranked, and no others.

Everything follows from hashes of the seed, the draw and the keys, so the same
rows come out however the table is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.draws import uniform_index
from basketry.session import shared_dir

LEAST_IN_BUCKET = 256  # on average; smaller buckets differ more in size, so more tries would fail
TRIES = 8  # of each draw, before those without a place are tried again


def _bucket_count(rows: int, n: int) -> int:
    """As many buckets as make counting them and ranking ``n`` of them about equal work."""
    return max(1, min(math.isqrt(rows * n), rows // LEAST_IN_BUCKET))


def draw_rows(frame: DataFrame, key: str, n: int, seed: int, rows: int | None = None) -> DataFrame:
    """``n`` rows of ``frame`` with ``draw`` = 1 to ``n``, uniform over the distinct values of ``key``.

    Rows that share a key are taken for copies, and count once. Missing keys are
    never drawn. There are no rows if ``n`` is 0 or ``frame`` has no key.
    ``rows`` says about how many ``frame`` has, where that is known for less than
    a count; the rows drawn depend on it.
    """
    spark = frame.sparkSession
    shared_dir(spark)
    named = frame.where(F.col(key).isNotNull())
    buckets = _bucket_count(named.count() if rows is None else rows, n) if n > 0 else 1
    placed = named.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), key), F.lit(buckets)))
    sizes = placed.select("_bucket", key).distinct().groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).checkpoint()
    largest = sizes.agg(F.max("_size")).first()[0]
    if n <= 0 or largest is None:
        return placed.limit(0).select(F.lit(0).cast("long").alias("draw"), *frame.columns)

    open_draws, found, tried = spark.range(1, n + 1).withColumnRenamed("id", "draw"), None, 0
    while True:
        tries = open_draws.withColumn("_try", F.explode(F.sequence(F.lit(tried), F.lit(tried + TRIES - 1))))
        aimed = tries.withColumn("_id", F.struct("draw", "_try")).select(
            "draw", "_try", uniform_index(seed, "bucket", "_id", buckets).alias("_bucket"), uniform_index(seed, "place", "_id", largest).alias("_place")
        )
        hits = aimed.join(sizes, "_bucket").where(F.col("_place") < F.col("_size"))
        settled = hits.groupBy("draw").agg(F.min(F.struct("_try", "_bucket", "_place")).alias("hit")).select("draw", "hit._bucket", "hit._place").checkpoint()
        found = settled if found is None else found.unionByName(settled)
        open_draws, tried = open_draws.join(settled, "draw", "left_anti").checkpoint(), tried + TRIES
        if open_draws.isEmpty():
            break

    hit = placed.join(found.select("_bucket").distinct(), "_bucket", "left_semi").dropDuplicates([key])
    ranked = hit.withColumn("_place", (F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1).cast("long"))
    return found.join(ranked, ["_bucket", "_place"]).select("draw", *frame.columns)
