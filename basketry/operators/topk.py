"""Top k rows per group without sending a whole group to one task.

A window partitioned by the group alone sorts every row of a group in one
task; with few groups (five product categories) and many rows that task
holds a large share of the table. Here rows are first ranked within
(group, salt) buckets, which cuts each group into ``salt_buckets`` tasks,
and only the best k of every bucket survive into the final per-group rank.
The result is the same as a single window: a row outside its bucket's
top k cannot be in its group's top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    frame: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    salt_col: str,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first k rows of each group by ``order_cols``, ranked 1..k.

    ``order_cols`` must end on a unique key so the ranking is total, and
    ``salt_col`` is a column whose hash spreads rows of a group evenly.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, salt).orderBy(*order_cols)
    survivors = (
        frame.withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
