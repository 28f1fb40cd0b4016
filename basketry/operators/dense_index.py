"""Number the rows of a DataFrame 0..n-1 in the order of a unique key.

Uniform draws from a set of ids with gaps (``customer_id`` 7, 19, 2003...)
need the ids numbered densely, and the numbering must not depend on the
partition count. The rows are range-partitioned and sorted by the key,
written once as a reliable checkpoint (so every later use sees the same
partitions), and each partition's row count becomes its offset. Only one
count per partition reaches the driver, and the offsets table, one row
per partition, is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import shared_dir


def number_in_order(ordered: DataFrame, index_col: str = "idx") -> DataFrame:
    """``ordered`` with ``index_col`` = the row's place, from 0, in the order the frame is sorted by."""
    shared_dir(ordered.sparkSession)
    stored = (
        ordered.withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    indexed = stored.join(F.broadcast(offsets), "_part").withColumn(
        index_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long")
    )
    return indexed.drop("_part", "_pos", "_rows", "_first", "_offset")


def dense_index(frame: DataFrame, key: str, index_col: str = "idx") -> tuple[DataFrame, int]:
    """``frame`` with ``index_col`` = rank of ``key`` (0-based), and the row count.

    ``key`` must be unique and non-null in ``frame``.
    """
    indexed = number_in_order(frame.repartitionByRange(key).sortWithinPartitions(key), index_col)
    return indexed, indexed.count()
