"""The current order status table, kept up to date by merging event batches.

The table is stored as a base (each order's status as exported) plus one
folder per applied batch holding only that batch's winning event per
order. The current table takes, per order, the newest event across all
batches (latest changed_at, then the larger update_id) and falls back to
the newest base. So applying a batch writes in proportion to the batch, not
to the table, and the order batches are applied in does not matter.

A log names the bases and batches that were written to the end. Readers only
see those; a write that was interrupted is simply done again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketry.plans.events import latest_events

BASE_SCHEMA = "order_id bigint, customer_id bigint, status string"
EVENT_SCHEMA = "order_id bigint, status string, changed_at timestamp_ntz, update_id bigint"
LOG_SCHEMA = "kind string, name string, path string, at timestamp"


class StatusStore:
    """The order status table under ``root``: bases and applied event batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _written(self, kind: str) -> dict[str, str]:
        """Name and path of each finished base or batch, oldest first."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
            return {r.name: r.path for r in log.where(F.col("kind") == kind).orderBy("at").collect()}
        except AnalysisException:
            return {}

    def _write(self, kind: str, name: str, frame: DataFrame) -> None:
        path = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        entry = self.spark.range(1).select(
            F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.lit(path).alias("path"), F.current_timestamp().alias("at")
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def initialise(self, orders: DataFrame) -> None:
        """Store each order's exported status as the base; a later export replaces it."""
        self._write("base", uuid.uuid4().hex, orders.select("order_id", "customer_id", "status"))

    def applied(self, batch_id: str) -> bool:
        return batch_id in self._written("batch")

    def apply_batch(self, batch_id: str, events: DataFrame) -> bool:
        """Store a batch's winning valid event per order; False if already applied."""
        if self.applied(batch_id):
            return False
        self._write("batch", batch_id, latest_events(events))
        return True

    def current_table(self) -> DataFrame:
        """order_id, customer_id, status, status_changed_at, source, update_id."""
        base = self.spark.read.schema(BASE_SCHEMA).parquet([*self._written("base").values()][-1])
        if batches := self._written("batch"):
            applied = self.spark.read.schema(EVENT_SCHEMA).parquet(*batches.values())
        else:
            applied = self.spark.createDataFrame([], EVENT_SCHEMA)
        winners = applied.groupBy("order_id").agg(
            F.max_by(F.struct("status", "changed_at", "update_id"), F.struct("changed_at", "update_id")).alias("w")
        ).select(
            "order_id",
            F.col("w.status").alias("new_status"),
            F.col("w.changed_at").alias("status_changed_at"),
            F.col("w.update_id").alias("update_id"),
        )
        merged = base.join(winners, "order_id", "full_outer")
        updated = F.col("status_changed_at").isNotNull()
        return merged.select(
            "order_id",
            "customer_id",
            F.when(updated, F.col("new_status")).otherwise(F.col("status")).alias("status"),
            "status_changed_at",
            F.when(updated, F.lit("update")).otherwise(F.lit("snapshot")).alias("source"),
            "update_id",
        )
