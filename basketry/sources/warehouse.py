"""A folder of versioned table snapshots with a publish log.

Parquet has no multi-table transaction, so a load writes every table of a
new snapshot into its own folder and only then appends the snapshot id to
a small publish log. Readers open the newest published snapshot, so a
failed or half-written load is never seen and the previous snapshot stays
current. The log is itself a Spark table (JSON lines), so the store works
on any file system Spark can write to. It assumes one writer at a time.

A snapshot may also hold only the rows that changed since another one, its base.
Its tables then have a column ``_change``: inserted, updated or deleted.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketry.sources.schemas import PRIMARY_KEYS

LOG_SCHEMA = "snapshot_id string, published_at timestamp_ntz, base string"


class SnapshotStore:
    """Versioned snapshots of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    @staticmethod
    def new_snapshot_id() -> str:
        stamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def snapshot_path(self, snapshot_id: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}"

    def table_path(self, snapshot_id: str, table: str) -> str:
        return f"{self.snapshot_path(snapshot_id)}/{table}"

    def write(self, snapshot_id: str, tables: dict[str, DataFrame]) -> None:
        """Write tables into a snapshot; rewriting the same snapshot replaces it."""
        for name, frame in tables.items():
            frame.write.mode("overwrite").parquet(self.table_path(snapshot_id, name))

    def publish(self, snapshot_id: str, base: str | None = None) -> None:
        """Make a fully written snapshot the current one; with ``base`` it holds the changes since that one."""
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(snapshot_id, now, base)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)

    def published(self) -> DataFrame:
        """The publish log, oldest first."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def current(self) -> str | None:
        """The newest published snapshot id, or None."""
        latest = self.published().agg(
            F.max_by("snapshot_id", F.struct("published_at", "snapshot_id"))
        ).first()
        return latest[0] if latest else None

    def is_published(self, snapshot_id: str) -> bool:
        return self.published().where(F.col("snapshot_id") == snapshot_id).limit(1).count() > 0

    def with_bases(self, snapshot_id: str | None = None) -> list[str]:
        """A snapshot, by default the current one, after all that it builds on: the first one is whole."""
        snapshot_id = snapshot_id or self.current()
        if snapshot_id is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        bases = {r.snapshot_id: r.base for r in self.published().where(F.col("base").isNotNull()).collect()}
        chain = [snapshot_id]
        while chain[0] in bases:
            chain.insert(0, bases[chain[0]])
        return chain

    def read(self, table: str, snapshot_id: str | None = None) -> DataFrame:
        """A table of the given snapshot, by default the current one, with all changes applied."""
        whole, *changed = self.with_bases(snapshot_id)
        stored = self.spark.read.parquet(self.table_path(whole, table))
        if not changed:
            return stored
        key = PRIMARY_KEYS[table]
        changes = self.changed_rows(table, changed)
        newest = changes.groupBy(key).agg(F.max_by(F.struct("_change", *stored.columns), "_order").alias("row"))
        present = newest.where(F.col("row._change") != "deleted").select("row.*").drop("_change")
        return stored.join(newest.select(key), key, "left_anti").select(stored.columns).unionByName(present)

    def changed_rows(self, table: str, snapshot_ids: list[str]) -> DataFrame:
        """The rows of snapshots that hold changes, with ``_order`` = the place of the snapshot in the list."""
        rows = [
            self.spark.read.parquet(self.table_path(snapshot_id, table)).withColumn("_order", F.lit(order))
            for order, snapshot_id in enumerate(snapshot_ids)
        ]
        return reduce(DataFrame.unionByName, rows)

    def compact(self, tables: list[str]) -> str:
        """Publish the current tables as a whole snapshot, so that readers need not apply changes; its id."""
        current, snapshot_id = self.current(), self.new_snapshot_id()
        self.write(snapshot_id, {table: self.read(table, current) for table in tables})
        self.publish(snapshot_id)
        return snapshot_id
