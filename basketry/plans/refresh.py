"""Bring the stored warehouse up to date from a newer extract, writing only what changed.

Stored and new rows are compared by primary key and by two hashes of their values,
so only keys and hashes are shuffled, not whole rows. The changed rows of all five
tables are written as one snapshot on top of the current one. It counts once it is
published, so a refresh that stops on the way changes nothing, and the next one
finds the same changes again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.integrity import union_all
from basketry.plans.loading import conform
from basketry.session import shared_dir
from basketry.sources.schemas import PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from basketry.sources.warehouse import SnapshotStore

CHANGE_SCHEMA = "table_name string, row_key bigint, change string"


class RepeatedKeys(ValueError):
    """Rows of a table cannot be told apart by their primary key."""


def _digests(frame: DataFrame, key: str, stored: bool) -> DataFrame:
    """Each row's key and two hashes of its values; a null differs from every value, and from a null elsewhere."""
    values = [part for name in frame.columns for part in (F.col(name), F.col(name).isNull())]
    return frame.select(
        key, F.lit(stored).alias("stored"), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")
    )


def find_changes(stored: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """(key, change) of each row to insert, update or delete so that ``stored`` becomes ``extract``.

    Both have the same columns. Nulls equal nulls, and text is compared byte for
    byte. A key that is null or repeated on either side is a ``RepeatedKeys`` error.
    """
    shared_dir(stored.sparkSession)
    both = _digests(stored, key, True).unionByName(_digests(extract, key, False))
    rows = both.groupBy(key).agg(
        F.count_if("stored").alias("old"),
        F.count_if(~F.col("stored")).alias("new"),
        ((F.min("a") != F.max("a")) | (F.min("b") != F.max("b"))).alias("differs"),
    )
    unclear = F.col(key).isNull() | (F.greatest("old", "new") > 1)
    change = F.when(unclear, "unclear").when(F.col("old") == 0, "inserted").when(F.col("new") == 0, "deleted").when(F.col("differs"), "updated")
    changes = rows.select(key, change.alias("change")).where("change is not null").checkpoint()
    if example := changes.where("change = 'unclear'").first():
        raise RepeatedKeys(f"{key} {example[0]} is missing or held by several rows")
    return changes


def refresh_warehouse(spark: SparkSession, extract: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Make the five tables under ``root`` equal to ``extract``; (table_name, row_key, change) of each changed row.

    ``extract`` has the tables under their warehouse names. All are updated or
    none. Without any difference nothing is written.
    """
    store = SnapshotStore(spark, root)
    current, refreshed = store.current(), store.new_snapshot_id()
    changed = False
    for table, schema in WAREHOUSE_SCHEMAS.items():
        key, new = PRIMARY_KEYS[table], conform(extract[table], schema)
        changes = find_changes(conform(store.read(table, current), schema), new, key).withColumnRenamed("change", "_change")
        present = new.join(changes.where("_change != 'deleted'"), key).select(*new.columns, "_change")
        gone = changes.where("_change = 'deleted'")
        store.write(refreshed, {table: present.unionByName(gone, allowMissingColumns=True)})
        changed = changed or not changes.isEmpty()
    if not changed:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    store.publish(refreshed, base=current)
    return logged_changes(spark, root, [refreshed])


def logged_changes(spark: SparkSession, root: str, snapshot_ids: list[str]) -> DataFrame:
    """(table_name, row_key, change) of each row that the given refreshes changed."""
    store = SnapshotStore(spark, root)
    return union_all(
        [
            store.changed_rows(table, snapshot_ids).select(
                F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), F.col("_change").alias("change")
            )
            for table, key in PRIMARY_KEYS.items()
        ]
    )
