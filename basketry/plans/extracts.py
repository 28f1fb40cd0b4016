"""Load raw extracts that may hold faulty rows, and report over the published result.

``load_extracts`` sets aside every row that breaks an integrity rule, and then
the rows that refer to it, so that the rest always makes a valid snapshot.
``snapshot_reports`` reads that snapshot alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.dense_index import number_in_order
from basketry.plans import reports
from basketry.plans.integrity import union_all
from basketry.plans.loading import conformed_tables, validated_load
from basketry.sources.csv_io import write_csv
from basketry.sources.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RANGE_CHECKS,
    RAW_NAME,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
)
from basketry.sources.tables import Tables
from basketry.sources.warehouse import SnapshotStore

# What identifies a row of each report, and the amount it is about.
REPORT_ITEMS = {
    "top_customers_by_revenue": ("customer_id", "total_revenue"),
    "product_performance_with_reviews": ("product_id", "total_revenue"),
    "complete_order_details": ("order_id", "subtotal"),
    "category_sales_summary": ("category", "total_revenue"),
    "customer_engagement_metrics": ("customer_id", "total_spent"),
}


def _with_shared(rows: DataFrame, column: str, flag: str) -> DataFrame:
    """``rows`` with ``flag`` true where another row has the same non-null value in ``column``."""
    repeated = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return rows.join(repeated.select(column, F.lit(True).alias(flag)), column, "left")


def _reasons(*checks: tuple[Column, str]) -> Column:
    named = [F.when(condition, F.lit(reason)) for condition, reason in checks]
    return F.filter(F.array(*named), lambda r: r.isNotNull()) if named else F.array().cast("array<string>")


def _distinct_by_key(table: str, rows: DataFrame) -> DataFrame:
    """The distinct rows, dealt by key, so that they need not move again to find shared keys."""
    return rows.repartition(PRIMARY_KEYS[table]).distinct()


def _judge(table: str, rows: DataFrame, kept: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``faults``, the rules each row breaks, and ``orphaned``, its references to no kept row."""
    key, columns = PRIMARY_KEYS[table], rows.columns
    judged = rows.withColumn("_shared_key", F.count(key).over(Window.partitionBy(key)) > 1)
    faults = [(F.col(key).isNull(), f"null key {key}"), (F.col("_shared_key"), f"shared key {key}")]
    for column in [c for t, c in UNIQUE_COLUMNS if t == table]:
        judged = _with_shared(judged, column, f"_shared_{column}")
        faults.append((F.col(f"_shared_{column}").isNotNull(), f"shared {column}"))
    faults += [(F.col(c).isNull(), f"null {c}") for t, c in REQUIRED_COLUMNS if t == table]
    faults += [(~F.col(c).between(low, high), f"{c} out of range") for t, c, low, high in RANGE_CHECKS if t == table]
    orphaned = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            parents = kept[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_has_{column}"))
            judged = judged.join(parents, column, "left")
            orphaned.append((F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(), f"no row for {column}"))
    return judged.select(*columns, _reasons(*faults).alias("faults"), _reasons(*orphaned).alias("orphaned"))


def load_extracts(spark: SparkSession, extracts: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish the valid rows of the five extracts as a new snapshot; count what became of all rows.

    Exact repeats collapse to one row. Rows that break a rule are faulty, and
    rows with a reference to no loaded row are orphaned; parents are judged
    before their children, so one pass finds all orphans. Both kinds are
    written with their reasons below ``root/set_aside``. All extracts are
    parsed in full before anything is written. The snapshot is audited before
    it is published, and ``LoadRejected`` leaves the previous one current.
    """
    frames = conformed_tables(extracts)
    extract_rows = {
        table: frame.agg(F.count(F.lit(1)), *[F.count(c) for c in frame.columns]).first()[0] for table, frame in frames.items()
    }
    run, kept, counts = SnapshotStore.new_snapshot_id(), {}, []
    is_faulty, is_orphaned = F.size("faults") > 0, F.size("orphaned") > 0
    for table in PRIMARY_KEYS:  # parents come first
        columns, path = frames[table].columns, f"{root}/judged/{run}/{table}"
        _judge(table, _distinct_by_key(table, frames[table]), kept).write.parquet(path)
        judged = spark.read.parquet(path)
        judged.where(is_faulty | is_orphaned).write.parquet(f"{root}/set_aside/{run}/{table}")
        kept[table] = judged.where(~is_faulty & ~is_orphaned).select(*columns)
        counts.append(
            judged.agg(
                F.lit(table).alias("table_name"),
                F.lit(extract_rows[table]).cast("long").alias("extract_rows"),
                (F.lit(extract_rows[table]) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
                F.count_if(is_faulty).alias("faulty_rows"),
                F.count_if(~is_faulty & is_orphaned).alias("orphaned_rows"),
                F.count_if(~is_faulty & ~is_orphaned).alias("loaded_rows"),
            )
        )
    validated_load(spark, {RAW_NAME[table]: frame for table, frame in kept.items()}, root, raise_on_violation=True)
    return union_all(counts)


def published_tables(spark: SparkSession, root: str) -> Tables:
    """The five tables of the current snapshot, under the names the reports use; fails if none is published."""
    store = SnapshotStore(spark, root)
    snapshot = store.current()
    if snapshot is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return Tables(spark, frames={raw: store.read(table, snapshot) for table, raw in RAW_NAME.items()})


def snapshot_reports(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Run the five reports over the published snapshot; write each as headed CSV, and list all their rows.

    Returns (report, position, item, amount), with positions from 1 in each
    report's own order.
    """
    tables, rows = published_tables(spark, root), []
    for name, build in reports.REPORTS.items():
        numbered = number_in_order(build(tables), "position")
        write_csv(numbered.drop("position"), f"{output}/{name}", single_file=name in reports.BOUNDED_REPORTS)
        item, amount = REPORT_ITEMS[name]
        rows.append(
            numbered.select(
                F.lit(name).alias("report"),
                (F.col("position") + 1).alias("position"),
                F.col(item).cast("string").alias("item"),
                F.col(amount).cast("double").alias("amount"),
            )
        )
    return union_all(rows)
