"""Loading the raw extracts into the warehouse, and writing results out.

* ``conform`` binds columns by name and casts them to the declared types
  (ANSI casts fail on values that do not convert).
* ``full_refresh_load`` replaces the stored tables with the input as is.
* ``validated_load`` writes a new snapshot, audits the 27 rules on what was
  written, and publishes the snapshot only when nothing is violated.
* ``quarantine_bad_rows`` splits dirty input into clean tables and
  quarantined rows with reasons.
* ``csv_round_trip``, ``export_report`` and ``run_all_reports`` write
  headed CSV and read it back.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.plans import reports
from basketry.plans.integrity import AUDIT_SCHEMA, audit, exact_row_counts, union_all
from basketry.session import run_folder
from basketry.sources.csv_io import read_csv, write_csv
from basketry.sources.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RANGE_CHECKS,
    RAW_NAME,
    RAW_SCHEMAS,
    REQUIRED_COLUMNS,
    WAREHOUSE_SCHEMAS,
    is_required,
)
from basketry.sources.warehouse import SnapshotStore

Tables = Mapping[str, DataFrame]


class SchemaMismatch(ValueError):
    """A table lacks a declared column."""


class LoadRejected(RuntimeError):
    """A validated load found rule violations; the audit rows are attached."""

    def __init__(self, snapshot_id: str, violations: list[tuple]):
        self.snapshot_id = snapshot_id
        self.violations = violations
        super().__init__(
            f"snapshot {snapshot_id} not published: {len(violations)} rules violated"
        )


def _as_stored(tables: Tables, name: str) -> DataFrame:
    """A raw table with the columns its files have; reading by the declared schema would hide missing ones."""
    return tables.as_stored(name) if hasattr(tables, "as_stored") else tables[name]


def conform(frame: DataFrame, schema: T.StructType) -> DataFrame:
    """The frame's declared columns, by name, in declared order and types.

    Extra columns are dropped; a missing column raises ``SchemaMismatch``;
    a value that cannot be cast fails the job when it is evaluated.
    """
    present = {name.lower(): name for name in frame.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {', '.join(missing)}")
    return frame.select(
        *[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def conformed_tables(tables: Tables) -> dict[str, DataFrame]:
    """The five warehouse tables conformed from their raw extracts.

    Every raw table is resolved here, before anything is written, so a
    missing table fails the load up front.
    """
    return {
        name: conform(_as_stored(tables, RAW_NAME[name]), schema) for name, schema in WAREHOUSE_SCHEMAS.items()
    }


def describe_schema(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: table, position, name, Spark type, required."""
    rows = [
        (table, position, field.name, field.dataType.simpleString(), is_required(table, field.name))
        for table, frame in frames.items()
        for position, field in enumerate(frame.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, required boolean",
    )


def conform_schema(spark: SparkSession, tables: Tables) -> DataFrame:
    """Describe the conformed warehouse tables, once all their values have been converted.

    A missing column or a value that cannot be converted is an error.
    """
    frames = conformed_tables(tables)
    for frame in frames.values():
        frame.agg(*[F.count(c) for c in frame.columns]).collect()
    return describe_schema(spark, frames)


def full_refresh_load(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Replace the stored tables with the input, rows kept as given.

    Each table is overwritten in place, so repeated runs (or a rerun after
    a stopped one) leave exactly one copy of the input. Returns the stored
    row counts, read back from what was written.
    """
    frames = conformed_tables(tables)
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(f"{root}/{name}")
    return stored_row_counts(spark, root, list(frames))


def stored_row_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return union_all(
        [
            spark.read.parquet(f"{root}/{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in names
        ]
    )


@dataclass
class LoadResult:
    snapshot_id: str
    published: bool
    audit: DataFrame


def validated_load(
    spark: SparkSession, tables: Tables, root: str, raise_on_violation: bool = False
) -> LoadResult:
    """Write, audit and publish a snapshot of the five tables.

    The audit runs on the written files, so it sees exactly what readers
    would see. Only its 27 counts come back to the driver. When any count
    is non-zero the snapshot stays unpublished and the previous one stays
    current; with ``raise_on_violation`` a ``LoadRejected`` is raised.
    """
    store = SnapshotStore(spark, root)
    frames = conformed_tables(tables)
    snapshot_id = store.new_snapshot_id()
    store.write(snapshot_id, frames)
    written = {name: store.read(name, snapshot_id) for name in frames}
    audit_path = f"{store.snapshot_path(snapshot_id)}/_audit"
    audit(written).coalesce(1).write.mode("overwrite").parquet(audit_path)
    result = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
    violations = [tuple(r) for r in result.where(F.col("violations") > 0).collect()]
    if not violations:
        store.publish(snapshot_id)
    elif raise_on_violation:
        raise LoadRejected(snapshot_id, violations)
    return LoadResult(snapshot_id, not violations, result)


QUARANTINE_SCHEMA = "table_name string, row_key bigint, reason string, column_name string"


def _reason(condition: F.Column, reason: str, column: str) -> F.Column:
    return F.when(condition, F.struct(F.lit(reason).alias("reason"), F.lit(column).alias("column_name")))


class QuarantineSplit(NamedTuple):
    """One table split: clean rows, rejected rows with their reasons, and the
    reason list (table_name, row_key, reason, column_name)."""

    clean: DataFrame
    rejected: DataFrame
    reasons: DataFrame


def quarantine_bad_rows(tables: Tables) -> dict[str, QuarantineSplit]:
    """Per raw table: clean rows, rejected rows and the reasons they were rejected.

    Exact repeats collapse to one row first. A row is quarantined for every
    rule it breaks: a key shared with another distinct row, a null key, a
    null required column, a non-null reference without a parent in the raw
    parent table, or a rating out of range.
    """
    required: dict[str, list[str]] = {}
    for table, column in REQUIRED_COLUMNS:
        required.setdefault(table, []).append(column)
    out = {}
    for table, key in PRIMARY_KEYS.items():
        raw = RAW_NAME[table]
        rows = tables[raw].distinct()
        shared = (
            rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1)
            .select(key, F.lit(True).alias("_shared"))
        )
        flagged = rows.join(shared, key, "left")
        checks = [
            _reason(F.col("_shared").isNotNull(), "duplicate_key", key),
            _reason(F.col(key).isNull(), "null_key", key),
        ]
        checks += [_reason(F.col(c).isNull(), "not_null", c) for c in required.get(table, [])]
        for child, column, parent, parent_column in FOREIGN_KEYS:
            if child != table:
                continue
            flag = f"_has_{column}"
            parents = (
                tables[RAW_NAME[parent]]
                .select(F.col(parent_column).alias(column))
                .distinct()
                .withColumn(flag, F.lit(True))
            )
            flagged = flagged.join(parents, column, "left")
            checks.append(
                _reason(F.col(column).isNotNull() & F.col(flag).isNull(), "bad_reference", column)
            )
        for range_table, column, low, high in RANGE_CHECKS:
            if range_table == table:
                checks.append(
                    _reason(
                        F.col(column).isNotNull() & ~F.col(column).between(low, high),
                        "out_of_range",
                        column,
                    )
                )
        columns = rows.columns
        judged = flagged.select(*columns, F.filter(F.array(*checks), lambda r: r.isNotNull()).alias("_reasons"))
        path = run_folder(judged.sparkSession, "judged-rows")
        judged.write.parquet(path)
        reasoned = judged.sparkSession.read.schema(judged.schema).parquet(path)
        clean = reasoned.where(F.size("_reasons") == 0).select(*columns)
        rejected = reasoned.where(F.size("_reasons") > 0).select(
            *columns, F.col("_reasons").alias("reasons")
        )
        reasons = rejected.select(
            F.lit(raw).alias("table_name"),
            F.col(key).cast("long").alias("row_key"),
            F.explode("reasons").alias("r"),
        ).select("table_name", "row_key", "r.reason", "r.column_name").distinct()
        out[raw] = QuarantineSplit(clean, rejected, reasons)
    return out


def write_quarantine(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Write clean tables, rejected rows and the reason list under ``root``.

    ``clean/<table>`` can be loaded as a valid snapshot; ``rejected/<table>``
    keeps every rejected row with its reasons for repair. Returns the
    reason list read back from what was written.
    """
    split = quarantine_bad_rows(tables)
    for raw, parts in split.items():
        parts.clean.write.mode("overwrite").parquet(f"{root}/clean/{raw}")
        parts.rejected.write.mode("overwrite").parquet(f"{root}/rejected/{raw}")
        parts.reasons.write.mode("overwrite").parquet(f"{root}/quarantine/{raw}")
    return reduce(
        lambda a, b: a.unionByName(b),
        [spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine/{raw}") for raw in split],
    )


def dedupe_exact_rows(spark: SparkSession, tables: Tables, root: str, names: list[str]) -> DataFrame:
    """Write each table without exact repeats; report rows in, out and removed."""
    counts = []
    for name in names:
        path = f"{root}/{name}"
        tables[name].distinct().write.mode("overwrite").parquet(path)
        counts.append(exact_row_counts(tables[name], spark.read.parquet(path), name))
    return union_all(counts)


# CSV outputs --------------------------------------------------------------------


def csv_round_trip(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Write each table as headed CSV, read it back, and count mismatched rows."""
    results = []
    for name in ["customers", "products", "shop_orders", "order_items", "reviews"]:
        schema = RAW_SCHEMAS[name]
        source = conform(_as_stored(tables, name), schema)
        path = f"{root}/{name}"
        write_csv(source, path)
        back = read_csv(spark, path, schema)
        mismatched = source.exceptAll(back).unionByName(back.exceptAll(source))
        row_count = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        mismatch_count = mismatched.agg(F.count(F.lit(1)).alias("mismatched_rows")).select(
            F.lit(name).alias("table_name"), "mismatched_rows"
        )
        results.append(row_count.join(mismatch_count, "table_name"))
    return union_all(results)


def export_report(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    """Write a sorted report as one headed CSV file and read it back in order."""
    write_csv(result, path, single_file=True)
    return read_csv(spark, path, result.schema)


def run_all_reports(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Run the five reports in order, write each under its name, count rows written.

    A failing report raises and stops the run, so later reports write
    nothing. Row counts come from reading the written files.
    """
    written = []
    for name, build in reports.REPORTS.items():
        result = build(tables)
        path = f"{root}/{name}"
        # Bounded reports go to one file; the per-product report stays split
        # into range-sorted part files, read in file-name order.
        write_csv(result, path, single_file=name in reports.BOUNDED_REPORTS)
        written.append((name, path, result.schema))
    return union_all(
        [
            read_csv(spark, path, schema)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("query"), "row_count")
            for name, path, schema in written
        ]
    )


# DuckDB SQL stating the results, over views named like the raw tables.

FULL_REFRESH_LOAD_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'reviews', count(*) FROM reviews
"""

DEDUPE_EXACT_ROWS_SQL = """
WITH c AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_out
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
  UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
  UNION ALL SELECT 'order_updates', (SELECT count(*) FROM order_updates),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)))
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS removed FROM c
"""

CSV_ROUND_TRIP_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, 0::BIGINT AS mismatched_rows FROM customers
UNION ALL SELECT 'products', count(*), 0 FROM products
UNION ALL SELECT 'shop_orders', count(*), 0 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 0 FROM order_items
UNION ALL SELECT 'reviews', count(*), 0 FROM reviews
"""


def csv_write_table(spark: SparkSession, frame: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write one table as headed CSV, replacing earlier output, and read it back."""
    conformed = conform(frame, schema)
    write_csv(conformed, path)
    return read_csv(spark, path, schema)


def csv_read_dataset(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the five raw tables from headed CSV folders ``<root>/<table>``.

    Every table is resolved before any is returned, so a missing one fails
    the whole read.
    """
    return {
        name: read_csv(spark, f"{root}/{name}", RAW_SCHEMAS[name])
        for name in ["customers", "products", "shop_orders", "order_items", "reviews"]
    }
