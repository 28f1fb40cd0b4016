"""Structured Streaming jobs over the order event feed and the order lines.

Every job reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder, and writes to a sink that tolerates a
micro-batch being replayed after a failure:

* append-only outputs use the Parquet file sink, whose commit log makes
  each micro-batch land exactly once;
* tables that change in place (latest status, window counts) are kept as
  a change log: ``foreachBatch`` writes only the rows a micro-batch changed
  under ``batch=<id>`` (overwritten if the batch is replayed), and readers
  take each key's row from the newest batch. A batch costs in proportion
  to what it changed, never to the size of the table;
* additive partial aggregates are appended under ``batch=<id>`` folders in
  the same way and summed when read.

Deduplication by event id keeps every id ever seen in the state store.
When the session names no state store provider the jobs use RocksDB, which
keeps that state on local disk in every executor instead of in memory.

``run_*`` helpers start a query, process everything available
(``trigger(availableNow=True)``) and wait, which is how a scheduled job
catches up; a long-running service would use a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.money import money
from basketry.functions.text import canonical_status
from basketry.operators.keys import product_attributes

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BROADCAST_IDS = 1_000_000  # order ids, some tens of MB in each executor


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of Parquet files under ``source`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _valid(events: DataFrame) -> DataFrame:
    return events.withColumn("status", canonical_status("status")).where(F.col("status").isNotNull())


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Change logs ----------------------------------------------------------------------


def write_changes(batch: DataFrame, log_root: str, batch_id: int) -> None:
    """Write a micro-batch's changed rows under ``batch=<id>``, replacing a replay."""
    batch.write.mode("overwrite").parquet(f"{log_root}/batch={batch_id:012d}")


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stream's Parquet output read with its schema; empty before anything was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return spark.createDataFrame([], schema)
        raise


WATERMARKED_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, status string, events bigint"
)
CUSTOMER_REVENUE_PARTS_SCHEMA = "customer_id bigint, order_id bigint, lines bigint, revenue decimal(28,2)"
CATEGORY_REVENUE_PARTS_SCHEMA = (
    "order_date date, category string, lines bigint, units bigint, revenue decimal(38,2)"
)


def latest_rows(spark: SparkSession, log_root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current table: for each key, its row from the newest batch.

    Keys compare null-safely (a null category is a key like any other)
    because grouping treats nulls as equal. A log without batches reads as
    an empty table of ``schema``.
    """
    try:
        log = spark.read.parquet(log_root)
    except Exception as missing:
        if "PATH_NOT_FOUND" in str(missing) or "UNABLE_TO_INFER_SCHEMA" in str(missing):
            return spark.createDataFrame([], schema)
        raise
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return newest.select(*keys, "row.*").select(*schema.fieldNames())


def compact_changes(
    spark: SparkSession, log_root: str, keys: list[str], schema: T.StructType, target_root: str
) -> None:
    """Fold a change log into a new log holding one batch: the current rows.

    The rows are written under the log's last batch id, so a stream
    restarted from its checkpoint with ``target_root`` as its log keeps
    adding batches with higher ids and readers see the same table. The old
    log is left as it is.
    """
    last = spark.read.parquet(log_root).agg(F.max("batch")).first()[0]
    current = latest_rows(spark, log_root, keys, schema)
    current.write.mode("overwrite").parquet(f"{target_root}/batch={last:012d}")


# Order events ---------------------------------------------------------------------


def dedupe_updates(events: DataFrame) -> DataFrame:
    """Each update_id once, on its first delivery."""
    return events.dropDuplicates(["update_id"])


def run_dedupe_updates(events: DataFrame, output: str, checkpoint: str) -> None:
    """Append each update_id once to a Parquet table at ``output``."""
    use_rocksdb_state(events.sparkSession)
    writer = dedupe_updates(events).writeStream.format("parquet").option("path", output).outputMode(
        "append"
    )
    _run(writer, checkpoint)


def latest_status(events: DataFrame) -> DataFrame:
    """Per order: the winning valid event and the number of distinct valid events."""
    return (
        _valid(events)
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            F.max_by(
                F.struct("status", "changed_at", "update_id"), F.struct("changed_at", "update_id")
            ).alias("w"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("order_id", "w.status", "w.changed_at", "w.update_id", "events")
    )


def run_latest_status(events: DataFrame, log_root: str, checkpoint: str) -> DataFrame:
    """Keep the latest status per order as a change log; return the current table."""
    use_rocksdb_state(events.sparkSession)
    result = latest_status(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, log_root, batch_id)

    _run(result.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return latest_rows(events.sparkSession, log_root, ["order_id"], result.schema)


def hourly_status_counts(events: DataFrame) -> DataFrame:
    """Valid events per hour of event time and status, late events included."""
    return (
        _valid(events)
        .dropDuplicates(["update_id"])
        .groupBy(F.window("changed_at", "1 hour"), "status")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "status",
            "events",
        )
    )


def run_hourly_status_counts(events: DataFrame, log_root: str, checkpoint: str) -> DataFrame:
    """Maintain hourly status counts, updating windows as late events arrive."""
    use_rocksdb_state(events.sparkSession)
    result = hourly_status_counts(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, log_root, batch_id)

    _run(result.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return latest_rows(events.sparkSession, log_root, ["window_start", "status"], result.schema)


def watermarked_status_counts(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly counts that close a window once event time passes it by ``lateness``.

    Events later than the watermark are dropped; a window is emitted once,
    when it closes, so the output can be appended. Watermarks need a
    zoned timestamp, so event time is read in the session time zone and
    window bounds are turned back into local timestamps.
    """
    return (
        _valid(events)
        .withColumn("event_time", F.col("changed_at").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("event_time", "1 hour"), "status")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "status",
            "events",
        )
    )


def run_watermarked_status_counts(
    events: DataFrame, output: str, checkpoint: str, lateness: str = "2 hours"
) -> None:
    use_rocksdb_state(events.sparkSession)
    writer = (
        watermarked_status_counts(events, lateness)
        .writeStream.format("parquet")
        .option("path", output)
        .outputMode("append")
    )
    _run(writer, checkpoint)


# Order lines ----------------------------------------------------------------------


def orders_of(lines: DataFrame, orders: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """The rows of ``orders`` that the lines of a micro-batch belong to.

    The batch's distinct order ids are sent to the tasks that scan ``orders``,
    so only matching orders leave those tasks. A batch with more than
    ``broadcast_ids`` orders is joined by a shuffle instead.
    """
    ids = lines.select("order_id").distinct()
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    return orders.join(ids, "order_id", "left_semi")


def _run_new_lines(lines: DataFrame, summarise, parts_root: str, checkpoint: str) -> None:
    """Write ``summarise`` of each micro-batch's lines not seen before under ``batch=<id>``."""
    use_rocksdb_state(lines.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()  # read twice: for its order ids and for its sums
        try:
            write_changes(summarise(new), parts_root, batch_id)
        finally:
            new.unpersist()

    new_lines = lines.dropDuplicates(["order_item_id"])
    _run(new_lines.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def run_customer_revenue(lines: DataFrame, orders: DataFrame, parts_root: str, checkpoint: str) -> None:
    """Append per-(customer, order) partial sums of newly seen lines, per micro-batch.

    Lines are deduplicated by order_item_id in the stream state. Each
    micro-batch looks its own orders up and lands its sums under
    ``batch=<id>``, overwritten if the batch is replayed.
    """

    def summarise(new: DataFrame) -> DataFrame:
        owners = orders_of(new, orders.select("order_id", "customer_id"))
        per_order = new.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("subtotal").alias("revenue"))
        return per_order.join(owners, "order_id").select("customer_id", "order_id", "lines", "revenue")

    _run_new_lines(lines, summarise, parts_root, checkpoint)


def customer_revenue(parts: DataFrame) -> DataFrame:
    """Orders, lines and revenue per customer from the partial sums."""
    per_order = parts.groupBy("customer_id", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        money(F.sum("revenue")).alias("revenue"),
    )


def run_category_revenue_daily(
    lines: DataFrame, orders: DataFrame, products: DataFrame, parts_root: str, checkpoint: str
) -> DataFrame:
    """Append each micro-batch's daily sums per category; return the totals so far."""
    categories = product_attributes(products).select("product_id", "category")

    def summarise(new: DataFrame) -> DataFrame:
        dated = orders_of(new, orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"))
        return (
            new.join(dated, "order_id")
            .groupBy("order_date", "product_id")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").alias("units"),
                F.sum("subtotal").alias("revenue"),
            )
            .join(categories, "product_id")
            .groupBy("order_date", "category")
            .agg(*[F.sum(c).alias(c) for c in ("lines", "units", "revenue")])
            .select("order_date", "category", "lines", "units", F.col("revenue").cast("decimal(38,2)").alias("revenue"))
        )

    _run_new_lines(lines, summarise, parts_root, checkpoint)
    return category_revenue_table(read_output(lines.sparkSession, parts_root, CATEGORY_REVENUE_PARTS_SCHEMA))


def category_revenue_table(parts: DataFrame) -> DataFrame:
    """Daily lines, units and revenue per category from the partial sums."""
    return parts.groupBy("order_date", "category").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        money(F.sum("revenue")).alias("revenue"),
    )


# DuckDB SQL stating the final results, over views named like the raw tables.

_VALID_EVENTS = """
e AS (SELECT * FROM (
  SELECT update_id, order_id, changed_at,
    CASE lower(trim(status)) WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing'
      WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered'
      WHEN 'cancelled' THEN 'Cancelled' END AS status
  FROM (SELECT DISTINCT * FROM order_updates)) WHERE status IS NOT NULL)"""

STREAMING_DEDUPE_UPDATES_SQL = "SELECT DISTINCT * FROM order_updates"

STREAMING_LATEST_ORDER_STATUS_SQL = f"""
WITH {_VALID_EVENTS},
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS k,
             count(*) OVER (PARTITION BY order_id) AS events FROM e)
SELECT order_id, status, changed_at, update_id, events FROM r WHERE k = 1
"""

STREAMING_STATUS_COUNTS_HOURLY_SQL = f"""
WITH {_VALID_EVENTS}
SELECT date_trunc('hour', changed_at) AS window_start,
       date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end, status, count(*) AS events
FROM e GROUP BY 1, 2, 3
"""

STREAMING_CUSTOMER_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT o.customer_id, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       round(sum(l.subtotal), 2)::DOUBLE AS revenue
FROM l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY o.customer_id
"""

STREAMING_CATEGORY_REVENUE_DAILY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT product_id, min(category) AS category FROM products GROUP BY product_id)
SELECT o.order_date, p.category, count(*) AS lines, sum(l.quantity)::BIGINT AS units,
       round(sum(l.subtotal), 2)::DOUBLE AS revenue
FROM l JOIN shop_orders o ON l.order_id = o.order_id JOIN p ON p.product_id = l.product_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""
