"""Entry points: one function per job, taking a session and a data folder.

Each function reads the raw tables it needs from ``folder`` (one Parquet
dataset per table, named after the table) and returns the job's result as
a lazy DataFrame. Jobs that also store tables write them below the
session's shared folder (``spark.checkpoint.dir``) unless given a
``warehouse`` path.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans import (
    analytics,
    approx,
    events,
    forecast,
    generate,
    integrity,
    loading,
    mining,
    ml,
    primitives,
    quality,
    reports,
    signals,
)
from basketry.plans import customer_merge as merging
from basketry.plans.order_status import StatusStore
from basketry.plans.sql import ORDERS_SINCE_SQL, run_sql
from basketry.session import run_folder
from basketry.sources.schemas import RAW_SCHEMAS
from basketry.sources.tables import read_tables
from basketry.streaming import jobs as streaming


# Reports -------------------------------------------------------------------


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers who spent the most on order lines."""
    return reports.top_customers_by_revenue(read_tables(spark, folder))


def product_performance_with_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and ratings for every product, unsold and unrated ones included."""
    return reports.product_performance_with_reviews(read_tables(spark, folder))


def complete_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest order lines of the last 30 days before the latest order."""
    return reports.complete_order_details(read_tables(spark, folder))


def category_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and average order value per category."""
    return reports.category_sales_summary(read_tables(spark, folder))


def customer_engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 top repeat buyers by spend, with their review activity."""
    return reports.customer_engagement_metrics(read_tables(spark, folder))


# Integrity checks --------------------------------------------------------------


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary key values that are null or repeated, per table."""
    return integrity.check_primary_key(read_tables(spark, folder))


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails held by more than one customer, compared exactly."""
    return integrity.check_unique_email(read_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the 15 required non-key columns."""
    return integrity.check_not_null(read_tables(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows and values on the five relationships."""
    return integrity.check_foreign_key(read_tables(spark, folder))


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews rated outside 1 to 5."""
    return integrity.check_rating_range(read_tables(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every raw table."""
    return integrity.table_row_counts(read_tables(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values and blanks of every column."""
    return integrity.column_profile(read_tables(spark, folder))


# Quality lists -----------------------------------------------------------------


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total disagrees with their lines."""
    return quality.order_total_reconciliation(read_tables(spark, folder))


def orders_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated before the customer registered."""
    return quality.orders_before_registration(read_tables(spark, folder))


def item_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines priced off the catalog."""
    return quality.item_price_mismatch(read_tables(spark, folder))


def subtotal_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose subtotal is not quantity times unit price."""
    return quality.subtotal_mismatch(read_tables(spark, folder))


def reviews_without_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews not backed by an earlier purchase."""
    return quality.reviews_without_purchase(read_tables(spark, folder))


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without any order line."""
    return quality.orders_without_items(read_tables(spark, folder))


def duplicate_customers_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Customers sharing an email up to case and outer spaces."""
    return quality.duplicate_customers_by_email(read_tables(spark, folder))


def product_relisting_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids stored with several distinct rows."""
    return quality.product_relisting_conflicts(read_tables(spark, folder))


def category_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Stored category spellings mapped to the canonical five."""
    return quality.category_normalization(read_tables(spark, folder))


def review_lag_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per number of days since the latest earlier purchase."""
    return quality.review_lag_days(read_tables(spark, folder))


# Analytics ---------------------------------------------------------------------


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per month and category."""
    return analytics.monthly_category_revenue(read_tables(spark, folder))


def revenue_rollup_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and month, per category, and in total."""
    return analytics.revenue_rollup_category_month(read_tables(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return analytics.customer_rfm(read_tables(spark, folder))


def registration_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of registration cohorts."""
    return analytics.registration_cohort_retention(read_tables(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per number of lines."""
    return analytics.basket_size_distribution(read_tables(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    return analytics.top_products_per_category(read_tables(spark, folder))


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and ratings per supplier."""
    return analytics.supplier_performance(read_tables(spark, folder))


def payment_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per payment method and status."""
    return analytics.payment_status_breakdown(read_tables(spark, folder))


def state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, orders and revenue per state."""
    return analytics.state_revenue(read_tables(spark, folder))


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating distribution per category."""
    return analytics.category_rating_summary(read_tables(spark, folder))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, running total and trailing seven-day average."""
    return analytics.daily_revenue_running_total(read_tables(spark, folder))


def days_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Days from registration to first order."""
    return analytics.days_to_first_order(read_tables(spark, folder))


def low_stock_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose recent sales would exhaust stock within two weeks."""
    return analytics.low_stock_best_sellers(read_tables(spark, folder))


def repeat_purchase_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's buyers who bought in an earlier month."""
    return analytics.repeat_purchase_rate_monthly(read_tables(spark, folder))


def cancellation_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cancelled orders per payment method."""
    return analytics.cancellation_rate_by_payment(read_tables(spark, folder))


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of review text per rating."""
    return analytics.review_word_counts(read_tables(spark, folder))


# Order events ------------------------------------------------------------------


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late order events per day."""
    return events.late_event_report(read_tables(spark, folder))


def order_fulfillment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from first status event to delivery."""
    return events.order_fulfillment_times(read_tables(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Status-to-status transitions in the event feed."""
    return events.status_transition_counts(read_tables(spark, folder))


# Approximate aggregates --------------------------------------------------------


def approx_distinct_buyers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per category."""
    return approx.approx_distinct_buyers_per_category(read_tables(spark, folder))


def approx_daily_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    return approx.approx_daily_active_buyers(read_tables(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order value percentiles per payment method."""
    return approx.approx_order_value_quantiles(read_tables(spark, folder))


def approx_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of order lines."""
    return approx.approx_hot_products(read_tables(spark, folder))


# Loads and stored tables ------------------------------------------------------------
#
# These jobs write tables. ``warehouse`` is where they go; by default a fresh
# folder for this run below the session's shared folder.


def _root(spark: SparkSession, warehouse: str | None, purpose: str) -> str:
    return warehouse.rstrip("/") if warehouse else run_folder(spark, purpose)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns, order, types and required flags of the five tables."""
    return loading.conform_schema(spark, read_tables(spark, folder))


def full_refresh_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored tables with the input; return stored row counts."""
    root = _root(spark, warehouse, "full_refresh_load")
    return loading.full_refresh_load(spark, read_tables(spark, folder), root)


def validated_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load a snapshot, audit the 27 rules, publish only when clean; return the audit."""
    root = _root(spark, warehouse, "validated_load")
    return loading.validated_load(spark, read_tables(spark, folder), root).audit


def quarantine_bad_rows(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write clean tables and quarantined rows; return the quarantine list."""
    root = _root(spark, warehouse, "quarantine_bad_rows")
    return loading.write_quarantine(spark, read_tables(spark, folder), root)


def dedupe_exact_rows(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write every table without exact repeats; return rows in, out and removed."""
    root = _root(spark, warehouse, "dedupe_exact_rows")
    return loading.dedupe_exact_rows(
        spark, read_tables(spark, folder), root, integrity.COUNTED_TABLES
    )


def rollup_order_totals(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the orders table with totals recomputed from lines; return it."""
    root = _root(spark, warehouse, "rollup_order_totals")
    quality.rollup_order_totals(read_tables(spark, folder)).write.mode("overwrite").parquet(
        f"{root}/orders"
    )
    return spark.read.parquet(f"{root}/orders")


def order_lines_enriched(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the wide order line table partitioned by order month; return it."""
    root = _root(spark, warehouse, "order_lines_enriched")
    enriched = analytics.order_lines_enriched(read_tables(spark, folder))
    path = f"{root}/order_lines_enriched"
    enriched.write.mode("overwrite").partitionBy("order_month").parquet(path)
    return spark.read.parquet(path).select(*enriched.columns)


def customer_360(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the customer profile table; return it."""
    root = _root(spark, warehouse, "customer_360")
    path = f"{root}/customer_360"
    analytics.customer_360(read_tables(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_round_trip(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write each table as CSV, read it back, and count rows that changed."""
    root = _root(spark, warehouse, "csv_round_trip")
    return loading.csv_round_trip(spark, read_tables(spark, folder), root)


def export_report(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Export the top customers report as CSV and read it back."""
    root = _root(spark, warehouse, "export_report")
    result = reports.top_customers_by_revenue(read_tables(spark, folder))
    return loading.export_report(spark, result, f"{root}/top_customers_by_revenue")


def run_all_reports(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Run and export the five reports; return rows written per report."""
    root = _root(spark, warehouse, "run_all_reports")
    return loading.run_all_reports(spark, read_tables(spark, folder), root)


def order_status_upsert(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merge the order event feed into the current order status table; return it.

    Run again in the same ``warehouse``, it takes the orders of the new export
    and merges the feed unless the very same feed is already merged.
    """
    root = _root(spark, warehouse, "order_status_upsert")
    tables = read_tables(spark, folder)
    store = StatusStore(spark, root)
    store.initialise(tables["shop_orders"])
    updates = tables["order_updates"]
    # Sums of two hashes name the feed by its rows, repeated ones included, in any order.
    hashes = [F.xxhash64(F.lit(salt), *updates.columns).cast("decimal(20,0)") for salt in (0, 1)]
    content = updates.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(h), F.lit(0)) for h in hashes]).first()
    store.apply_batch("updates-" + "-".join(str(int(part)) for part in content), updates)
    return store.current_table().drop("update_id")


def parameterized_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per status since a date, as parameterised SQL."""
    return run_sql(
        spark,
        read_tables(spark, folder),
        ORDERS_SINCE_SQL,
        args=[datetime.date(2024, 1, 1)],
    )


# Synthetic data ----------------------------------------------------------------


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """2,000 synthetic orders for the folder's customers."""
    return generate.generate_orders(read_tables(spark, folder)["customers"])


def generate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic order lines for the folder's orders and products."""
    tables = read_tables(spark, folder)
    return generate.generate_order_items(tables["shop_orders"], tables["products"])


def generate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """1,500 synthetic reviews of the folder's purchases."""
    tables = read_tables(spark, folder)
    return generate.generate_reviews(tables["order_items"], tables["shop_orders"])


def sample_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """1,500 order lines drawn uniformly with replacement."""
    return generate.sample_with_replacement(read_tables(spark, folder)["order_items"])


def seeded_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible draws for every order line id of the folder."""
    return generate.seeded_draws(read_tables(spark, folder)["order_items"], "order_item_id")


def _distinct_count(frame: DataFrame, key: str) -> int:
    return frame.select(key).distinct().count()


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic customers as the folder has customer ids."""
    n = _distinct_count(read_tables(spark, folder)["customers"], "customer_id")
    return generate.generate_customers(spark, n)


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic products as the folder has product ids."""
    n = _distinct_count(read_tables(spark, folder)["products"], "product_id")
    return generate.generate_products(spark, n)


def generate_dataset(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """A synthetic dataset sized like the folder's tables, written as CSV extracts.

    Returns the row count and checksum of each table read back from CSV.
    """
    tables = read_tables(spark, folder)
    sizes = {
        "customers": _distinct_count(tables["customers"], "customer_id"),
        "products": _distinct_count(tables["products"], "product_id"),
        "orders": _distinct_count(tables["shop_orders"], "order_id"),
        "order_items": _distinct_count(tables["order_items"], "order_item_id"),
        "reviews": _distinct_count(tables["reviews"], "review_id"),
    }
    root = _root(spark, warehouse, "generate_dataset")
    generate.write_dataset_csv(generate.generate_dataset(spark, **sizes), root)
    return generate.table_checksums(loading.csv_read_dataset(spark, root))


# Streaming ------------------------------------------------------------------------
#
# The streams read a table's Parquet files from ``folder`` and catch up on
# everything available, keeping their checkpoint and outputs in
# ``warehouse`` (by default a fresh folder for this run).


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # The brackets make a pattern of the path, which takes a single file and a folder of part files alike.
    return streaming.read_stream(spark, f"{folder}/{name}[.]parquet", RAW_SCHEMAS[name])


def streaming_dedupe_updates(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Order events passed through once per update_id."""
    root = _root(spark, warehouse, "streaming_dedupe_updates")
    streaming.run_dedupe_updates(_stream(spark, folder, "order_updates"), f"{root}/events", f"{root}/checkpoint")
    return spark.read.schema(RAW_SCHEMAS["order_updates"]).parquet(f"{root}/events")


def streaming_latest_order_status(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Latest valid status per order, maintained from the event stream."""
    root = _root(spark, warehouse, "streaming_latest_order_status")
    return streaming.run_latest_status(
        _stream(spark, folder, "order_updates"), f"{root}/changes", f"{root}/checkpoint"
    )


def streaming_status_counts_hourly(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Hourly status event counts, late events included."""
    root = _root(spark, warehouse, "streaming_status_counts_hourly")
    return streaming.run_hourly_status_counts(
        _stream(spark, folder, "order_updates"), f"{root}/changes", f"{root}/checkpoint"
    )


def streaming_status_counts_watermark(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Hourly status event counts closed after a two-hour lateness allowance."""
    root = _root(spark, warehouse, "streaming_status_counts_watermark")
    streaming.run_watermarked_status_counts(
        _stream(spark, folder, "order_updates"), f"{root}/counts", f"{root}/checkpoint"
    )
    return streaming.read_output(spark, f"{root}/counts", streaming.WATERMARKED_COUNTS_SCHEMA)


def streaming_customer_revenue(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Orders, lines and revenue per customer from the order line stream."""
    root = _root(spark, warehouse, "streaming_customer_revenue")
    tables = read_tables(spark, folder)
    streaming.run_customer_revenue(
        _stream(spark, folder, "order_items"), tables["shop_orders"], f"{root}/parts", f"{root}/checkpoint"
    )
    parts = streaming.read_output(spark, f"{root}/parts", streaming.CUSTOMER_REVENUE_PARTS_SCHEMA)
    return streaming.customer_revenue(parts)


def streaming_category_revenue_daily(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Daily revenue per category from the order line stream."""
    root = _root(spark, warehouse, "streaming_category_revenue_daily")
    tables = read_tables(spark, folder)
    return streaming.run_category_revenue_daily(
        _stream(spark, folder, "order_items"),
        tables["shop_orders"],
        tables["products"],
        f"{root}/parts",
        f"{root}/checkpoint",
    )


# Mining and models ------------------------------------------------------------------


def product_copurchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 product pairs bought together in the most orders."""
    return mining.product_copurchase_pairs(read_tables(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked by shared emails or phone numbers."""
    return mining.customer_identity_clusters(read_tables(spark, folder))


def stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """100 random reviews per star rating."""
    return mining.stratified_review_sample(read_tables(spark, folder))


def review_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reviews with nearly the same words."""
    return mining.review_near_duplicates(read_tables(spark, folder))


def rating_prediction_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted star ratings of held-out reviews from their text."""
    return ml.rating_prediction_from_text(read_tables(spark, folder))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments by recency, frequency and spend."""
    return ml.customer_segments_kmeans(read_tables(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten product recommendations per buying customer."""
    return ml.product_recommendations(read_tables(spark, folder))


# Building blocks ----------------------------------------------------------------------


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with computed and renamed columns."""
    return primitives.project_alias(read_tables(spark, folder))


def filter_scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the last 30 days before the latest order date."""
    return primitives.filter_scalar_subquery(read_tables(spark, folder))


def filter_after_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least two orders."""
    return primitives.filter_after_aggregate(read_tables(spark, folder))


def named_subqueries(spark: SparkSession, folder: str) -> DataFrame:
    """Units and reviews per sold product, in Spark SQL with named subqueries."""
    return primitives.named_subqueries(read_tables(spark, folder))


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their product's category."""
    return primitives.join_inner(read_tables(spark, folder))


def join_multiway(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to order, customer and product."""
    return primitives.join_multiway(read_tables(spark, folder))


def join_left_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its review count."""
    return primitives.join_left_outer(read_tables(spark, folder))


def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their product's catalog price."""
    return primitives.join_lookup(read_tables(spark, folder))


def group_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per payment method, month and status."""
    return primitives.group_by_keys(read_tables(spark, folder))


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product."""
    return primitives.agg_sum(read_tables(spark, folder))


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per product."""
    return primitives.agg_count(read_tables(spark, folder))


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per product."""
    return primitives.agg_count_distinct(read_tables(spark, folder))


def agg_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating per product."""
    return primitives.agg_avg(read_tables(spark, folder))


def agg_global_max(spark: SparkSession, folder: str) -> DataFrame:
    """The latest order date."""
    return primitives.agg_global_max(read_tables(spark, folder))


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Products sorted by category, price descending and id."""
    return primitives.sort_multi_key(read_tables(spark, folder))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most expensive products."""
    return primitives.top_k(read_tables(spark, folder))


def string_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Customer full names."""
    return primitives.string_concat(read_tables(spark, folder))


def date_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates moved back 30 days."""
    return primitives.date_offset(read_tables(spark, folder))


def money_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per order line value and average line value."""
    return primitives.money_arithmetic(read_tables(spark, folder))


def coalesce_default(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product, 0 when none."""
    return primitives.coalesce_default(read_tables(spark, folder))


def case_safe_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per order per state, 0 where a state has no orders."""
    return primitives.case_safe_divide(read_tables(spark, folder))


# Table access ------------------------------------------------------------------------


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table read by name through a registered view."""
    read_tables(spark, folder).register_views(["shop_orders"])
    return spark.table("shop_orders")


def csv_write_table(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the products table (free text with newlines and quotes) as CSV; read it back."""
    root = _root(spark, warehouse, "csv_write_table")
    products = read_tables(spark, folder)["products"]
    return loading.csv_write_table(spark, products, RAW_SCHEMAS["products"], f"{root}/products")


# Signals ---------------------------------------------------------------------------


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Customers overdue by their own buying rhythm."""
    return signals.customer_churn_risk(read_tables(spark, folder))


def order_status_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders shipped after more than 72 hours or delivered after more than 120."""
    return signals.order_status_sla_breaches(read_tables(spark, folder))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders waiting in each open status at the end of every day."""
    return signals.daily_order_backlog(read_tables(spark, folder))


def supplier_return_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers rated low and cancelled more often than their category."""
    return signals.supplier_return_signals(read_tables(spark, folder))


def customer_merge(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """One row per person once accounts with the same email are merged; writes the merged tables."""
    return merging.customer_merge(spark, read_tables(spark, folder), _root(spark, warehouse, "customer_merge"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected to sell in four weeks, learnt from the orders before them."""
    return forecast.product_demand_forecast(read_tables(spark, folder))
