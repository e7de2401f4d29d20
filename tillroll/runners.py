"""One entry point per query: `fn(spark, root) -> DataFrame`.

`root` is a folder holding the raw tables as `<root>/<table>.parquet`.  Each
function reads what it needs from there and returns the lazy result.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import (
    approx, baskets, clickstream, dimensions, facts, inventory, journeys, kpis, marketing, profiles, quality, sales, summaries,
)
from tillroll.operators import customers as customers_ops
from tillroll.operators import payments as payments_ops
from tillroll.models import forecast, payment_failure, recommend, repeat_purchase, segments
from tillroll.plans import erasure, export, incremental, jobs, report, star_batches
from tillroll.session import run_dir
from tillroll.sources.catalog import create_database, scan_tables, write_managed_table
from tillroll.sources.parquet import read_parquet, write_parquet
from tillroll.sources.schemas import RAW_TABLE_NAMES, RAW_TABLES
from tillroll.sources.tables import RawTables, conform
from tillroll.star import StarSchema
from tillroll.streaming import alerts, views
from tillroll.streaming.source import stream_raw


# Alerts are worked out for this time unless a caller sets another.
ALERTS_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _star(spark: SparkSession, root: str) -> StarSchema:
    return StarSchema(RawTables(spark, root))


# Star schema ------------------------------------------------------------------

def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_customers(RawTables(spark, root).customers)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_products(RawTables(spark, root).products)


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_stores(RawTables(spark, root).stores)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_date


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_orders


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_order_items


def fact_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_clickstream


def clickstream_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return facts.distinct_events(RawTables(spark, root).clickstream)


# Summaries ----------------------------------------------------------------------

def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.table_counts(_star(spark, root).tables())


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.order_status_summary(_star(spark, root).fact_orders)


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return summaries.revenue_by_channel(_star(spark, root).fact_orders)


def top_n_products(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_n_products(_star(spark, root).fact_order_items, 10)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.customer_summary(_star(spark, root).dim_customers)


def monthly_order_trend(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_order_trend(_star(spark, root).fact_orders)


def payment_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.payment_status_summary(_star(spark, root).fact_orders)


# KPIs ---------------------------------------------------------------------------

def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return kpis.top_products_by_revenue(s.fact_order_items, s.dim_products)


def top_customers_by_spending(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return kpis.top_customers_by_spending(s.fact_orders, s.dim_customers)


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return kpis.top_stores(s.fact_orders, s.dim_stores)


def revenue_per_store(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return kpis.revenue_per_store(s.fact_orders, s.dim_stores)


def revenue_per_region(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return kpis.revenue_per_region(s.fact_orders, s.dim_stores)


def repeat_customer_percent(spark: SparkSession, root: str) -> DataFrame:
    return kpis.repeat_customer_percent(_star(spark, root).fact_orders)


def clv(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return kpis.clv(s.fact_orders, s.dim_customers)


def aov(spark: SparkSession, root: str) -> DataFrame:
    return kpis.aov(_star(spark, root).fact_orders)


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_active_customers(_star(spark, root).fact_orders)


# Customer analytics ---------------------------------------------------------------

def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customers_ops.customer_rfm(RawTables(spark, root).orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers_ops.cohort_retention(RawTables(spark, root).orders)


def new_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers_ops.new_customers_per_month(s.dim_customers, s.raw.orders)


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers_ops.days_between_orders(RawTables(spark, root).orders)


def channel_mix_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers_ops.channel_mix_by_customer_type(s.raw.orders, s.dim_customers)


# Sales views --------------------------------------------------------------------------

def weekend_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    # Calendar attributes depend only on the date, so the order dates' own
    # calendar rows equal their date-dimension rows; this avoids scanning the
    # event stream that the full dimension also covers.
    s = _star(spark, root)
    order_dates = s.raw.orders.select(F.col("order_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return sales.weekend_revenue_share(s.fact_orders, dimensions.calendar_attributes(order_dates))


def product_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.product_margin_by_category(s.fact_order_items, s.dim_products)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.category_monthly_revenue(s.fact_order_items, s.dim_products)


def cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.cumulative_monthly_revenue(_star(spark, root).fact_orders)


def revenue_rollup_region_channel(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.revenue_rollup_region_channel(s.fact_orders, s.dim_stores)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.top_products_per_category(s.fact_order_items, s.dim_products)


# Payments ---------------------------------------------------------------------------

def payment_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    return payments_ops.payment_failure_reasons(RawTables(spark, root).payments)


def payment_retry_attempts(spark: SparkSession, root: str) -> DataFrame:
    return payments_ops.payment_retry_attempts(RawTables(spark, root).payments)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return payments_ops.payment_reconciliation(raw.orders, raw.payments)


# Data quality -----------------------------------------------------------------------

def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_null_profile(quality.raw_tables_map(RawTables(spark, root)))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(quality.raw_tables_map(RawTables(spark, root)))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_reference_report(quality.raw_tables_map(RawTables(spark, root)))


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    database, _ = _fresh_database(spark, "quarantine_invalid_orders")
    return jobs.quarantine_orders(spark, raw.orders, raw.customers, raw.stores, database)


def flag_value_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return quality.flag_value_audit(raw.customers, raw.products)


def text_hygiene_report(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return quality.text_hygiene_report({t: raw[t] for t in quality.HYGIENE_TABLES})


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return quality.order_total_reconciliation(raw.orders, raw.order_items)


# Inventory ----------------------------------------------------------------------------

def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return inventory.low_stock_alerts(inventory.latest_snapshots(s.raw.inventory), s.dim_products)


def inventory_value_by_location(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return inventory.inventory_value_by_location(inventory.latest_snapshots(s.raw.inventory), s.dim_products)


# Clickstream ---------------------------------------------------------------------------

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.session_summary(RawTables(spark, root).clickstream)


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.conversion_funnel(RawTables(spark, root).clickstream)


def referrer_conversion(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.referrer_conversion(RawTables(spark, root).clickstream)


def product_view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return clickstream.product_view_to_purchase(s.raw.clickstream, s.fact_order_items)


def daily_traffic_by_device(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.daily_traffic_by_device(_star(spark, root).fact_clickstream)


def sessionize_by_inactivity(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.sessionize_by_inactivity(RawTables(spark, root).clickstream)


# Approximate aggregates --------------------------------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_customers(RawTables(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(RawTables(spark, root).orders)


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_viewed_products(RawTables(spark, root).clickstream)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_visitors(RawTables(spark, root).clickstream)


# Sources, sinks and layer jobs ----------------------------------------------------------

def _fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new database under a fresh run folder; returns (database, run folder)."""
    folder = run_dir(spark, purpose)
    database = "tillroll_" + folder.rsplit("/", 1)[-1][:16]
    create_database(spark, database, f"{folder}/warehouse")
    return database, folder


def register_raw_views(spark: SparkSession, root: str) -> str:
    """Register the raw tables under their raw names (raw_orders, ...) as global
    temporary views over `root`; returns the database name to read them from."""
    raw = RawTables(spark, root)
    for t in RAW_TABLES:
        raw[t].createOrReplaceGlobalTempView(RAW_TABLE_NAMES[t])
    return spark.conf.get("spark.sql.globalTempDatabase", "global_temp")


def catalog_table_scan(spark: SparkSession, root: str) -> DataFrame:
    database = register_raw_views(spark, root)
    return scan_tables(spark, [RAW_TABLE_NAMES[t] for t in RAW_TABLES], database)


def managed_table_sink(spark: SparkSession, root: str) -> DataFrame:
    database, _ = _fresh_database(spark, "managed_table_sink")
    write_managed_table(_star(spark, root).fact_orders, "fact_orders", database)
    return spark.table(f"{database}.fact_orders")


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'parquet_sink')}/dim_customers"
    write_parquet(_star(spark, root).dim_customers, path)
    return read_parquet(spark, path)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, f"{root.rstrip('/')}/clickstream.parquet")


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    raw_database = register_raw_views(spark, root)
    database, folder = _fresh_database(spark, "build_star_schema")
    return jobs.build_star_schema(spark, raw_database, database, f"{folder}/cleaned")


def publish_kpis(spark: SparkSession, root: str) -> DataFrame:
    raw_database = register_raw_views(spark, root)
    database, folder = _fresh_database(spark, "publish_kpis")
    jobs.build_star_schema(spark, raw_database, database, f"{folder}/cleaned").collect()
    return jobs.publish_kpis(spark, database, f"{folder}/analytics_output")


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    return jobs.report_lines(_star(spark, root).tables())


def inventory_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    database, _ = _fresh_database(spark, "inventory_latest_snapshot")
    return incremental.upsert_inventory(spark, "current_stock", RawTables(spark, root).inventory, database)


def fact_orders_month_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load all months, then reload each of them from a stored copy of the facts."""
    folder = run_dir(spark, "fact_orders_month_reload")
    fact = _star(spark, root).fact_orders
    incremental.load_order_months(fact, f"{folder}/copy")
    stored = incremental.read_order_months(spark, f"{folder}/copy", fact.schema)
    incremental.load_order_months(stored, f"{folder}/fact_orders")
    for year, month in stored.select(*incremental.MONTH_PARTITIONS).distinct().collect():
        incremental.reload_month(stored, f"{folder}/fact_orders", year, month)
    return incremental.read_order_months(spark, f"{folder}/fact_orders", fact.schema)


def _in_file_order(spark: SparkSession, root: str, table: str, batches: int) -> list[DataFrame]:
    """A raw table cut into batches of equal size, in the order of its files and rows."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select("*", "_metadata.file_path", "_metadata.row_index")
    files = rows.groupBy("file_path").count()
    in_order = Window.orderBy("file_path")
    before = files.select(
        "file_path", (F.sum("count").over(in_order) - F.col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy()).alias("total"))
    number = F.floor((F.col("before") + F.col("row_index")) * batches / F.col("total"))
    # One row per file, told to Spark as small: it would otherwise send every raw row to its file's task first.
    numbered = rows.join(F.broadcast(before), "file_path").withColumn("batch", number)
    return [conform(numbered.where(F.col("batch") == i), table) for i in range(batches)]


def incremental_star_load(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Load the raw tables batch by batch into stored facts and sum those up by day."""
    folder = run_dir(spark, "incremental_star_load")
    tables = {t: _in_file_order(spark, root, t, batches) for t in (*star_batches.ORDER_TABLES, "clickstream")}
    for i in range(batches):
        star_batches.load_batch(spark, folder, i, {t: parts[i] for t, parts in tables.items()}, RawTables(spark, root).products)
    return star_batches.daily_activity(star_batches.read_facts(spark, folder))


# Streaming views --------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str) -> views.StreamPaths:
    folder = run_dir(spark, purpose)
    return views.StreamPaths(checkpoint=f"{folder}/checkpoint", output=f"{folder}/output")


def _table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    base = root.rstrip("/")
    return stream_raw(spark, f"{base}/{table}.parque[t]", table, base_path=base)


def streaming_clickstream_ingest(spark: SparkSession, root: str) -> DataFrame:
    paths = _stream_paths(spark, "streaming_clickstream_ingest")
    views.ingest_clickstream(_table_stream(spark, root, "clickstream"), paths)
    return views.ingested_events(spark, paths)


def streaming_event_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    paths = _stream_paths(spark, "streaming_event_counts_windowed")
    views.update_event_counts(_table_stream(spark, root, "clickstream"), paths)
    return views.event_counts(spark, paths)


def streaming_session_windows(spark: SparkSession, root: str) -> DataFrame:
    paths = _stream_paths(spark, "streaming_session_windows")
    views.update_session_windows(_table_stream(spark, root, "clickstream"), paths)
    return views.session_windows(spark, paths)


def streaming_daily_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    paths = _stream_paths(spark, "streaming_daily_order_revenue")
    views.update_daily_order_revenue(_table_stream(spark, root, "retail_orders"), paths)
    return views.daily_order_revenue(spark, paths)


def streaming_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    paths = _stream_paths(spark, "streaming_monthly_active_customers")
    views.update_monthly_active_customers(_table_stream(spark, root, "retail_orders"), paths)
    return views.monthly_active_customers(spark, paths)


def streaming_payment_status(spark: SparkSession, root: str) -> DataFrame:
    paths = _stream_paths(spark, "streaming_payment_status")
    views.update_payment_status(_table_stream(spark, root, "payments"), paths)
    return views.payment_status(spark, paths)


def unpaid_order_alerts(spark: SparkSession, root: str, as_of: dt.datetime = ALERTS_AS_OF) -> DataFrame:
    paths = _stream_paths(spark, "unpaid_order_alerts")
    alerts.update_first_payments(_table_stream(spark, root, "retail_orders"), _table_stream(spark, root, "payments"), paths)
    return alerts.write_unpaid_alerts(spark, paths, f"{paths.output}-alerts", as_of)


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequently_bought_together(RawTables(spark, root).order_items)


# Models -----------------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments_kmeans(RawTables(spark, root).orders)


def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return payment_failure.payment_failure_model(raw.payments, raw.orders)


def repeat_purchase_model(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return repeat_purchase.repeat_purchase_model(raw.orders, raw.clickstream)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return recommend.product_recommendations(s.raw.clickstream, s.fact_order_items)


def monthly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return forecast.monthly_demand_forecast(raw.order_items, raw.orders)


def discount_depth_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.discount_depth_by_category(s.fact_order_items, s.dim_products)


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.return_rate_by_category(s.fact_order_items, s.dim_products)


def store_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return inventory.store_stock_cover(inventory.latest_snapshots(raw.inventory), raw.order_items, raw.orders)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return baskets.basket_size_distribution(raw.order_items, raw.orders)


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return customers_ops.customer_churn_risk(RawTables(spark, root).orders)


def inventory_turnover_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return inventory.inventory_turnover_by_store_category(
        s.raw.inventory, s.raw.order_items, s.raw.orders, s.dim_products
    )


# Marketing, profiles and exports ------------------------------------------------------------

def search_term_report(spark: SparkSession, root: str) -> DataFrame:
    return marketing.search_term_report(RawTables(spark, root).clickstream)


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return marketing.campaign_attribution(raw.clickstream, raw.orders)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return profiles.customer_360(
        raw.customers, raw.orders, raw.order_items, raw.products, raw.payments, raw.clickstream
    )


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return profiles.customer_identity_groups(RawTables(spark, root).customers)


def payment_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    messages = read_parquet(spark, f"{root.rstrip('/')}/payment_messages.parquet")
    return payments_ops.payment_arrival_delay(RawTables(spark, root).payments, messages)


def stockout_history(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stockout_history(RawTables(spark, root).inventory)


def pseudonymised_star_export(spark: SparkSession, root: str) -> DataFrame:
    """Tokens are keyed by the environment variable TILLROLL_EXPORT_SECRET, or by a new secret for this run."""
    secret = os.environ.get("TILLROLL_EXPORT_SECRET", "").encode() or secrets.token_bytes(32)
    folder = run_dir(spark, "pseudonymised_star_export")
    return export.export_pseudonymised(_star(spark, root).tables(), folder, secret)


def summary_report_file(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'summary_report_file')}/{jobs.REPORT_NAME}.md"
    report.write_report(jobs.report_lines(_star(spark, root).tables()), path)
    return report.read_report(spark, path)


def search_product_match(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return marketing.search_product_match(raw.clickstream, raw.products)


def purchase_path_patterns(spark: SparkSession, root: str) -> DataFrame:
    return journeys.purchase_path_patterns(RawTables(spark, root).clickstream)


def campaign_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return journeys.campaign_removal_effect(raw.clickstream, raw.orders)


def campaign_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'campaign_audience_overlap')}/daily_audiences"
    journeys.store_daily_audiences(RawTables(spark, root).clickstream, path)
    return journeys.campaign_audience_overlap(spark, path)


def repurchase_survival(spark: SparkSession, root: str) -> DataFrame:
    return customers_ops.repurchase_survival(RawTables(spark, root).orders)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.peak_concurrent_sessions(RawTables(spark, root).clickstream)


def product_navigation_rank(spark: SparkSession, root: str) -> DataFrame:
    return journeys.product_navigation_rank(RawTables(spark, root).clickstream)


def inactive_customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Store the three tables that hold customers, then erase the inactive ones from them."""
    database, folder = _fresh_database(spark, "inactive_customer_erasure")
    for table in erasure.TABLES:
        write_managed_table(RawTables(spark, root)[table], table, database)
    return erasure.erase_inactive_customers(spark, database, f"{folder}/erased_customers")
