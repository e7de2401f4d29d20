"""Approximate aggregates for dashboards over very large volumes.

Distinct counts use HyperLogLog sketches (Spark's DataSketches-based
hll_sketch_agg).  A sketch keeps a sparse list of hashed values while a
group is small, so small groups, where a few values would already be a
large relative error, are counted almost exactly, and it switches to a
fixed-size register array as the group grows; its relative standard error
is then about 1.04 / sqrt(2^lg_k).  Each task builds one sketch per group
and only sketches are shuffled and merged, so no value set is ever gathered
in one place.  Quantiles use Spark's mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.customers import orders_once

# Sketch sizes (log2 of the register count).  Standard errors of 0.8% and
# 0.4% keep every group well inside the 5% and 2% allowed errors.
MONTHLY_CUSTOMERS_LG_K = 14
DAILY_VISITORS_LG_K = 16
# Percentile sketch accuracy: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10000
TOP_VIEWED = 20


def distinct_estimate(col: str, lg_k: int) -> Column:
    """Estimated number of distinct non-NULL values of `col` in each group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_monthly_active_customers(orders: DataFrame, lg_k: int = MONTHLY_CUSTOMERS_LG_K) -> DataFrame:
    """Estimated distinct ordering customers per (order_year, order_month)."""
    return orders.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(distinct_estimate("customer_id", lg_k).alias("approx_active_customers"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th percentile of order value per channel."""
    once = orders_once(orders, "order_channel", "total_amount").where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return once.groupBy("order_channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "order_channel",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_viewed_products(clickstream: DataFrame, n: int = TOP_VIEWED) -> DataFrame:
    """The n most viewed products with their view counts, in one pass over the events.

    Views are counted per product with map-side combining (products are a
    catalogue, so each task holds one counter per product), and the top n are
    taken per task before one final merge.  The counts are exact, which is
    inside any error bound.
    """
    views = clickstream.where((F.lower("event_type") == "view") & F.col("product_id").isNotNull())
    return (
        views.groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("est_views"))
        .orderBy(F.col("est_views").desc(), F.col("product_id").asc())
        .limit(n)
    )


def approx_daily_visitors(clickstream: DataFrame, lg_k: int = DAILY_VISITORS_LG_K) -> DataFrame:
    """Estimated distinct known visitors and sessions per UTC day, with the exact event count."""
    return (
        clickstream.where(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            distinct_estimate("customer_id", lg_k).alias("approx_customers"),
            distinct_estimate("session_id", lg_k).alias("approx_sessions"),
            F.count(F.lit(1)).alias("events"),
        )
    )
