"""Alerts for orders without a payment in time, from the streams of orders and payments.

Payments can arrive days late, and before their order, so no moment is known
after which an order is surely unpaid.  The stream therefore keeps, per order,
what is known of it and its first successful payment.  Alerts are worked out from
that for a given time: a payment that was made in time but delivered late
takes its order's alert away again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import trim_white
from tillroll.sources.parquet import read_parquet, write_parquet
from tillroll.streaming.changelog import read_latest
from tillroll.streaming.source import run_available
from tillroll.streaming.views import StreamPaths, start_changelog

PAYMENT_HOURS = 5 * 24
# Stands for a payment without a time, which counts as made in time.
_ALWAYS = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def update_first_payments(orders: DataFrame, payments: DataFrame, paths: StreamPaths) -> None:
    """Maintain each order's attributes and the time of its first successful payment.

    Both streams are grouped by order together.  An order stays in the state
    for good, since its payment may come at any time; the state is spread over
    the cluster by order_id.
    """
    placed = F.struct("customer_id", "order_status", "order_timestamp", "total_amount")
    known = orders.where("order_timestamp IS NOT NULL").select("order_id", placed.alias("placed"))
    successful = F.lower(trim_white("payment_status")) == "success"
    paid = payments.where(successful).select("order_id", F.coalesce("payment_timestamp", F.lit(_ALWAYS)).alias("paid_at"))
    per_order = known.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("placed").alias("placed"), F.min("paid_at").alias("paid_at"))
    run_available(start_changelog(per_order, paths))


def write_unpaid_alerts(spark: SparkSession, paths: StreamPaths, table: str, as_of: dt.datetime) -> DataFrame:
    """Replace the alert table at `table`: one row per order that was due by `as_of` and not paid in time."""
    due = F.col("placed.order_timestamp") + F.expr(f"INTERVAL '{PAYMENT_HOURS}' HOUR")
    alerts = read_latest(spark, paths.output, ["order_id"]).where(F.col("placed").isNotNull()).select(
        "order_id", "placed.customer_id", "placed.order_status", "placed.order_timestamp", due.alias("due_at"),
        "placed.total_amount", "paid_at",
    ).where((F.col("due_at") <= F.lit(as_of)) & (F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at"))))
    write_parquet(alerts.drop("paid_at"), table)
    return read_parquet(spark, table)


# DuckDB statement over the raw tables giving the alerts due by the start of 2025.
UNPAID_ORDER_ALERTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, order_timestamp, total_amount
           FROM retail_orders WHERE order_timestamp IS NOT NULL)
SELECT o.order_id, o.customer_id, o.order_status, timezone('UTC', o.order_timestamp) AS order_timestamp,
       timezone('UTC', o.order_timestamp + INTERVAL 120 HOUR) AS due_at, o.total_amount
FROM o
WHERE o.order_timestamp + INTERVAL 120 HOUR <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND NOT EXISTS (
    SELECT 1 FROM payments p
    WHERE p.order_id = o.order_id AND lower(trim(p.payment_status, ' ' || chr(9) || chr(160))) = 'success'
      AND (p.payment_timestamp IS NULL OR p.payment_timestamp <= o.order_timestamp + INTERVAL 120 HOUR))
"""
