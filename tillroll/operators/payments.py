"""Payment analytics: failures, retries and reconciliation against orders.

Payment rows repeating a payment_id are replayed copies and count once;
statuses are compared trimmed and lower-cased ('Success ' is a success).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import SECONDS_PER_DAY
from tillroll.functions.text import lower_trim
from tillroll.operators.customers import orders_once


def payments_once(payments: DataFrame, *columns: str) -> DataFrame:
    """One row per payment_id, restricted to `columns` (payment_id always included)."""
    cols = list(dict.fromkeys(["payment_id", *columns]))
    return payments.select(*cols).distinct()


def is_failed(status="payment_status"):
    return lower_trim(status) == "failed"


def is_success(status="payment_status"):
    return lower_trim(status) == "success"


def payment_failure_reasons(payments: DataFrame) -> DataFrame:
    """Failed attempts per (method, reason) with the method's overall failure rate."""
    once = payments_once(payments, "payment_method", "payment_status", "failure_reason")
    counts = once.groupBy("payment_method", "failure_reason", is_failed().alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    method = Window.partitionBy("payment_method")
    failed = F.when(F.col("failed"), F.col("n"))
    return (
        counts.withColumn("method_attempts", F.sum("n").over(method))
        .withColumn("_method_failures", F.sum(failed).over(method))
        .where("failed")
        .select(
            "payment_method",
            "failure_reason",
            F.col("n").alias("failures"),
            "method_attempts",
            (F.col("_method_failures") / F.col("method_attempts")).alias("method_failure_rate"),
        )
    )


def payment_retry_attempts(payments: DataFrame) -> DataFrame:
    """How many attempts orders needed before the first success.

    Attempts are ordered by payment_timestamp (NULL last), then payment_id,
    and ranked by one window per order.  Only an order's first success is
    counted; an order without one counts under NULL.
    """
    once = payments_once(payments, "order_id", "payment_status", "payment_timestamp", "amount_paid")
    in_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_last("payment_timestamp"), "payment_id")
    ranked = once.where("order_id IS NOT NULL").select(
        "order_id", "amount_paid", F.row_number().over(in_order).alias("position"), is_success().alias("ok")
    )
    per_order = ranked.groupBy("order_id").agg(
        F.min(F.when(F.col("ok"), F.struct("position", F.col("amount_paid").alias("amount")))).alias("first")
    ).select(F.col("first.position").alias("attempts_to_success"), F.col("first.amount").alias("amount"))
    return per_order.groupBy("attempts_to_success").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: attempts, amount collected by successful payments, what is outstanding, and a state."""
    per_order = (
        payments_once(payments, "order_id", "payment_status", "amount_paid")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(F.when(is_success(), F.col("amount_paid"))).alias("_paid"),
            F.max(is_success()).alias("_any_success"),
        )
    )
    once = orders_once(orders, "total_amount").where(F.col("order_id").isNotNull())
    joined = once.join(per_order, "order_id", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    paid = F.coalesce(F.col("_paid"), F.lit(0.0))
    outstanding = F.round(F.col("total_amount") - paid, 2)
    state = (
        F.when(attempts == 0, "unpaid")
        .when(~F.coalesce(F.col("_any_success"), F.lit(False)), "failed")
        .when(outstanding.isNull(), F.lit(None))
        .when(outstanding > 0, "partial")
        .when(outstanding < 0, "overpaid")
        .otherwise("paid")
    )
    return joined.select(
        "order_id",
        "total_amount",
        attempts.alias("attempts"),
        paid.alias("paid"),
        outstanding.alias("outstanding"),
        state.alias("state"),
    )


def payment_arrival_delay(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Payments per method and delay between the payment and the first message about it.

    `messages` logs deliveries (message_id, payment_id, received_at); rows
    repeating a message_id are copies.  Payments without either time are in
    the band 'unknown'.
    """
    arrivals = messages.select("message_id", "payment_id", "received_at").distinct().groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("arrived")
    )
    once = payments_once(payments, "payment_method", "payment_timestamp", "amount_paid")
    delay = F.col("delay")
    band = F.when(delay.isNull(), "unknown").when(delay < 3600, "under 1 hour")
    for days, name in ((1, "under 1 day"), (2, "under 2 days"), (3, "under 3 days")):
        band = band.when(delay < days * SECONDS_PER_DAY, name)
    return (
        once.join(arrivals, "payment_id", "left")
        .withColumn("delay", F.unix_seconds("arrived") - F.unix_seconds("payment_timestamp"))
        .groupBy("payment_method", band.otherwise("3 days or more").alias("delay_band"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_paid").alias("amount"),
            F.count_if(F.col("messages") > 1).alias("redelivered"),
            F.max("delay").alias("longest_delay_seconds"),
        )
    )


_PAYMENTS_ONCE = (
    "payments_once AS (SELECT * FROM payments "
    "QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_timestamp) = 1)"
)

# DuckDB statements over the raw tables for the payment analytics.
PAYMENT_FAILURE_REASONS_SQL = f"""
WITH {_PAYMENTS_ONCE},
m AS (SELECT payment_method, count(*) AS method_attempts,
             count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'failed') AS method_failures
      FROM payments_once GROUP BY payment_method)
SELECT p.payment_method, p.failure_reason, count(*) AS failures, m.method_attempts,
       m.method_failures / m.method_attempts AS method_failure_rate
FROM payments_once p JOIN m ON p.payment_method IS NOT DISTINCT FROM m.payment_method
WHERE lower(trim(p.payment_status, ' ')) = 'failed'
GROUP BY p.payment_method, p.failure_reason, m.method_attempts, m.method_failures
"""

PAYMENT_RETRY_ATTEMPTS_SQL = f"""
WITH {_PAYMENTS_ONCE},
ranked AS (SELECT order_id, amount_paid, lower(trim(payment_status, ' ')) = 'success' AS ok,
                  row_number() OVER (PARTITION BY order_id
                                     ORDER BY payment_timestamp ASC NULLS LAST, payment_id) AS pos
           FROM payments_once),
per_order AS (SELECT order_id, min(pos) FILTER (WHERE ok) AS first_pos FROM ranked GROUP BY order_id)
SELECT CAST(o.first_pos AS INTEGER) AS attempts_to_success, count(*) AS orders, sum(r.amount_paid) AS amount
FROM per_order o LEFT JOIN ranked r ON r.order_id = o.order_id AND r.pos = o.first_pos
GROUP BY o.first_pos
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {_PAYMENTS_ONCE},
orders_once AS (SELECT * FROM retail_orders WHERE order_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1),
per AS (SELECT order_id, count(*) AS attempts,
               sum(amount_paid) FILTER (WHERE lower(trim(payment_status, ' ')) = 'success') AS paid,
               bool_or(lower(trim(payment_status, ' ')) = 'success') AS any_success
        FROM payments_once GROUP BY order_id),
j AS (SELECT o.order_id, o.total_amount, coalesce(p.attempts, 0) AS attempts,
             coalesce(p.paid, 0.0) AS paid, coalesce(p.any_success, false) AS any_success
      FROM orders_once o LEFT JOIN per p ON o.order_id = p.order_id)
SELECT order_id, total_amount, attempts, paid, round(total_amount - paid, 2) AS outstanding,
       CASE WHEN attempts = 0 THEN 'unpaid' WHEN NOT any_success THEN 'failed'
            WHEN total_amount IS NULL THEN NULL
            WHEN round(total_amount - paid, 2) > 0 THEN 'partial'
            WHEN round(total_amount - paid, 2) < 0 THEN 'overpaid' ELSE 'paid' END AS state
FROM j
"""

PAYMENT_ARRIVAL_DELAY_SQL = f"""
WITH {_PAYMENTS_ONCE},
m AS (SELECT payment_id, count(DISTINCT message_id) AS n, min(received_at) AS arrived FROM payment_messages GROUP BY payment_id),
d AS (SELECT p.*, n, CAST(epoch(arrived) - epoch(payment_timestamp) AS BIGINT) AS delay
      FROM payments_once p LEFT JOIN m USING (payment_id))
SELECT payment_method, CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 3600 THEN 'under 1 hour'
                            WHEN delay < 86400 THEN 'under 1 day' WHEN delay < 172800 THEN 'under 2 days'
                            WHEN delay < 259200 THEN 'under 3 days' ELSE '3 days or more' END AS delay_band,
       count(*) AS payments, sum(amount_paid) AS amount, count(*) FILTER (WHERE n > 1) AS redelivered,
       max(delay) AS longest_delay_seconds
FROM d GROUP BY 1, 2
"""
