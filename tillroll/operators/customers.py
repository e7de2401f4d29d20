"""Customer analytics over the order history.

Rows of retail_orders that share an order_id are copies of one order, so
these views first keep one row per order_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.sequences import with_previous
from tillroll.functions.text import lower_trim, trim_white

RFM_AS_OF = dt.date(2025, 1, 1)


def orders_once(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id, restricted to `columns` (order_id always included)."""
    cols = list(dict.fromkeys(["order_id", *columns]))
    return orders.select(*cols).distinct()


def customer_rfm(orders: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per non-NULL customer_id, of any order status."""
    once = orders_once(orders, "customer_id", "order_date", "total_amount").where(
        F.col("customer_id").isNotNull()
    )
    return (
        once.groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count("order_id").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
        .select(
            "customer_id",
            "first_order_date",
            "last_order_date",
            F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort ordering again k months later."""
    active = (
        orders_once(orders, "customer_id", "order_date")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "customers",
            "cohort_size",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def new_customers_per_month(dim_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sign-ups (customer dimension) and first-time buyers (orders) per calendar month."""
    signups = (
        dim_customers.where(F.col("signup_date").isNotNull())
        .groupBy(F.trunc("signup_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    first_buyers = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"))
        .groupBy(F.trunc("first_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("first_buyers"))
    )
    return signups.join(first_buyers, "month", "full").select(
        "month",
        F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"),
        F.coalesce("first_buyers", F.lit(0)).cast("bigint").alias("first_buyers"),
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Each order with its position in the customer's history and the days since the previous one.

    Orders are ordered by order_timestamp, ties by order_id.  The sequence is
    built per (customer, UTC day) and stitched across days, so a bulk buyer
    with a large share of all orders is spread over many tasks.
    """
    once = orders_once(orders, "customer_id", "order_timestamp").where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    seq = with_previous(
        once.withColumn("_day", utc_date("order_timestamp")),
        key="customer_id",
        bucket="_day",
        order=["order_timestamp", "order_id"],
        carry=["order_id", "order_timestamp"],
        seq_name="order_seq",
    )
    return seq.select(
        "customer_id",
        "order_id",
        "order_seq",
        F.col("prev_order_id").alias("previous_order_id"),
        (
            (F.unix_seconds("order_timestamp") - F.unix_seconds("prev_order_timestamp")) / F.lit(86400.0)
        ).alias("days_since_previous"),
    )


def channel_mix_by_customer_type(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Distinct orders by declared customer type against the channel actually used.

    Orders are first counted per (customer, channel class), so the customer
    lookup joins one row per customer and class rather than every order, and
    a bulk buyer is a single row by then.
    """
    channel = lower_trim("order_channel")
    per_customer = (
        orders_once(orders, "customer_id", "order_channel")
        .groupBy("customer_id")
        .agg(
            F.count_if(channel == "online").alias("online_orders"),
            F.count_if(channel == "store").alias("store_orders"),
            F.count_if(channel.isNull() | ~channel.isin("online", "store")).alias("other_orders"),
        )
    )
    types = dim_customers.select("customer_id", "customer_type")
    return (
        per_customer.join(types, "customer_id", "left")
        .groupBy("customer_type")
        .agg(
            F.sum("online_orders").cast("bigint").alias("online_orders"),
            F.sum("store_orders").cast("bigint").alias("store_orders"),
            F.sum("other_orders").cast("bigint").alias("other_orders"),
        )
        .withColumn(
            "total_orders", F.col("online_orders") + F.col("store_orders") + F.col("other_orders")
        )
    )


def _with_orders_once(body: str) -> str:
    return (
        "WITH orders_once AS (SELECT * FROM retail_orders "
        "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1) " + body
    )


def repurchase_survival(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days until customers order again, per channel of their first order.

    Customers without a second order count as waiting up to the latest order
    date of all.  Only two orders per customer reach the window's tasks.
    """
    once = orders_once(orders, "customer_id", "order_date", "order_timestamp", "order_channel").where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL")
    in_time = Window.partitionBy("customer_id").orderBy("order_date", F.asc_nulls_last("order_timestamp"), "order_id")
    first = F.col("n") == 1
    customers = once.withColumn("n", F.row_number().over(in_time)).where("n <= 2").groupBy("customer_id").agg(
        F.max(F.when(first, F.lower(trim_white("order_channel")))).alias("first_channel"),
        F.max(F.when(first, F.col("order_date"))).alias("first"), F.max(F.when(~first, F.col("order_date"))).alias("second"))
    latest = F.lit(once.agg(F.max("order_date")).first()[0]).cast("date")
    waits = customers.groupBy("first_channel", F.datediff(F.coalesce("second", latest), "first").alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("second").alias("reordered"))
    # From here on there is one row per channel and number of days.
    channel = Window.partitionBy("first_channel")
    risk = waits.withColumn("at_risk", F.sum("customers").over(channel.orderBy(F.desc("days"))))
    return risk.withColumn("share_waiting", F.product(1 - F.col("reordered") / F.col("at_risk")).over(channel.orderBy("days"))) \
        .where("reordered > 0").select("first_channel", "days", "at_risk", "reordered", "share_waiting")


# DuckDB statements over the raw tables for the customer analytics.
CUSTOMER_RFM_SQL = _with_orders_once("""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
       count(order_id) AS frequency, sum(total_amount) AS monetary
FROM orders_once WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

COHORT_RETENTION_SQL = _with_orders_once("""
, active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM orders_once
             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
""")


def _new_customers_sql() -> str:
    from tillroll.operators.dimensions import DIM_CUSTOMERS_SQL

    return f"""
WITH dim_customers AS ({DIM_CUSTOMERS_SQL}),
s AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS signups
      FROM dim_customers WHERE signup_date IS NOT NULL GROUP BY 1),
f AS (SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, count(*) AS first_buyers
      FROM (SELECT customer_id, min(order_date) AS first_date FROM retail_orders
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) b GROUP BY 1)
SELECT coalesce(s.month, f.month) AS month, coalesce(signups, 0) AS signups,
       coalesce(first_buyers, 0) AS first_buyers
FROM s FULL JOIN f ON s.month = f.month
"""


NEW_CUSTOMERS_PER_MONTH_SQL = _new_customers_sql()

DAYS_BETWEEN_ORDERS_SQL = _with_orders_once("""
SELECT customer_id, order_id,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(order_id) OVER w AS previous_order_id,
       (epoch(order_timestamp) - epoch(lag(order_timestamp) OVER w)) / 86400.0 AS days_since_previous
FROM orders_once WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
""")


def _channel_mix_sql() -> str:
    from tillroll.operators.dimensions import DIM_CUSTOMERS_SQL

    return _with_orders_once(f"""
, dim_customers AS ({DIM_CUSTOMERS_SQL})
SELECT c.customer_type,
       count(*) FILTER (WHERE lower(trim(o.order_channel, ' ')) = 'online') AS online_orders,
       count(*) FILTER (WHERE lower(trim(o.order_channel, ' ')) = 'store') AS store_orders,
       count(*) FILTER (WHERE o.order_channel IS NULL
                        OR lower(trim(o.order_channel, ' ')) NOT IN ('online', 'store')) AS other_orders,
       count(*) AS total_orders
FROM orders_once o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_type
""")


CHANNEL_MIX_BY_CUSTOMER_TYPE_SQL = _channel_mix_sql()


CHURN_GAP_RATIO = 2.0


def customer_churn_risk(orders: DataFrame, ratio: float = CHURN_GAP_RATIO) -> DataFrame:
    """Customers whose time since their last order exceeds their usual gap between orders.

    For customers with at least two distinct timed orders: the mean gap
    between consecutive orders, which telescopes to (last - first) / (n - 1)
    and so needs no per-customer ordering, the days from the last order to
    the latest order time in the data, their ratio, and at_risk when the
    ratio exceeds `ratio`.
    """
    once = orders_once(orders, "customer_id", "order_timestamp").where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    as_of_seconds = once.agg(F.max(F.unix_seconds("order_timestamp"))).first()[0]
    per_customer = (
        once.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
        )
        .where(F.col("orders") >= 2)
    )
    seconds = F.unix_seconds("last_order") - F.unix_seconds("first_order")
    mean_gap = seconds / (F.col("orders") - 1) / F.lit(86400.0)
    since_last = (F.lit(as_of_seconds) - F.unix_seconds("last_order")) / F.lit(86400.0)
    gap_ratio = F.try_divide(since_last, mean_gap)
    return per_customer.select(
        "customer_id",
        "orders",
        "last_order",
        mean_gap.alias("mean_gap_days"),
        since_last.alias("days_since_last"),
        gap_ratio.alias("gap_ratio"),
        F.coalesce(gap_ratio > F.lit(ratio), F.lit(False)).alias("at_risk"),
    )


CUSTOMER_CHURN_RISK_SQL = _with_orders_once("""
, timed AS (SELECT * FROM orders_once WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
as_of AS (SELECT max(order_timestamp) AS t FROM timed),
c AS (SELECT customer_id, count(*) AS orders, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
      FROM timed GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, orders, last_order,
       (epoch(last_order) - epoch(first_order)) / (orders - 1) / 86400.0 AS mean_gap_days,
       (epoch(as_of.t) - epoch(last_order)) / 86400.0 AS days_since_last,
       ((epoch(as_of.t) - epoch(last_order)) / 86400.0)
         / NULLIF((epoch(last_order) - epoch(first_order)) / (orders - 1) / 86400.0, 0) AS gap_ratio,
       coalesce(((epoch(as_of.t) - epoch(last_order)) / 86400.0)
         / NULLIF((epoch(last_order) - epoch(first_order)) / (orders - 1) / 86400.0, 0) > 2.0, false) AS at_risk
FROM c, as_of
""")

REPURCHASE_SURVIVAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, order_timestamp, order_channel FROM retail_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS n, lead(order_date) OVER w AS second FROM o
      WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_timestamp NULLS LAST, order_id)),
c AS (SELECT lower(trim(order_channel, ' ' || chr(9) || chr(160))) AS first_channel, second IS NOT NULL AS again,
             coalesce(second, (SELECT max(order_date) FROM o)) - order_date AS days FROM n WHERE n = 1),
r AS (SELECT first_channel, days, count(*) FILTER (WHERE again) AS reordered,
             sum(count(*)) OVER (PARTITION BY first_channel ORDER BY days DESC) AS at_risk
      FROM c GROUP BY first_channel, days)
SELECT a.first_channel, CAST(a.days AS INTEGER) AS days, CAST(a.at_risk AS BIGINT) AS at_risk, a.reordered,
       (SELECT product(1 - b.reordered / b.at_risk) FROM r b WHERE b.first_channel = a.first_channel AND b.days <= a.days)
         AS share_waiting
FROM r a WHERE a.reordered > 0
"""
