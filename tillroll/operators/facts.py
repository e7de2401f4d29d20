"""The three facts of the star schema.

fact_orders pairs every order row with every payment attempt of its
order_id, so retries and repeated rows multiply fact rows: totals built on it
count an order's amount once per attempt, as the published KPIs do.
fact_order_items attaches the raw (uncleaned) order and product attributes to
each line.  fact_clickstream cleans events row by row and drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.text import lower_trim, trim_spaces

FACT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "store_id", "order_channel", "order_source", "order_date",
    "order_timestamp", "order_status", "total_amount", "payment_id", "payment_method",
    "payment_status", "failure_reason", "payment_timestamp", "amount_paid", "order_year",
    "order_month",
]
FACT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "product_id", "product_name", "category", "sub_category",
    "brand", "quantity", "unit_price", "discount_amount", "line_total", "customer_id",
    "store_id", "order_date", "order_status", "order_channel", "discount_rate",
]
FACT_CLICKSTREAM_COLUMNS = [
    "event_id", "customer_id", "session_id", "event_type", "product_id", "event_timestamp",
    "event_date", "device_type", "location_city", "page_url", "referrer_source",
]


def fact_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders left-joined to their payment attempts on order_id, with order year and month.

    payment_id is the order's own; the payment's id is not carried.  Both
    sides are large, so the join shuffles both on order_id; the result stays
    hash-partitioned by order_id, which later (customer, order) or
    (product, order) aggregations reuse without another exchange.
    """
    pays = payments.select(
        "order_id", "payment_method", "payment_status", "failure_reason",
        "payment_timestamp", "amount_paid",
    )
    return (
        orders.join(pays, "order_id", "left")
        .select(
            *FACT_ORDERS_COLUMNS[:15],
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
        )
    )


def discount_rate(discount, quantity, unit_price):
    """discount / (quantity x unit_price); NULL when the divisor is 0 or an input is NULL."""
    return F.try_divide(discount, quantity * unit_price)


def fact_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with raw order and raw product attributes and the discount rate.

    Lines join orders (large, shuffled on order_id) and then products, a
    catalogue that adaptive execution broadcasts once its measured size is
    under the broadcast threshold; otherwise it is a sort-merge join whose hot
    product keys adaptive skew handling splits.
    """
    order_cols = orders.select(
        "order_id", "customer_id", "store_id", "order_date", "order_status", "order_channel"
    )
    product_cols = products.select("product_id", "product_name", "category", "sub_category", "brand")
    return (
        order_items.join(order_cols, "order_id", "left")
        .join(product_cols, "product_id", "left")
        .select(
            "order_item_id", "order_id", "product_id", "product_name", "category",
            "sub_category", "brand", "quantity",
            F.col("item_price").alias("unit_price"),
            "discount_amount", "line_total", "customer_id", "store_id", "order_date",
            "order_status", "order_channel",
            discount_rate(F.col("discount_amount"), F.col("quantity"), F.col("item_price")).alias(
                "discount_rate"
            ),
        )
    )


def fact_clickstream(clickstream: DataFrame) -> DataFrame:
    """Every event, text cleaned, with its UTC event date.  A narrow projection: no shuffle."""
    return clickstream.select(
        "event_id", "customer_id", "session_id", "event_type", "product_id", "event_timestamp",
        utc_date("event_timestamp").alias("event_date"),
        lower_trim("device_type").alias("device_type"),
        trim_spaces("location_city").alias("location_city"),
        trim_spaces("page_url").alias("page_url"),
        trim_spaces("referrer_source").alias("referrer_source"),
    )


def distinct_events(clickstream: DataFrame) -> DataFrame:
    """fact_clickstream with one row per event_id.

    Rows sharing an event_id are copies of one delivery, so any survivor is
    the same row; dropDuplicates keeps one per key with a partial aggregate.
    """
    return fact_clickstream(clickstream.distinct())


# DuckDB statements over the raw tables giving each fact.
FACT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.store_id, o.order_channel, o.order_source, o.order_date,
       o.order_timestamp, o.order_status, o.total_amount, o.payment_id, p.payment_method,
       p.payment_status, p.failure_reason, p.payment_timestamp, p.amount_paid,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(month(o.order_date) AS INTEGER) AS order_month
FROM retail_orders o LEFT JOIN payments p ON o.order_id = p.order_id
"""

FACT_ORDER_ITEMS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name, p.category, p.sub_category,
       p.brand, i.quantity, i.item_price AS unit_price, i.discount_amount, i.line_total,
       o.customer_id, o.store_id, o.order_date, o.order_status, o.order_channel,
       i.discount_amount / NULLIF(i.quantity * i.item_price, 0) AS discount_rate
FROM order_items i
LEFT JOIN retail_orders o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
"""

FACT_CLICKSTREAM_SQL = """
SELECT event_id, customer_id, session_id, event_type, product_id, event_timestamp,
       CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       lower(trim(device_type, ' ')) AS device_type, trim(location_city, ' ') AS location_city,
       trim(page_url, ' ') AS page_url, trim(referrer_source, ' ') AS referrer_source
FROM clickstream
"""

CLICKSTREAM_DISTINCT_EVENTS_SQL = f"""
SELECT * FROM ({FACT_CLICKSTREAM_SQL}) f
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1
"""
