"""Business summaries of the star schema, the body of the Markdown report.

These count rows, not distinct orders: fact_orders has one row per order and
payment attempt, so retried payments count each time, and revenue is gross
(no status filter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAR_TABLE_ORDER = (
    "dim_customers", "dim_products", "dim_stores", "dim_date",
    "fact_orders", "fact_order_items", "fact_clickstream",
)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the seven star tables, in star order, as (table_name, row_count)."""
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STAR_TABLE_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def order_status_summary(fact_orders: DataFrame) -> DataFrame:
    """Rows, order amount and paid amount per order status as stored."""
    return (
        fact_orders.groupBy("order_status")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_amount").alias("total_order_amount"),
            F.sum("amount_paid").alias("total_amount_paid"),
        )
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_first())
    )


def revenue_by_channel(fact_orders: DataFrame) -> DataFrame:
    """Rows, order amount and paid amount per order channel as stored (uncleaned)."""
    return (
        fact_orders.groupBy("order_channel")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("amount_paid").alias("amount_paid"),
        )
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_channel").asc_nulls_first())
    )


def top_n_products(fact_order_items: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest line revenue, with their line counts.

    A top-k: each task keeps its best n before one final merge.
    """
    return (
        fact_order_items.groupBy("product_id")
        .agg(
            F.count("order_item_id").alias("order_item_count"),
            F.sum("line_total").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first())
        .limit(n)
    )


def customer_summary(dim_customers: DataFrame) -> DataFrame:
    """Customers per (customer_type, is_active)."""
    return (
        dim_customers.groupBy("customer_type", "is_active")
        .agg(F.count("customer_id").alias("customer_count"))
        .orderBy(
            F.col("customer_count").desc(),
            F.col("customer_type").asc_nulls_first(),
            F.col("is_active").asc_nulls_first(),
        )
    )


def monthly_order_trend(fact_orders: DataFrame) -> DataFrame:
    """Rows and order amount per calendar month of order_date (NULL month is a group)."""
    return (
        fact_orders.groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"))
        .agg(F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def payment_status_summary(fact_orders: DataFrame) -> DataFrame:
    """Rows and paid amount per payment status; orders with no payment form the NULL group."""
    return (
        fact_orders.groupBy("payment_status")
        .agg(F.count("order_id").alias("orders"), F.sum("amount_paid").alias("amount_paid"))
        .orderBy(F.col("orders").desc(), F.col("payment_status").asc_nulls_first())
    )


def _over_fact_orders(body: str) -> str:
    from tillroll.operators.facts import FACT_ORDERS_SQL

    return f"WITH fact_orders AS ({FACT_ORDERS_SQL}) {body}"


def _over_fact_order_items(body: str) -> str:
    from tillroll.operators.facts import FACT_ORDER_ITEMS_SQL

    return f"WITH fact_order_items AS ({FACT_ORDER_ITEMS_SQL}) {body}"


# DuckDB statements over the raw tables giving each summary.
ORDER_STATUS_SUMMARY_SQL = _over_fact_orders(
    "SELECT order_status, count(order_id) AS order_count, sum(total_amount) AS total_order_amount, "
    "sum(amount_paid) AS total_amount_paid FROM fact_orders GROUP BY order_status "
    "ORDER BY order_count DESC, order_status ASC NULLS FIRST"
)
REVENUE_BY_CHANNEL_SQL = _over_fact_orders(
    "SELECT order_channel, count(order_id) AS orders, sum(total_amount) AS total_amount, "
    "sum(amount_paid) AS amount_paid FROM fact_orders GROUP BY order_channel "
    "ORDER BY total_amount DESC NULLS LAST, order_channel ASC NULLS FIRST"
)
TOP_N_PRODUCTS_SQL = _over_fact_order_items(
    "SELECT product_id, count(order_item_id) AS order_item_count, sum(line_total) AS revenue "
    "FROM fact_order_items GROUP BY product_id "
    "ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10"
)
MONTHLY_ORDER_TREND_SQL = _over_fact_orders(
    "SELECT order_year AS year, order_month AS month, count(order_id) AS orders, "
    "sum(total_amount) AS revenue FROM fact_orders GROUP BY order_year, order_month "
    "ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST"
)
PAYMENT_STATUS_SUMMARY_SQL = _over_fact_orders(
    "SELECT payment_status, count(order_id) AS orders, sum(amount_paid) AS amount_paid "
    "FROM fact_orders GROUP BY payment_status ORDER BY orders DESC, payment_status ASC NULLS FIRST"
)


def _customer_summary_sql() -> str:
    from tillroll.operators.dimensions import DIM_CUSTOMERS_SQL

    return (
        f"WITH dim_customers AS ({DIM_CUSTOMERS_SQL}) "
        "SELECT customer_type, is_active, count(customer_id) AS customer_count "
        "FROM dim_customers GROUP BY customer_type, is_active "
        "ORDER BY customer_count DESC, customer_type ASC NULLS FIRST, is_active ASC NULLS FIRST"
    )


CUSTOMER_SUMMARY_SQL = _customer_summary_sql()


def _table_counts_sql() -> str:
    from tillroll.operators import dimensions as d
    from tillroll.operators import facts as f

    parts = [
        ("dim_customers", d.DIM_CUSTOMERS_SQL), ("dim_products", d.DIM_PRODUCTS_SQL),
        ("dim_stores", d.DIM_STORES_SQL), ("dim_date", d.DIM_DATE_SQL),
        ("fact_orders", f.FACT_ORDERS_SQL), ("fact_order_items", f.FACT_ORDER_ITEMS_SQL),
        ("fact_clickstream", f.FACT_CLICKSTREAM_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t{i}"
        for i, (name, sql) in enumerate(parts)
    )


TABLE_COUNTS_SQL = _table_counts_sql()
