"""The nine published KPI tables.

Every `orders` figure here is the exact number of distinct order ids.
Money sums run over fact rows, so an order's amount counts once per payment
attempt, and revenue is gross.  Rankings are full sorts with no limit: facts
drive them, so dimension rows without sales are absent and unknown keys keep
NULL labels.  Labels are looked up after aggregating, when the aggregated
side is one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggregates import distinct_count_and_sums


def top_products_by_revenue(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Line revenue and distinct orders per product, labelled from the product dimension."""
    agg = distinct_count_and_sums(
        fact_order_items, ["product_id"], "order_id", "orders", {"revenue": "line_total"}
    )
    labels = dim_products.select("product_id", "product_name", "category", "sub_category", "brand")
    return (
        agg.join(labels, "product_id", "left")
        .select("product_id", "product_name", "category", "sub_category", "brand", "orders", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first())
    )


def customer_spending(fact_orders: DataFrame) -> DataFrame:
    """Per customer_id (NULL is a group): distinct orders, order amount and paid amount."""
    return distinct_count_and_sums(
        fact_orders,
        ["customer_id"],
        "order_id",
        "orders",
        {"total_spent": "total_amount", "amount_paid": "amount_paid"},
    )


def top_customers_by_spending(
    fact_orders: DataFrame, dim_customers: DataFrame, spending: DataFrame | None = None
) -> DataFrame:
    """Customer spending labelled from the customer dimension, ranked by total_spent.

    `spending` may pass in an already computed customer_spending(fact_orders).
    """
    labels = dim_customers.select(
        "customer_id", "first_name", "last_name", "email", "customer_type", "is_active"
    )
    return (
        (spending if spending is not None else customer_spending(fact_orders))
        .join(labels, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "email", "customer_type", "is_active",
            "orders", "total_spent", "amount_paid",
        )
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


def clv(fact_orders: DataFrame, dim_customers: DataFrame, spending: DataFrame | None = None) -> DataFrame:
    """Customer lifetime value, defined as the customer's total order amount."""
    labels = dim_customers.select("customer_id", "first_name", "last_name", "email")
    return (
        (spending if spending is not None else customer_spending(fact_orders))
        .join(labels, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "email", "orders", "total_spent",
            "amount_paid", F.col("total_spent").alias("clv"),
        )
        .orderBy(F.col("clv").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


def store_revenue(fact_orders: DataFrame) -> DataFrame:
    """Per non-NULL store_id: distinct orders and summed order amount."""
    return distinct_count_and_sums(
        fact_orders.where(F.col("store_id").isNotNull()),
        ["store_id"],
        "order_id",
        "orders",
        {"revenue": "total_amount"},
    )


def top_stores(fact_orders: DataFrame, dim_stores: DataFrame, per_store: DataFrame | None = None) -> DataFrame:
    """Store revenue labelled from the store dimension, ranked by revenue.

    `per_store` may pass in an already computed store_revenue(fact_orders).
    """
    labels = dim_stores.select("store_id", "store_name", "city", "state", "region", "store_type")
    return (
        (per_store if per_store is not None else store_revenue(fact_orders))
        .join(labels, "store_id", "left")
        .select(
            "store_id", "store_name", "city", "state", "region", "store_type", "orders", "revenue"
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_id").asc_nulls_first())
    )


def revenue_per_store(fact_orders: DataFrame, dim_stores: DataFrame, per_store: DataFrame | None = None) -> DataFrame:
    """The store ranking published under its second name; identical to top_stores."""
    return top_stores(fact_orders, dim_stores, per_store)


def revenue_per_region(fact_orders: DataFrame, dim_stores: DataFrame, per_store: DataFrame | None = None) -> DataFrame:
    """Distinct orders and order amount per store region (unknown stores: NULL region).

    An order id belongs to one store, since rows repeating an order id are
    copies, so the region figures are sums of the per-store figures: the
    store lookup joins one row per store instead of every fact row.
    """
    regions = dim_stores.select("store_id", "region")
    return (
        (per_store if per_store is not None else store_revenue(fact_orders))
        .join(regions, "store_id", "left")
        .groupBy("region")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first())
    )


def repeat_customer_percent(fact_orders: DataFrame) -> DataFrame:
    """Share of buying customers with more than one distinct order, as a fraction of 1.

    All NULL customer ids form one buyer.  One row; 0.0 when nobody bought.
    """
    per_customer = (
        fact_orders.select("customer_id", "order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_customer.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
    )
    return totals.select(
        "total_customers",
        "repeat_customers",
        F.coalesce(
            F.try_divide(F.col("repeat_customers").cast("double"), F.col("total_customers")),
            F.lit(0.0),
        ).alias("repeat_customer_percent"),
    )


def aov(fact_orders: DataFrame) -> DataFrame:
    """Average order value: total order amount over all fact rows / distinct orders.  One row."""
    per_order = fact_orders.groupBy("order_id").agg(F.sum("total_amount").alias("amount"))
    totals = per_order.agg(
        F.count("order_id").alias("distinct_orders"), F.sum("amount").alias("total_revenue")
    )
    return totals.select(
        "distinct_orders",
        "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("distinct_orders")).alias("average_order_value"),
    )


def monthly_active_customers(fact_orders: DataFrame) -> DataFrame:
    """Distinct ordering customers per (order_year, order_month)."""
    return (
        fact_orders.select("order_year", "order_month", "customer_id")
        .distinct()
        .groupBy("order_year", "order_month")
        .agg(F.count("customer_id").alias("active_customers"))
        .orderBy(F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first())
    )


def _with_star(body: str) -> str:
    from tillroll.operators import dimensions as d
    from tillroll.operators import facts as f

    return (
        f"WITH fact_orders AS ({f.FACT_ORDERS_SQL}), fact_order_items AS ({f.FACT_ORDER_ITEMS_SQL}), "
        f"dim_customers AS ({d.DIM_CUSTOMERS_SQL}), dim_products AS ({d.DIM_PRODUCTS_SQL}), "
        f"dim_stores AS ({d.DIM_STORES_SQL}) {body}"
    )


# DuckDB statements over the raw tables giving each KPI.
TOP_PRODUCTS_BY_REVENUE_SQL = _with_star("""
SELECT a.product_id, p.product_name, p.category, p.sub_category, p.brand, a.orders, a.revenue
FROM (SELECT product_id, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
      FROM fact_order_items GROUP BY product_id) a
LEFT JOIN dim_products p ON a.product_id = p.product_id
ORDER BY a.revenue DESC NULLS LAST, a.product_id ASC NULLS FIRST
""")

TOP_CUSTOMERS_BY_SPENDING_SQL = _with_star("""
SELECT a.customer_id, c.first_name, c.last_name, c.email, c.customer_type, c.is_active,
       a.orders, a.total_spent, a.amount_paid
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS total_spent,
             sum(amount_paid) AS amount_paid FROM fact_orders GROUP BY customer_id) a
LEFT JOIN dim_customers c ON a.customer_id = c.customer_id
ORDER BY a.total_spent DESC NULLS LAST, a.customer_id ASC NULLS FIRST
""")

CLV_SQL = _with_star("""
SELECT a.customer_id, c.first_name, c.last_name, c.email, a.orders, a.total_spent,
       a.amount_paid, a.total_spent AS clv
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS total_spent,
             sum(amount_paid) AS amount_paid FROM fact_orders GROUP BY customer_id) a
LEFT JOIN dim_customers c ON a.customer_id = c.customer_id
ORDER BY clv DESC NULLS LAST, a.customer_id ASC NULLS FIRST
""")

TOP_STORES_SQL = _with_star("""
SELECT a.store_id, s.store_name, s.city, s.state, s.region, s.store_type, a.orders, a.revenue
FROM (SELECT store_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
      FROM fact_orders WHERE store_id IS NOT NULL GROUP BY store_id) a
LEFT JOIN dim_stores s ON a.store_id = s.store_id
ORDER BY a.revenue DESC NULLS LAST, a.store_id ASC NULLS FIRST
""")

REVENUE_PER_STORE_SQL = TOP_STORES_SQL

REVENUE_PER_REGION_SQL = _with_star("""
SELECT s.region, count(DISTINCT f.order_id) AS orders, sum(f.total_amount) AS revenue
FROM fact_orders f LEFT JOIN dim_stores s ON f.store_id = s.store_id
WHERE f.store_id IS NOT NULL
GROUP BY s.region
ORDER BY revenue DESC NULLS LAST, s.region ASC NULLS FIRST
""")

REPEAT_CUSTOMER_PERCENT_SQL = _with_star("""
SELECT count(*) FILTER (WHERE n >= 1) AS total_customers,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       coalesce(CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE)
                / NULLIF(count(*) FILTER (WHERE n >= 1), 0), 0.0) AS repeat_customer_percent
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM fact_orders GROUP BY customer_id) g
""")

AOV_SQL = _with_star("""
SELECT count(DISTINCT order_id) AS distinct_orders, sum(total_amount) AS total_revenue,
       sum(total_amount) / NULLIF(count(DISTINCT order_id), 0) AS average_order_value
FROM fact_orders
""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with_star("""
SELECT order_year, order_month, count(DISTINCT customer_id) AS active_customers
FROM fact_orders GROUP BY order_year, order_month
ORDER BY order_year ASC NULLS FIRST, order_month ASC NULLS FIRST
""")
