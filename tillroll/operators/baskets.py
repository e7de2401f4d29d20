"""Market-basket analysis: products bought together in the same order.

A basket is the set of distinct products of an order.  Only products that
are themselves in at least `min_support` baskets can be part of a frequent
pair (any pair's support is at most each member's), so baskets are first
cut to those products, and candidate pairs are formed by joining each
basket's remaining products on order_id (product_a < product_b).  A basket
with m remaining products yields m(m-1)/2 candidates: the pairs it
contributes to the result, and no others.  Baskets are sets of distinct
catalogue products, so even an order holding a large share of all lines is
at most one row per product before the join, and its candidates are
bounded by the catalogue, not by the number of lines.  Pair counts are then
combined map-side and filtered by support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 5


def baskets(order_items: DataFrame) -> DataFrame:
    """(order_id, product_id), one row per product of each order."""
    return (
        order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def frequently_bought_together(order_items: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Product pairs found together in at least `min_support` baskets, with support, confidence and lift."""
    items = baskets(order_items)
    total_baskets = items.select("order_id").distinct().count()
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = item_counts.where(F.col("orders") >= min_support)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_support)
    )
    counts_a = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    counts_b = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (
        pairs.join(counts_a, "product_a")
        .join(counts_b, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            (F.col("pair_orders") / F.col("orders_a")).alias("confidence_a_to_b"),
            (F.col("pair_orders") * F.lit(float(total_baskets)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


# DuckDB statement over the raw tables giving the frequent pairs.
FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS total FROM b),
c AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.pair_orders, ca.orders AS orders_a, cb.orders AS orders_b,
       p.pair_orders / ca.orders AS confidence_a_to_b,
       p.pair_orders * n.total / (ca.orders * cb.orders) AS lift
FROM p JOIN c ca ON p.product_a = ca.product_id JOIN c cb ON p.product_b = cb.product_id, n
"""


def basket_size_distribution(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders by basket size (distinct products) per order month and channel.

    Each order counts once; its channel is trimmed and lower-cased, and its
    month is that of order_date (NULL when unknown).  Orders without lines
    have basket size 0.  Lines are reduced per (order, product) and then per
    order before meeting the orders, so a large order is one row by then.
    """
    from tillroll.functions.text import lower_trim

    per_order = (
        order_items.dropDuplicates(["order_item_id"])
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("_units"))
        .groupBy("order_id")
        .agg(F.count("product_id").alias("_products"), F.sum("_units").alias("_units"))
    )
    once = orders.select("order_id", "order_channel", "order_date").dropDuplicates(["order_id"])
    joined = once.join(per_order, "order_id", "left")
    return joined.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        lower_trim("order_channel").alias("channel"),
        F.coalesce(F.col("_products"), F.lit(0)).cast("bigint").alias("basket_size"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_units").cast("bigint").alias("units"),
        F.avg("_units").alias("avg_units_per_order"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH i AS (SELECT * FROM order_items WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id) = 1),
per AS (SELECT order_id, count(DISTINCT product_id) AS products, sum(quantity) AS units FROM i GROUP BY order_id),
o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       lower(trim(o.order_channel, ' ')) AS channel, coalesce(p.products, 0) AS basket_size,
       count(*) AS orders, CAST(sum(p.units) AS BIGINT) AS units, avg(p.units) AS avg_units_per_order
FROM o LEFT JOIN per p ON o.order_id = p.order_id
GROUP BY 1, 2, 3, 4
"""
