"""Sales views over the star schema: calendar, category, margin and regional cuts.

Where a figure is a sum over fact rows grouped by an attribute of a
dimension, the facts are first reduced per dimension key, and the lookup
joins those few rows instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggregates import distinct_count_and_sums
from tillroll.operators.kpis import store_revenue


def weekend_revenue_share(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue on weekend days against weekdays.

    An order id has one order_date, so per-date distinct orders add up to
    per-class distinct orders; facts are reduced per date before the
    calendar lookup.
    """
    per_date = distinct_count_and_sums(
        fact_orders.where(F.col("order_date").isNotNull()),
        ["order_date"],
        "order_id",
        "orders",
        {"revenue": "total_amount"},
    )
    calendar = dim_date.select(F.col("date").alias("order_date"), "is_weekend")
    return (
        per_date.join(calendar, "order_date", "left")
        .groupBy("is_weekend")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_day", F.col("revenue") / F.col("days"))
    )


def product_margin_by_category(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Line revenue, cost of units sold and gross margin per product category.

    A costed line has line_total, quantity and the product's cost_price all
    non-NULL.  Lines are summed per product first (cost is one value per
    product), then joined to the product dimension and summed per category.
    """
    has_both = F.col("line_total").isNotNull() & F.col("quantity").isNotNull()
    per_product = fact_order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("revenue"),
        F.count_if(has_both).alias("n_both"),
        F.sum(F.when(has_both, F.col("line_total"))).alias("lt_both"),
        F.sum(F.when(has_both, F.col("quantity"))).alias("qty_both"),
    )
    costs = dim_products.select("product_id", "category", "cost_price")
    costed = F.col("cost_price").isNotNull() & (F.col("n_both") > 0)
    joined = per_product.join(costs, "product_id", "left")
    return (
        joined.groupBy("category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.coalesce(F.sum(F.when(costed, F.col("n_both"))), F.lit(0)).cast("bigint").alias("costed_lines"),
            F.sum(F.when(costed, F.col("lt_both") - F.col("qty_both") * F.col("cost_price"))).alias("margin"),
            F.sum(F.when(costed, F.col("lt_both"))).alias("_costed_revenue"),
        )
        .withColumn("margin_rate", F.try_divide(F.col("margin"), F.col("_costed_revenue")))
        .drop("_costed_revenue")
    )


def category_monthly_revenue(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, units, distinct orders and line revenue per (category, year, month)."""
    categories = dim_products.select("product_id", "category")
    lines = fact_order_items.drop("category").join(categories, "product_id", "left").select(
        "category",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "order_id",
        "quantity",
        "line_total",
    )
    keys = ["category", "year", "month"]
    per_order = lines.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("line_total").alias("_revenue"),
    )
    return per_order.groupBy(*keys).agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_units").cast("bigint").alias("units"),
        F.count("order_id").alias("orders"),
        F.sum("_revenue").alias("revenue"),
    )


def cumulative_monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals.

    The running windows read the monthly table, one row per calendar month,
    so their single ordered partition holds a few hundred rows whatever the
    data volume.
    """
    monthly = (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    as_zero = F.coalesce(F.col("revenue"), F.lit(0.0))
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(*upto)
    alltime = Window.orderBy("year", "month").rowsBetween(*upto)
    return monthly.select(
        "year",
        "month",
        "revenue",
        F.sum(as_zero).over(ytd).alias("ytd_revenue"),
        F.sum(as_zero).over(alltime).alias("cumulative_revenue"),
    )


def revenue_rollup_region_channel(fact_orders: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Revenue by (region, channel) with region subtotals and a grand total.

    An order id has one store and one channel, so distinct orders are summed
    from per-(store, channel) figures; the rollup runs on those few rows.
    """
    per_store_channel = distinct_count_and_sums(
        fact_orders.where(F.col("store_id").isNotNull()),
        ["store_id", "order_channel"],
        "order_id",
        "orders",
        {"revenue": "total_amount"},
    )
    regions = dim_stores.select("store_id", "region")
    level = (
        F.when(F.col("_g") == 0, "region_channel").when(F.col("_g") == 1, "region").otherwise("all")
    )
    return (
        per_store_channel.join(regions, "store_id", "left")
        .rollup("region", "order_channel")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.grouping_id().alias("_g"),
        )
        .select(level.alias("level"), "region", "order_channel", "orders", "revenue")
    )


def top_products_per_category(
    fact_order_items: DataFrame, dim_products: DataFrame, per_category: int = 5
) -> DataFrame:
    """The highest-revenue products of each category, ranked 1..n without gaps.

    The rank filter lets Spark keep only the best n per category in every
    task before the shuffle.
    """
    per_product = distinct_count_and_sums(
        fact_order_items.where(F.col("product_id").isNotNull()),
        ["product_id"],
        "order_id",
        "orders",
        {"revenue": "line_total"},
    )
    categories = dim_products.select("product_id", "category")
    w = Window.partitionBy("category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        per_product.join(categories, "product_id", "left")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_category)
        .select("category", "rank", "product_id", "orders", "revenue")
    )


def _star_sql(body: str) -> str:
    from tillroll.operators.kpis import _with_star

    return _with_star(body)


# DuckDB statements over the raw tables for the sales views.
def _weekend_sql() -> str:
    from tillroll.operators.dimensions import DIM_DATE_SQL

    return _star_sql(f"""
, dim_date AS ({DIM_DATE_SQL})
SELECT d.is_weekend, count(DISTINCT f.order_date) AS days, count(DISTINCT f.order_id) AS orders,
       sum(f.total_amount) AS revenue, sum(f.total_amount) / count(DISTINCT f.order_date) AS revenue_per_day
FROM fact_orders f LEFT JOIN dim_date d ON f.order_date = d.date
WHERE f.order_date IS NOT NULL GROUP BY d.is_weekend
""")


WEEKEND_REVENUE_SHARE_SQL = _weekend_sql()

PRODUCT_MARGIN_BY_CATEGORY_SQL = _star_sql("""
, costed AS (
  SELECT p.category, f.line_total, f.quantity, p.cost_price,
         f.line_total IS NOT NULL AND f.quantity IS NOT NULL AND p.cost_price IS NOT NULL AS is_costed
  FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id)
SELECT category, count(*) AS lines, sum(line_total) AS revenue,
       count(*) FILTER (WHERE is_costed) AS costed_lines,
       sum(line_total - quantity * cost_price) FILTER (WHERE is_costed) AS margin,
       sum(line_total - quantity * cost_price) FILTER (WHERE is_costed)
         / NULLIF(sum(line_total) FILTER (WHERE is_costed), 0) AS margin_rate
FROM costed GROUP BY category
""")

CATEGORY_MONTHLY_REVENUE_SQL = _star_sql("""
SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year,
       CAST(month(f.order_date) AS INTEGER) AS month, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.order_id) AS orders,
       sum(f.line_total) AS revenue
FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
""")

CUMULATIVE_MONTHLY_REVENUE_SQL = _star_sql("""
, monthly AS (SELECT order_year AS year, order_month AS month, sum(total_amount) AS revenue
              FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, revenue,
       sum(coalesce(revenue, 0)) OVER (PARTITION BY year ORDER BY month) AS ytd_revenue,
       sum(coalesce(revenue, 0)) OVER (ORDER BY year, month) AS cumulative_revenue
FROM monthly
""")

REVENUE_ROLLUP_REGION_CHANNEL_SQL = _star_sql("""
, f AS (SELECT s.region, o.order_channel, o.order_id, o.total_amount
        FROM fact_orders o LEFT JOIN dim_stores s ON o.store_id = s.store_id
        WHERE o.store_id IS NOT NULL)
SELECT 'region_channel' AS level, region, order_channel, count(DISTINCT order_id) AS orders,
       sum(total_amount) AS revenue FROM f GROUP BY region, order_channel
UNION ALL
SELECT 'region', region, NULL, count(DISTINCT order_id), sum(total_amount) FROM f GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT order_id), sum(total_amount) FROM f
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _star_sql("""
, per_product AS (SELECT product_id, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
                  FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, orders, revenue FROM (
  SELECT p.category, a.product_id, a.orders, a.revenue,
         row_number() OVER (PARTITION BY p.category ORDER BY a.revenue DESC NULLS LAST, a.product_id) AS rnk
  FROM per_product a LEFT JOIN dim_products p ON a.product_id = p.product_id) r
WHERE rnk <= 5
""")


def discount_depth_by_category(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """How deep discounts go per product category and month.

    Per (category, year, month): lines, discounted_lines (discount_amount
    above 0), the share of lines discounted, the sum of discounts, the
    average discount_rate over lines that have one, and discount as a share
    of gross line value (sum of discount over sum of quantity x unit price,
    over lines where all three are known).
    """
    categories = dim_products.select("product_id", "category")
    known = F.col("discount_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    lines = fact_order_items.drop("category").join(categories, "product_id", "left")
    per = lines.groupBy("category", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_lines"),
        F.sum("discount_amount").alias("discount_total"),
        F.avg("discount_rate").alias("avg_discount_rate"),
        F.sum(F.when(known, F.col("discount_amount"))).alias("_disc"),
        F.sum(F.when(known, F.col("quantity") * F.col("unit_price"))).alias("_gross"),
    )
    return per.select(
        "category", "year", "month", "lines", "discounted_lines",
        (F.col("discounted_lines") / F.col("lines")).alias("discounted_share"),
        "discount_total", "avg_discount_rate",
        F.try_divide(F.col("_disc"), F.col("_gross")).alias("discount_of_gross"),
    )


def return_rate_by_category(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Share of sold lines and line revenue whose order was returned or cancelled, per category.

    Statuses are compared trimmed and lower-cased; lines whose order is
    unknown count as sold with no status.
    """
    categories = dim_products.select("product_id", "category")
    status = F.lower(F.trim(F.col("order_status"), F.lit(" ")))
    lines = fact_order_items.drop("category").join(categories, "product_id", "left")
    per = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == "returned").alias("returned_lines"),
        F.count_if(status == "cancelled").alias("cancelled_lines"),
        F.sum("line_total").alias("revenue"),
        F.sum(F.when(status == "returned", F.col("line_total"))).alias("returned_revenue"),
    )
    return per.select(
        "category", "lines", "returned_lines", "cancelled_lines",
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"),
        (F.col("cancelled_lines") / F.col("lines")).alias("cancel_rate"),
        "revenue", "returned_revenue",
        F.try_divide(F.col("returned_revenue"), F.col("revenue")).alias("returned_revenue_share"),
    )


DISCOUNT_DEPTH_BY_CATEGORY_SQL = _star_sql("""
SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       count(*) AS lines, count(*) FILTER (WHERE f.discount_amount > 0) AS discounted_lines,
       count(*) FILTER (WHERE f.discount_amount > 0) / count(*) AS discounted_share,
       sum(f.discount_amount) AS discount_total, avg(f.discount_rate) AS avg_discount_rate,
       sum(f.discount_amount) FILTER (WHERE f.discount_amount IS NOT NULL AND f.quantity IS NOT NULL AND f.unit_price IS NOT NULL)
         / NULLIF(sum(f.quantity * f.unit_price) FILTER (WHERE f.discount_amount IS NOT NULL AND f.quantity IS NOT NULL
                                                       AND f.unit_price IS NOT NULL), 0) AS discount_of_gross
FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
""")

RETURN_RATE_BY_CATEGORY_SQL = _star_sql("""
SELECT p.category, count(*) AS lines,
       count(*) FILTER (WHERE lower(trim(f.order_status, ' ')) = 'returned') AS returned_lines,
       count(*) FILTER (WHERE lower(trim(f.order_status, ' ')) = 'cancelled') AS cancelled_lines,
       count(*) FILTER (WHERE lower(trim(f.order_status, ' ')) = 'returned') / count(*) AS return_rate,
       count(*) FILTER (WHERE lower(trim(f.order_status, ' ')) = 'cancelled') / count(*) AS cancel_rate,
       sum(f.line_total) AS revenue,
       sum(f.line_total) FILTER (WHERE lower(trim(f.order_status, ' ')) = 'returned') AS returned_revenue,
       sum(f.line_total) FILTER (WHERE lower(trim(f.order_status, ' ')) = 'returned') / NULLIF(sum(f.line_total), 0)
         AS returned_revenue_share
FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1
""")
