"""Next month's unit demand per product from its monthly sales history.

Units sold per (product, month) come from the order lines (each line and
each order counted once).  For each product a least-squares line is fitted
to all months from the first sale of any product to the last, months without
sales counting as 0, and extended one month ahead (never below 0).  The fit
is closed-form sums over the product's months, so no calendar grid is built:
the x sums of the full history are constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_units(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per (product_id, month) from distinct lines of dated orders."""
    lines = order_items.select("order_item_id", "order_id", "product_id", "quantity").distinct()
    dated = orders.select("order_id", "order_date").distinct().where(F.col("order_date").isNotNull())
    return (
        lines.where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    )


def monthly_demand_forecast(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product ever sold: forecast_month, forecast_units and the history behind them."""
    units = monthly_units(order_items, orders)
    first_month, last_month = units.agg(F.min("month"), F.max("month")).first()
    if last_month is None:
        schema = (
            "product_id string, forecast_month date, forecast_units double, trend_per_month double, "
            "avg_units double, last_month_units double, months_with_sales bigint"
        )
        return units.sparkSession.createDataFrame([], schema)
    target = F.add_months(F.lit(last_month), 1)
    history = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    window = units.withColumn("x", F.months_between("month", F.lit(first_month)).cast("double"))
    n = float(history)
    sx = sum(range(history))
    sxx = sum(i * i for i in range(history))
    fit = window.groupBy("product_id").agg(
        F.sum("units").alias("sy"),
        F.sum(F.col("x") * F.col("units")).alias("sxy"),
        F.max(F.when(F.col("x") == history - 1, F.col("units"))).alias("last_units"),
        F.count(F.lit(1)).alias("months_with_sales"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(max(n * sxx - sx * sx, 1.0))
    intercept = (F.col("sy") - slope * F.lit(float(sx))) / F.lit(n)
    return fit.select(
        "product_id",
        target.alias("forecast_month"),
        F.greatest(intercept + slope * F.lit(n), F.lit(0.0)).alias("forecast_units"),
        slope.alias("trend_per_month"),
        (F.col("sy") / F.lit(n)).alias("avg_units"),
        F.coalesce("last_units", F.lit(0.0)).alias("last_month_units"),
        "months_with_sales",
    )
