"""A customer dimension that keeps earlier cities, so that past orders are reported under the city valid then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.customers import orders_once
from tillroll.sources.catalog import qualified, recover_table, write_managed_table


def versions(reports: DataFrame) -> DataFrame:
    """One row per customer and stretch of days with the same city, from customer_id, day and city.

    `reported` lists the days on which the city was reported, so that a late
    report can part a version.  A customer has at most one report a day, which
    bounds the windows.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    changed = ~F.lag("city").over(by_day).eqNullSafe(F.col("city"))
    numbered = reports.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_day))
    stretches = numbered.groupBy("customer_id", "version").agg(
        F.first("city").alias("city"), F.min("day").alias("valid_from"), F.sort_array(F.collect_list("day")).alias("reported"))
    return stretches.select(
        "customer_id", "city", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version")).alias("valid_to"), "reported")


def load_feeds(spark: SparkSession, feeds: DataFrame, table: str, database: str | None = None) -> None:
    """Load daily feeds (customer_id, day, city) of one or more days into the stored history.

    Feeds may come in any order.  A late one corrects the versions around its
    day; one that comes again replaces what it said before, so nothing changes.
    Only customers in the feeds get new versions.  The table is replaced as a
    whole, and a stop leaves it either as it was or complete.
    """
    recover_table(spark, table, database)
    name = qualified(database, table)
    if not spark.catalog.tableExists(name):
        write_managed_table(versions(feeds), table, database)
        return
    stored, fed = spark.table(name), feeds.select("customer_id").distinct()
    earlier = stored.join(fed, "customer_id", "left_semi").select("customer_id", F.explode("reported").alias("day"), "city")
    reports = earlier.join(feeds, ["customer_id", "day"], "left_anti").unionByName(feeds)
    write_managed_table(stored.join(fed, "customer_id", "left_anti").unionByName(versions(reports)), table, database)


def orders_by_version(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Every version with its customer's orders while it was valid: their number and value.

    Orders are summed up by customer and day before they meet the versions.
    """
    days = orders_once(orders, "customer_id", "order_date", "total_amount").where("customer_id IS NOT NULL") \
        .groupBy(F.col("customer_id").alias("buyer"), "order_date") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("value"))
    valid = (F.col("customer_id") == F.col("buyer")) & (F.col("order_date") >= F.col("valid_from")) \
        & (F.isnull("valid_to") | (F.col("order_date") < F.col("valid_to")))
    return history.drop("reported").join(days, valid, "left").groupBy("customer_id", "city", "valid_from", "valid_to") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), F.sum("value").alias("order_value"))
