"""Erasure of inactive customers from the stored tables, with sales and traffic figures left complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.catalog import qualified, recover_table, require_tables, write_managed_table
from tillroll.sources.parquet import is_complete, write_parquet

# Customers with any activity from this day on (UTC) are kept.
ACTIVE_SINCE = dt.date(2023, 1, 1)
CUSTOMERS, ORDERS, EVENTS = TABLES = ("customers", "retail_orders", "clickstream")
# Columns that tell when a customer was active, and the result's name for the number of their rows.
_ACTIVITY = {
    CUSTOMERS: (["signup_date"], "customer_rows"),
    ORDERS: (["order_date", "order_timestamp"], "order_rows"),
    EVENTS: (["event_timestamp"], "event_rows"),
}
# Columns that lose their value where a row stays.
_PERSONAL = {ORDERS: ["customer_id"], EVENTS: ["customer_id", "location_city"]}


def inactive_customers(tables: dict[str, DataFrame], since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """customer_id and number of rows per table of everyone without activity since that day in any table."""
    start = {"date": F.lit(since), "timestamp": F.lit(dt.datetime.combine(since, dt.time(), dt.timezone.utc))}
    counts = [rows for _, rows in _ACTIVITY.values()]
    parts = []
    for name, (times, rows) in _ACTIVITY.items():
        types = dict(tables[name].dtypes)
        recent = F.greatest(F.lit(False), *[F.col(c) >= start[types[c]] for c in times])
        parts.append(tables[name].where("customer_id IS NOT NULL").select(
            "customer_id", recent.alias("recent"), *[F.lit(int(c == rows)).alias(c) for c in counts]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("customer_id") \
        .agg(F.max("recent").alias("recent"), *[F.sum(c).alias(c) for c in counts]).where("NOT recent").drop("recent")


def erase_inactive_customers(spark: SparkSession, database: str, report: str, since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """Erase customers from the three tables of a database; returns who was erased, with the rows concerned.

    Their rows in customers are deleted; their orders and events stay without
    customer_id and, for events, without city.  `report` is a folder for the
    list of erased customers, one per erasure.  The list is complete before any
    table changes.  After a stop, a call with the same folder goes on with that
    list, although the tables no longer show all of it.  Whoever orders the
    erasure deletes the report, the last place that holds these ids.
    """
    for name in TABLES:
        recover_table(spark, name, database)
    require_tables(spark, TABLES, database)
    if not is_complete(spark, report):
        write_parquet(inactive_customers({t: spark.table(qualified(database, t)) for t in TABLES}, since), report)
    erased = spark.read.parquet(report)
    ids = erased.select(F.col("customer_id").alias("erased_id"))
    for name in TABLES:
        table = spark.table(qualified(database, name))
        gone = F.col("customer_id") == F.col("erased_id")
        if table.join(ids, gone, "left_semi").isEmpty():
            continue
        if name == CUSTOMERS:
            left = table.join(ids, gone, "left_anti")
        else:
            left = table.join(ids, gone, "left").withColumns(
                {c: F.when(F.isnull("erased_id"), F.col(c)) for c in _PERSONAL[name]}).select(table.columns)
        write_managed_table(left, name, database)
    return erased


INACTIVE_CUSTOMERS_SQL = """
WITH activity AS (
  SELECT customer_id, signup_date >= DATE '2023-01-01' AS recent, 1 AS c, 0 AS o, 0 AS e FROM customers
  UNION ALL
  SELECT customer_id, coalesce(order_date >= DATE '2023-01-01', false)
    OR coalesce(order_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00', false), 0, 1, 0 FROM retail_orders
  UNION ALL
  SELECT customer_id, event_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00', 0, 0, 1 FROM clickstream)
SELECT customer_id, sum(c)::BIGINT AS customer_rows, sum(o)::BIGINT AS order_rows, sum(e)::BIGINT AS event_rows
FROM activity WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING NOT bool_or(coalesce(recent, false))
"""
