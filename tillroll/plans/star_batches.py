"""Keeping the three fact tables current from batches of raw rows, instead of rebuilding them.

Under one root folder lie the raw rows of every batch, the facts, and a ledger
of the batches that are loaded.  fact_orders and fact_order_items are
partitioned by order month, fact_clickstream by batch.

An order, its payments and its lines may come in different batches, in any
order.  A batch therefore builds anew exactly the months that hold or held the
orders that it names, from the raw rows of all batches.  These months are first
written aside, complete; only then do they replace the stored ones.  A load that
was stopped can so be run again at any point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import facts
from tillroll.plans.incremental import MONTH_PARTITIONS, NULL_PARTITION
from tillroll.sources.parquet import is_complete, path_exists
from tillroll.sources.schemas import raw_schema

ORDER_TABLES = ("retail_orders", "payments", "order_items")
# Months are written twice for each batch that touches them, so small files matter more than fast ones.
COMPRESSION = "zstd"


def load_batch(spark: SparkSession, root: str, number: int, rows: Mapping[str, DataFrame], products: DataFrame) -> None:
    """Bring the facts under `root` up to date with one batch of raw rows, by table name.

    A batch number that is loaded already changes nothing.  After a stopped
    load, load the same batch again before any other.
    """
    if is_complete(spark, f"{root}/ledger/batch={number}"):
        return
    for name in ORDER_TABLES:
        rows[name].write.mode("overwrite").parquet(f"{root}/raw/{name}/batch={number}", compression=COMPRESSION)
    facts.fact_clickstream(rows["clickstream"]).write.mode("overwrite").parquet(
        f"{root}/fact_clickstream/batch={number}", compression=COMPRESSION)

    raw = {name: spark.read.schema(raw_schema(name)).parquet(f"{root}/raw/{name}") for name in ORDER_TABLES}
    orders, payments, items = raw.values()
    named = {name: table.where(F.col("batch") == number).select("order_id") for name, table in raw.items()}
    _replace_orders(
        spark, root, "fact_orders", number, named["retail_orders"].union(named["payments"]).distinct(),
        facts.fact_orders(orders, payments))
    _replace_orders(
        spark, root, "fact_order_items", number, named["retail_orders"].union(named["order_items"]).distinct(),
        facts.fact_order_items(items, orders, products)
        .withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")}))
    spark.range(1).write.mode("overwrite").parquet(f"{root}/ledger/batch={number}")


def read_facts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored fact tables by name, with the columns of the star schema."""
    columns = {"fact_orders": facts.FACT_ORDERS_COLUMNS, "fact_order_items": facts.FACT_ORDER_ITEMS_COLUMNS,
               "fact_clickstream": facts.FACT_CLICKSTREAM_COLUMNS}
    return {
        name: spark.read.parquet(f"{root}/{name}").select(
            *(F.col(c).cast("int").alias(c) if c in MONTH_PARTITIONS else c for c in own))
        for name, own in columns.items()
    }


def daily_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """fact_table, activity_date, row_count and amount: the order or line amounts of each day, NULL for clicks."""
    parts = [("fact_orders", "order_date", F.sum("total_amount")), ("fact_order_items", "order_date", F.sum("line_total")),
             ("fact_clickstream", "event_date", F.lit(None).cast("double"))]
    return reduce(DataFrame.unionByName, (
        tables[name].groupBy(F.col(day).alias("activity_date")).agg(F.count(F.lit(1)).alias("row_count"), amount.alias("amount"))
        .select(F.lit(name).alias("fact_table"), "activity_date", "row_count", "amount") for name, day, amount in parts))


def _replace_orders(spark: SparkSession, root: str, name: str, number: int, changed: DataFrame, built: DataFrame) -> None:
    """Write anew the months of a fact table that hold or held rows of the changed orders.

    `built` is the whole fact table as the raw rows now give it; only the rows of these months are worked out.
    """
    path, aside = f"{root}/{name}", f"{root}/changes/{name}"
    keys, schema = changed.select(F.col("order_id").alias("changed_id")), built.schema
    if not _is_ready(spark, aside, number):
        tables = [built] + ([spark.read.schema(schema).parquet(path)] if path_exists(spark, path) else [])
        touched = reduce(DataFrame.union, (
            t.join(keys, t["order_id"].eqNullSafe(keys["changed_id"]), "left_semi").select(*MONTH_PARTITIONS) for t in tables))
        months = touched.distinct().collect()  # as few as the months of the orders in one batch
        if not months:
            return
        _write_months(built.where(_in_months(months)).hint("rebalance", *MONTH_PARTITIONS), f"{aside}/months", "static")
        ready = spark.createDataFrame([(number, *m) for m in months], "batch int, order_year int, order_month int")
        ready.coalesce(1).write.mode("overwrite").parquet(f"{aside}/ready")

    new = spark.read.schema(schema).parquet(f"{aside}/months")
    _write_months(new, path, "dynamic")
    # Months that lost all their rows, as the NULL month does when a missing order comes in.
    filled = {tuple(r) for r in new.select(*MONTH_PARTITIONS).distinct().collect()}
    for r in spark.read.parquet(f"{aside}/ready").collect():
        month = (r.order_year, r.order_month)
        if month not in filled:
            folder = "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(MONTH_PARTITIONS, month))
            new.drop(*MONTH_PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def _write_months(rows: DataFrame, path: str, replace: str) -> None:
    """Write rows by month; replace all months ("static") or only those with rows ("dynamic").

    Each task writes a file for every month that it has rows of, so rows of a month should lie together.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(*MONTH_PARTITIONS) \
        .parquet(path, compression=COMPRESSION)


def _is_ready(spark: SparkSession, aside: str, number: int) -> bool:
    """Whether the months written aside are complete and of this batch."""
    return is_complete(spark, f"{aside}/ready") and spark.read.parquet(f"{aside}/ready").first().batch == number


def _in_months(months: Sequence[tuple[int | None, int | None]]) -> Column:
    """A condition on the partition columns, which Spark uses to skip other months."""
    own = [F.col("order_year").eqNullSafe(F.lit(y)) & F.col("order_month").eqNullSafe(F.lit(m)) for y, m in months]
    return reduce(lambda a, b: a | b, own, F.lit(False))


# DuckDB statement over the raw tables giving the activity of facts that are built at once.
DAILY_ACTIVITY_SQL = f"""
SELECT 'fact_orders' AS fact_table, order_date AS activity_date, count(*) AS row_count, sum(total_amount) AS amount
FROM ({facts.FACT_ORDERS_SQL}) o GROUP BY order_date
UNION ALL
SELECT 'fact_order_items', order_date, count(*), sum(line_total) FROM ({facts.FACT_ORDER_ITEMS_SQL}) i GROUP BY order_date
UNION ALL
SELECT 'fact_clickstream', event_date, count(*), NULL FROM ({facts.FACT_CLICKSTREAM_SQL}) c GROUP BY event_date
"""
