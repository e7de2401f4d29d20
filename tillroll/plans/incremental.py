"""Incremental loads: the current-stock upsert and the month-partitioned order fact.

Both are idempotent.  The stock upsert keeps, per inventory_id, the greatest
snapshot, an order-independent rule, so replaying batches changes nothing.
Reloading a month of the order fact overwrites exactly that month's partition,
so a restarted load leaves no duplicates and an emptied month no old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.facts import FACT_ORDERS_COLUMNS
from tillroll.operators.inventory import SNAPSHOT_COLUMNS, latest_snapshots, merge_snapshots
from tillroll.sources.catalog import qualified, recover_table, write_managed_table

MONTH_PARTITIONS = ["order_year", "order_month"]
# The name Spark gives to the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def upsert_inventory(spark: SparkSession, table: str, batch: DataFrame, database: str | None = None) -> DataFrame:
    """Merge a batch of inventory snapshots into the current-stock table `table`.

    The merged result is written in full before it replaces the table, so a
    stop at any point loses no stock: the next run finds either the old table
    or the finished new one.
    """
    recover_table(spark, table, database)
    name = qualified(database, table)
    if spark.catalog.tableExists(name):
        merged = merge_snapshots(spark.table(name), batch)
    else:
        merged = latest_snapshots(batch.select(*SNAPSHOT_COLUMNS))
    write_managed_table(merged, table, database)
    return spark.table(name)


def load_order_months(fact_orders: DataFrame, path: str) -> None:
    """Write order facts into `path`, partitioned by order_year and order_month, replacing all of it.

    NULL order dates form their own partition.  Rows are brought together by
    month first, so a month has few files; a large month still splits over
    several tasks.
    """
    (
        fact_orders.select(*FACT_ORDERS_COLUMNS)
        .hint("rebalance", *MONTH_PARTITIONS)
        .write.mode("overwrite")
        .partitionBy(*MONTH_PARTITIONS)
        .parquet(path)
    )


def reload_month(fact_orders: DataFrame, path: str, year: int | None, month: int | None) -> None:
    """Replace one month with that month's rows of `fact_orders`, also when it has none left.

    The month's partition is overwritten as a whole; no other is touched.
    """
    cond = F.col("order_year").eqNullSafe(F.lit(year)) & F.col("order_month").eqNullSafe(F.lit(month))
    folder = "/".join(
        f"{name}={NULL_PARTITION if value is None else value}" for name, value in zip(MONTH_PARTITIONS, (year, month))
    )
    rows = fact_orders.where(cond).select(*(c for c in FACT_ORDERS_COLUMNS if c not in MONTH_PARTITIONS))
    rows.write.mode("overwrite").parquet(f"{path}/{folder}")


def read_order_months(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the partitioned order facts back with the fact's schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*FACT_ORDERS_COLUMNS)
