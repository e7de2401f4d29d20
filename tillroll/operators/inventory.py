"""Current stock from inventory snapshots, and the views built on it.

The latest snapshot of an inventory_id is the one with the greatest
last_updated (NULL loses to any time); among distinct snapshots sharing the
winning time the greatest row wins, so the choice is a pure function of the
set of snapshots.  Because "keep the greatest" is associative and
commutative, applying snapshots in any order or batching gives the same
table, and reapplying them changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import SECONDS_PER_DAY
from tillroll.functions.sequences import with_previous
from tillroll.functions.text import trim_spaces, trim_white

# Stock histories are measured up to this instant.
STOCK_HISTORY_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

SNAPSHOT_COLUMNS = [
    "inventory_id", "product_id", "location_type", "location_id", "quantity_available",
    "reorder_level", "last_updated",
]
_RANKED = ["last_updated", "product_id", "location_type", "location_id", "quantity_available", "reorder_level"]


def clean_snapshots(inventory: DataFrame) -> DataFrame:
    """Snapshots with location_type trimmed of U+0020 spaces; other columns unchanged."""
    return inventory.select(
        "inventory_id", "product_id", trim_spaces("location_type").alias("location_type"),
        "location_id", "quantity_available", "reorder_level", "last_updated",
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per non-NULL inventory_id: its latest snapshot.

    An aggregate, combined map-side, so an id with very many snapshots still
    reaches the final task as one candidate per upstream task.
    """
    best = F.max(
        F.struct(
            F.col("last_updated").isNotNull().alias("_has_time"),
            *[F.col(c) for c in _RANKED],
        )
    ).alias("_best")
    return (
        clean_snapshots(snapshots)
        .where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(best)
        .select("inventory_id", *[F.col(f"_best.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])
    )


def merge_snapshots(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into a current-stock table (same columns)."""
    return latest_snapshots(current.select(*SNAPSHOT_COLUMNS).unionByName(batch.select(*SNAPSHOT_COLUMNS)))


def low_stock_alerts(latest: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Latest stock positions at or below their reorder level, with the shortfall and product name."""
    names = dim_products.select("product_id", "product_name")
    low = latest.where(
        F.col("quantity_available").isNotNull()
        & F.col("reorder_level").isNotNull()
        & (F.col("quantity_available") <= F.col("reorder_level"))
    )
    return low.join(names, "product_id", "left").select(
        "inventory_id", "product_id", "location_id", "quantity_available", "reorder_level",
        (F.col("reorder_level") - F.col("quantity_available")).alias("shortfall"),
        "product_name",
    )


def inventory_value_by_location(latest: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Positions, products, units and stock value at cost per (location_type, location_id)."""
    costs = dim_products.select("product_id", "cost_price")
    keys = ["location_type", "location_id"]
    below = F.col("quantity_available") <= F.col("reorder_level")
    per_product = (
        latest.join(costs, "product_id", "left")
        .groupBy(*keys, "product_id")
        .agg(
            F.count(F.lit(1)).alias("_positions"),
            F.sum("quantity_available").alias("_units"),
            F.sum(F.col("quantity_available") * F.col("cost_price")).alias("_value"),
            F.count_if(F.coalesce(below, F.lit(False))).alias("_below"),
        )
    )
    return per_product.groupBy(*keys).agg(
        F.sum("_positions").cast("bigint").alias("positions"),
        F.count("product_id").alias("products"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_value").alias("stock_value"),
        F.sum("_below").cast("bigint").alias("below_reorder"),
    )


def stockout_history(inventory: DataFrame, as_of: dt.datetime = STOCK_HISTORY_END) -> DataFrame:
    """How often and how long each position was sold out between its first snapshot and `as_of`.

    A quantity holds until the next snapshot.  Snapshots without time or
    quantity are left out; of those at the same time the smallest quantity holds.
    """
    end = int(as_of.timestamp()) * 1_000_000
    states = (
        inventory.select("inventory_id", F.unix_micros("last_updated").alias("t"), "quantity_available")
        .where((F.col("t") < end) & F.col("quantity_available").isNotNull())
        .groupBy("inventory_id", "t").agg((F.min("quantity_available") <= 0).alias("out"))
        .withColumn("day", F.floor(F.col("t") / F.lit(SECONDS_PER_DAY * 1_000_000)))
    )
    steps = with_previous(states, "inventory_id", "day", ["t"], ["t", "out"])
    was_out = F.coalesce("prev_out", F.lit(False))
    per_position = steps.groupBy("inventory_id").agg(
        F.count_if(F.col("out") & ~was_out).alias("stockouts"),
        F.coalesce(F.sum(F.when(was_out, F.col("t") - F.col("prev_t"))), F.lit(0)).alias("ended"),
        F.min("t").alias("first"),
        F.max(F.struct("t", "out")).alias("last"),
    )
    sold_out = F.col("ended") + F.when(F.col("last.out"), F.lit(end) - F.col("last.t")).otherwise(0)
    observed = F.lit(end) - F.col("first")
    day = F.lit(SECONDS_PER_DAY * 1_000_000)
    return per_position.select(
        "inventory_id", "stockouts",
        (sold_out / day).alias("sold_out_days"),
        (observed / day).alias("observed_days"),
        (sold_out / observed).alias("sold_out_share"),
        F.col("last.out").alias("sold_out_now"),
    )


# DuckDB statements over the raw tables for the inventory views.
INVENTORY_LATEST_SNAPSHOT_SQL = """
SELECT inventory_id, product_id, trim(location_type, ' ') AS location_type, location_id,
       quantity_available, reorder_level, last_updated
FROM inventory WHERE inventory_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated IS NOT NULL DESC,
        last_updated DESC NULLS LAST, product_id DESC NULLS LAST, trim(location_type, ' ') DESC NULLS LAST,
        location_id DESC NULLS LAST, quantity_available DESC NULLS LAST, reorder_level DESC NULLS LAST) = 1
"""


def _inventory_sql(body: str) -> str:
    from tillroll.operators.dimensions import DIM_PRODUCTS_SQL

    return f"WITH latest AS ({INVENTORY_LATEST_SNAPSHOT_SQL}), dim_products AS ({DIM_PRODUCTS_SQL}) {body}"


LOW_STOCK_ALERTS_SQL = _inventory_sql("""
SELECT l.inventory_id, l.product_id, l.location_id, l.quantity_available, l.reorder_level,
       l.reorder_level - l.quantity_available AS shortfall, p.product_name
FROM latest l LEFT JOIN dim_products p ON l.product_id = p.product_id
WHERE l.quantity_available <= l.reorder_level
""")

INVENTORY_VALUE_BY_LOCATION_SQL = _inventory_sql("""
SELECT l.location_type, l.location_id, count(*) AS positions, count(DISTINCT l.product_id) AS products,
       CAST(sum(l.quantity_available) AS BIGINT) AS units,
       sum(l.quantity_available * p.cost_price) AS stock_value,
       count(*) FILTER (WHERE l.quantity_available <= l.reorder_level) AS below_reorder
FROM latest l LEFT JOIN dim_products p ON l.product_id = p.product_id
GROUP BY l.location_type, l.location_id
""")


COVER_WINDOW_DAYS = 30


def store_stock_cover(
    latest: DataFrame, order_items: DataFrame, orders: DataFrame, window_days: int = COVER_WINDOW_DAYS
) -> DataFrame:
    """Days of stock left per (store, product) at the recent selling rate.

    Units sold per (store, product) over the last `window_days` days up to
    the latest order date are summed first (each line and order counted
    once), then matched to the latest store snapshots; days_of_cover is
    quantity_available over the average daily units, NULL when nothing sold
    or the quantity is unknown.
    """
    dated = (
        orders.select("order_id", "store_id", "order_date")
        .distinct()
        .where(F.col("order_date").isNotNull() & F.col("store_id").isNotNull())
    )
    last_day = dated.agg(F.max("order_date")).first()[0]
    stock = latest.where(trim_white("location_type") == "Store").select(
        F.col("location_id").alias("store_id"), "product_id", "inventory_id", "quantity_available"
    )
    if last_day is None:
        sold = stock.select("store_id", "product_id").where(F.lit(False)).withColumn("units", F.lit(0).cast("bigint"))
    else:
        recent = dated.where(F.col("order_date") > F.date_sub(F.lit(last_day), window_days))
        sold = (
            order_items.select("order_item_id", "order_id", "product_id", "quantity").distinct()
            .join(recent.select("order_id", "store_id"), "order_id")
            .groupBy("store_id", "product_id")
            .agg(F.sum("quantity").cast("bigint").alias("units"))
        )
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    daily = units / F.lit(float(window_days))
    return stock.join(sold, ["store_id", "product_id"], "left").select(
        "inventory_id",
        "store_id",
        "product_id",
        "quantity_available",
        units.alias("units_last_30_days"),
        daily.alias("daily_units"),
        F.when(daily > 0, F.col("quantity_available") / daily).alias("days_of_cover"),
    )


STORE_STOCK_COVER_SQL = f"""
WITH latest AS ({INVENTORY_LATEST_SNAPSHOT_SQL}),
o AS (SELECT * FROM retail_orders WHERE order_date IS NOT NULL AND store_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1),
recent AS (SELECT * FROM o WHERE order_date > (SELECT max(order_date) FROM o) - INTERVAL 30 DAY),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id) = 1),
sold AS (SELECT r.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS units
         FROM i JOIN recent r ON i.order_id = r.order_id GROUP BY 1, 2)
SELECT l.inventory_id, l.location_id AS store_id, l.product_id, l.quantity_available,
       coalesce(s.units, 0) AS units_last_30_days, coalesce(s.units, 0) / 30.0 AS daily_units,
       CASE WHEN coalesce(s.units, 0) > 0 THEN l.quantity_available / (s.units / 30.0) END AS days_of_cover
FROM latest l LEFT JOIN sold s ON l.location_id = s.store_id AND l.product_id = s.product_id
WHERE trim(l.location_type, ' ' || chr(9) || chr(160)) = 'Store'
"""


def inventory_turnover_by_store_category(
    inventory: DataFrame, order_items: DataFrame, orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Units sold against average units on hand per (store, product category).

    Stock is the mean quantity_available over the distinct snapshots of the
    store's positions (exact re-sent snapshots count once); sales are the
    store's order lines (each line and order once).  Both sides are reduced
    per (store, category) before they meet; categories come from the product
    dimension (NULL for unknown products).  turnover = units_sold /
    avg_units_on_hand, NULL when there is no positive stock figure.
    """
    categories = dim_products.select("product_id", "category")
    stock = (
        clean_snapshots(inventory)
        .where(trim_white("location_type") == "Store")
        .distinct()
        .join(categories, "product_id", "left")
        .groupBy(F.col("location_id").alias("_st_store"), F.col("category").alias("_st_category"))
        .agg(F.avg("quantity_available").alias("avg_units_on_hand"))
    )
    store_orders = (
        orders.select("order_id", "store_id").distinct().where(F.col("store_id").isNotNull())
    )
    sold = (
        order_items.select("order_item_id", "order_id", "product_id", "quantity").distinct()
        .join(store_orders, "order_id")
        .join(categories, "product_id", "left")
        .groupBy(F.col("store_id").alias("_so_store"), F.col("category").alias("_so_category"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"))
    )
    same = F.col("_st_store").eqNullSafe(F.col("_so_store")) & F.col("_st_category").eqNullSafe(F.col("_so_category"))
    joined = stock.join(sold, same, "full")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("_st_store"), F.col("_so_store")).alias("store_id"),
        F.when(F.col("_st_store").isNotNull(), F.col("_st_category")).otherwise(F.col("_so_category")).alias("category"),
        units.alias("units_sold"),
        F.col("avg_units_on_hand"),
        F.when(F.col("avg_units_on_hand") > 0, units / F.col("avg_units_on_hand")).alias("turnover"),
    )


def _turnover_sql() -> str:
    from tillroll.operators.dimensions import DIM_PRODUCTS_SQL

    return f"""
WITH dim_products AS ({DIM_PRODUCTS_SQL}),
snap AS (SELECT DISTINCT inventory_id, product_id, trim(location_type, ' ') AS location_type, location_id,
                quantity_available, reorder_level, last_updated FROM inventory),
stock AS (SELECT s.location_id AS store_id, p.category, avg(s.quantity_available) AS avg_units_on_hand
          FROM snap s LEFT JOIN dim_products p ON s.product_id = p.product_id
          WHERE trim(s.location_type, ' ' || chr(9) || chr(160)) = 'Store' GROUP BY 1, 2),
o AS (SELECT * FROM retail_orders WHERE store_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id) = 1),
sold AS (SELECT o.store_id, p.category, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units_sold
         FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN dim_products p ON i.product_id = p.product_id
         GROUP BY 1, 2)
SELECT coalesce(st.store_id, so.store_id) AS store_id,
       CASE WHEN st.store_id IS NOT NULL THEN st.category ELSE so.category END AS category,
       coalesce(so.units_sold, 0) AS units_sold, st.avg_units_on_hand,
       CASE WHEN st.avg_units_on_hand > 0 THEN coalesce(so.units_sold, 0) / st.avg_units_on_hand END AS turnover
FROM stock st FULL JOIN sold so
  ON st.store_id IS NOT DISTINCT FROM so.store_id AND st.category IS NOT DISTINCT FROM so.category
"""


INVENTORY_TURNOVER_BY_STORE_CATEGORY_SQL = _turnover_sql()

STOCKOUT_HISTORY_SQL = """
WITH s AS (SELECT inventory_id, epoch(last_updated) AS t, min(quantity_available) <= 0 AS out FROM inventory
           WHERE quantity_available IS NOT NULL AND last_updated < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL),
n AS (SELECT *, coalesce(lead(t) OVER w, epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00')) - t AS held,
             out AND NOT coalesce(lag(out) OVER w, false) AS starts, lead(t) OVER w IS NULL AS newest
      FROM s WINDOW w AS (PARTITION BY inventory_id ORDER BY t))
SELECT inventory_id, count(*) FILTER (WHERE starts) AS stockouts,
       coalesce(sum(held) FILTER (WHERE out), 0) / 86400 AS sold_out_days, sum(held) / 86400 AS observed_days,
       coalesce(sum(held) FILTER (WHERE out), 0) / sum(held) AS sold_out_share, bool_or(out AND newest) AS sold_out_now
FROM n GROUP BY inventory_id
"""
