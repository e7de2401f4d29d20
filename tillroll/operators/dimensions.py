"""The four dimensions of the star schema.

Customers, products and stores are cleaned (text trimmed of U+0020 spaces,
email lower-cased, the Y-only active flag) and reduced to one row per id.
When copies of an id differ, the survivor is the smallest cleaned row in
output column order (NULLs first): a fixed rule, so reruns agree.
The date dimension holds every date seen on an order, event or payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.ordering import first_row_per_key
from tillroll.functions.text import active_flag, lower_trim, trim_spaces

DIM_CUSTOMERS_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone_number", "city", "state",
    "signup_date", "customer_type", "is_active",
]
DIM_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "brand", "price", "cost_price",
    "launch_date", "is_active",
]
DIM_STORES_COLUMNS = [
    "store_id", "store_name", "city", "state", "region", "opening_date", "store_type",
]
DIM_DATE_COLUMNS = ["date", "year", "quarter", "month", "day", "day_of_week", "is_weekend"]


def dim_customers(customers: DataFrame) -> DataFrame:
    """One cleaned row per customer_id."""
    cleaned = customers.select(
        "customer_id",
        *[trim_spaces(c).alias(c) for c in ("first_name", "last_name")],
        lower_trim("email").alias("email"),
        *[trim_spaces(c).alias(c) for c in ("phone_number", "city", "state")],
        "signup_date",
        trim_spaces("customer_type").alias("customer_type"),
        active_flag("is_active").alias("is_active"),
    )
    return first_row_per_key(cleaned, "customer_id", DIM_CUSTOMERS_COLUMNS[1:])


def dim_products(products: DataFrame) -> DataFrame:
    """One cleaned row per product_id."""
    cleaned = products.select(
        "product_id",
        *[trim_spaces(c).alias(c) for c in ("product_name", "category", "sub_category", "brand")],
        "price",
        "cost_price",
        "launch_date",
        active_flag("is_active").alias("is_active"),
    )
    return first_row_per_key(cleaned, "product_id", DIM_PRODUCTS_COLUMNS[1:])


def dim_stores(stores: DataFrame) -> DataFrame:
    """One cleaned row per store_id; regions keep their case, so 'NORTH' and 'North' differ."""
    cleaned = stores.select(
        "store_id",
        *[trim_spaces(c).alias(c) for c in ("store_name", "city", "state", "region")],
        "opening_date",
        trim_spaces("store_type").alias("store_type"),
    )
    return first_row_per_key(cleaned, "store_id", DIM_STORES_COLUMNS[1:])


def calendar_attributes(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Add year, quarter, month, day, day_of_week (1 = Sunday) and is_weekend to a date column."""
    d = F.col(date_col)
    dow = F.dayofweek(d)
    return dates.select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_date(orders: DataFrame, clickstream: DataFrame, payments: DataFrame) -> DataFrame:
    """Every distinct non-NULL date of an order, a click event (UTC) or a payment (UTC).

    Each input is reduced to its distinct dates before the union, so the
    shuffle carries at most one row per date per task.
    """
    dates = (
        orders.select(F.col("order_date").alias("date"))
        .union(clickstream.select(utc_date("event_timestamp").alias("date")))
        .union(payments.select(utc_date("payment_timestamp").alias("date")))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return calendar_attributes(dates)


def _dedup_sql(table: str, key: str, select_list: str, rest: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    cols = ", ".join([key, *rest])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM (SELECT {select_list} FROM {table}) cleaned) ranked WHERE rn = 1"
    )


# DuckDB statements over the raw tables giving each dimension.
DIM_CUSTOMERS_SQL = _dedup_sql(
    "customers",
    "customer_id",
    "customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, "
    "lower(trim(email, ' ')) AS email, trim(phone_number, ' ') AS phone_number, "
    "trim(city, ' ') AS city, trim(state, ' ') AS state, signup_date, "
    "trim(customer_type, ' ') AS customer_type, "
    "coalesce(lower(trim(is_active, ' ')) = 'y', false) AS is_active",
    DIM_CUSTOMERS_COLUMNS[1:],
)

DIM_PRODUCTS_SQL = _dedup_sql(
    "products",
    "product_id",
    "product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, "
    "trim(sub_category, ' ') AS sub_category, trim(brand, ' ') AS brand, price, cost_price, "
    "launch_date, coalesce(lower(trim(is_active, ' ')) = 'y', false) AS is_active",
    DIM_PRODUCTS_COLUMNS[1:],
)

DIM_STORES_SQL = _dedup_sql(
    "stores",
    "store_id",
    "store_id, trim(store_name, ' ') AS store_name, trim(city, ' ') AS city, "
    "trim(state, ' ') AS state, trim(region, ' ') AS region, opening_date, "
    "trim(store_type, ' ') AS store_type",
    DIM_STORES_COLUMNS[1:],
)

DIM_DATE_SQL = """
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (
  SELECT order_date AS d FROM retail_orders
  UNION SELECT CAST(timezone('UTC', event_timestamp) AS DATE) FROM clickstream
  UNION SELECT CAST(timezone('UTC', payment_timestamp) AS DATE) FROM payments
) dates WHERE d IS NOT NULL
"""
