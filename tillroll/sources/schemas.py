"""Declared schemas of the eight raw retail tables.

Columns bind by position when a raw file is read, so the order here is the
order of the fields in each file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DOUBLE": DoubleType(),
    "INT": IntegerType(),
}

# The eight raw tables, each with its declared column list in file order.
RAW_SCHEMAS_DDL = {
    "stores": "store_id STRING, store_name STRING, city STRING, state STRING, region STRING, "
    "opening_date DATE, store_type STRING",
    "products": "product_id STRING, product_name STRING, category STRING, sub_category STRING, "
    "brand STRING, price DOUBLE, cost_price DOUBLE, launch_date DATE, is_active STRING",
    "customers": "customer_id STRING, first_name STRING, last_name STRING, email STRING, "
    "phone_number STRING, city STRING, state STRING, signup_date DATE, customer_type STRING, "
    "is_active STRING",
    "retail_orders": "order_id STRING, customer_id STRING, order_channel STRING, store_id STRING, "
    "order_source STRING, order_date DATE, order_timestamp TIMESTAMP, order_status STRING, "
    "total_amount DOUBLE, payment_id STRING",
    "payments": "payment_id STRING, order_id STRING, payment_method STRING, payment_status STRING, "
    "failure_reason STRING, payment_timestamp TIMESTAMP, amount_paid DOUBLE",
    "order_items": "order_item_id STRING, order_id STRING, product_id STRING, quantity INT, "
    "item_price DOUBLE, discount_amount DOUBLE, line_total DOUBLE",
    "inventory": "inventory_id STRING, product_id STRING, location_type STRING, location_id STRING, "
    "quantity_available INT, reorder_level INT, last_updated TIMESTAMP",
    "clickstream": "event_id STRING, customer_id STRING, session_id STRING, event_type STRING, "
    "product_id STRING, event_timestamp TIMESTAMP, device_type STRING, location_city STRING, "
    "page_url STRING, referrer_source STRING",
}

RAW_TABLES = tuple(RAW_SCHEMAS_DDL)

# Name of each raw table in the catalog; the orders table loads as raw_orders.
RAW_TABLE_NAMES = {
    name: ("raw_orders" if name == "retail_orders" else f"raw_{name}") for name in RAW_TABLES
}


def raw_schema(name: str) -> StructType:
    """The declared schema of one raw table as a StructType (all fields nullable)."""
    fields = []
    for item in RAW_SCHEMAS_DDL[name].split(","):
        column, type_name = item.split()
        fields.append(StructField(column, _TYPES[type_name], True))
    return StructType(fields)
