"""A copy of the customer data without personal details, for analysts and partners."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.parquet import read_parquet, write_parquet

PERSONAL_COLUMNS = ("first_name", "last_name", "email", "phone_number")
EXPORTED_TABLES = ("dim_customers", "fact_orders", "fact_clickstream")


def customer_token(secret: bytes):
    """A column function from customer ids to their keyed hashes (HMAC-SHA-256); NULL stays NULL.

    A Python function keeps the secret out of query plans, which Spark prints
    and logs; SQL functions would hold it as a literal.
    """
    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token


def export_pseudonymised(star: dict[str, DataFrame], folder: str, secret: bytes) -> DataFrame:
    """Write dim_customers, fact_orders and fact_clickstream with tokens in place of customer ids.

    The same secret gives the same tokens in every table and every run.
    Returns one row per token, counted from the written tables: customer_type
    and is_active (NULL for ids that dim_customers lacks), order_rows and
    event_rows.
    """
    if not secret:
        raise ValueError("the secret is empty: tokens could be worked out from customer ids")
    token = customer_token(secret)
    written = {}
    for name in EXPORTED_TABLES:
        table = star[name]
        path = f"{folder}/{name}"
        write_parquet(table.select(*(
            token("customer_id").alias("customer_token") if c == "customer_id" else c
            for c in table.columns if c not in PERSONAL_COLUMNS
        )), path)
        written[name] = read_parquet(table.sparkSession, path)

    def rows(name: str, counted: str) -> DataFrame:
        return written[name].groupBy("customer_token").agg(F.count(F.lit(1)).alias(counted))

    parts = written["dim_customers"].select("customer_token", "customer_type", "is_active")
    for part in (rows("fact_orders", "order_rows"), rows("fact_clickstream", "event_rows")):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.where("customer_token IS NOT NULL").groupBy("customer_token").agg(
        F.max("customer_type").alias("customer_type"),
        F.max("is_active").alias("is_active"),
        F.coalesce(F.sum("order_rows"), F.lit(0)).alias("order_rows"),
        F.coalesce(F.sum("event_rows"), F.lit(0)).alias("event_rows"),
    )
