"""Chance that a customer orders again in the coming quarter, from orders and site visits.

Customers are described as they stood on a date by what came before it: how
often and how recently they ordered and visited.  A logistic regression
learns from the customers as they stood one quarter before the cut-off and
whether they ordered in that quarter, and scores them as they stand at the
cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.models.rates import predict_rate
from tillroll.operators.clickstream import events_once
from tillroll.operators.customers import orders_once

CUTOFF = dt.date(2024, 10, 1)
QUARTER_DAYS = 92
FEATURES = ["orders", "recent_orders", "order_age", "first_order_age", "visits", "recent_visits"]


def customer_standing(orders: DataFrame, visits: DataFrame, as_of: dt.date) -> DataFrame:
    """FEATURES of every customer with an order before `as_of`, and the label: an order in the quarter from then on."""
    day = F.lit(as_of)
    age = F.datediff(day, F.col("order_date"))
    before = age > 0
    ordering = orders.where(age > -QUARTER_DAYS).groupBy("customer_id").agg(
        F.log1p(F.count_if(before)).alias("orders"),
        F.log1p(F.count_if(before & (age <= QUARTER_DAYS))).alias("recent_orders"),
        F.log1p(F.min(F.when(before, age))).alias("order_age"),
        F.log1p(F.max(F.when(before, age))).alias("first_order_age"),
        F.max(~before).cast("double").alias("label"),
    ).where("first_order_age IS NOT NULL")
    seen = visits.where(F.col("visit_date") < day).groupBy("customer_id").agg(
        F.log1p(F.sum("events")).alias("visits"),
        F.log1p(F.sum(F.when(F.datediff(day, "visit_date") <= QUARTER_DAYS, F.col("events")).otherwise(0))).alias("recent_visits"),
    )
    return ordering.join(seen, "customer_id", "left").fillna(0.0, ["visits", "recent_visits"])


def repeat_purchase_model(orders: DataFrame, clickstream: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """order_probability of every customer with an order before `cutoff`; nothing later is read."""
    known = orders_once(orders, "customer_id", "order_date").where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    visits = (
        events_once(clickstream, "customer_id", "event_timestamp")
        .where(F.col("customer_id").isNotNull() & (utc_date("event_timestamp") < F.lit(cutoff)))
        .groupBy("customer_id", utc_date("event_timestamp").alias("visit_date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    past = customer_standing(known, visits, cutoff - dt.timedelta(days=QUARTER_DAYS))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ])
    return predict_rate(model, past, customer_standing(known, visits, cutoff), "customer_id", "order_probability")
