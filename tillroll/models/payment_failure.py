"""Payment failure probability from order and payment attributes.

A logistic regression over one-hot payment method, cleaned order channel,
order source, four-hour band of the UTC order time and order value band,
trained on attempts of orders placed before a cut-off date and applied to
the attempts after it.  Coarse bands keep the model small enough to fit
reliably on a few thousand attempts; the weekday was left out because it
carries no failure signal in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_hour
from tillroll.functions.text import lower_trim
from tillroll.models.rates import predict_rate
from tillroll.operators.customers import orders_once
from tillroll.operators.payments import payments_once

TRAIN_BEFORE = dt.date(2024, 7, 1)
CATEGORICAL = ["payment_method", "order_channel", "order_source", "hour_band", "amount_band"]
# Upper edges of the order value bands.
AMOUNT_BANDS = (50.0, 200.0, 500.0, 1000.0, 3000.0)
HOURS_PER_BAND = 4


def labelled_attempts(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct payment attempt with a success or failed status, joined to its order."""
    status = lower_trim("payment_status")
    attempts = payments_once(payments, "order_id", "payment_method", "payment_status").where(
        status.isin("failed", "success")
    )
    order_attrs = orders_once(orders, "order_channel", "order_source", "order_date", "order_timestamp", "total_amount")
    joined = attempts.join(order_attrs, "order_id")
    missing = F.lit("(missing)")
    return joined.select(
        "payment_id",
        "order_date",
        (lower_trim("payment_status") == "failed").cast("double").alias("label"),
        F.coalesce("payment_method", missing).alias("payment_method"),
        F.coalesce(lower_trim("order_channel"), missing).alias("order_channel"),
        F.coalesce("order_source", missing).alias("order_source"),
        F.coalesce(
            F.floor(utc_hour("order_timestamp") / F.lit(HOURS_PER_BAND)).cast("string"), missing
        ).alias("hour_band"),
        F.coalesce(_amount_band(F.col("total_amount")), missing).alias("amount_band"),
        F.coalesce(F.log1p(F.greatest(F.col("total_amount"), F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
    )


def _amount_band(amount):
    band = F.lit(str(len(AMOUNT_BANDS)))
    for i, edge in reversed(list(enumerate(AMOUNT_BANDS))):
        band = F.when(amount < F.lit(edge), F.lit(str(i))).otherwise(band)
    return F.when(amount.isNotNull(), band)


def failure_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["log_amount"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def payment_failure_model(payments: DataFrame, orders: DataFrame, cutoff: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Failure probability for every attempt of an order dated on or after `cutoff`."""
    data = labelled_attempts(payments, orders)
    train = data.where(F.col("order_date") < F.lit(cutoff))
    score = data.where(F.col("order_date") >= F.lit(cutoff))
    return predict_rate(failure_pipeline(), train, score, "payment_id", "failure_probability")
