"""Fitting a yes-or-no model where there may be nothing to learn from."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def predict_rate(pipeline: Pipeline, train: DataFrame, score: DataFrame, key: str, name: str) -> DataFrame:
    """key and the predicted chance of label 1, as `name`, for every row of `score`.

    If all training rows have one label, everyone gets it as their chance; without training rows it is 0.5.
    """
    train = train.persist()
    try:
        rate = train.agg(F.avg("label")).first()[0]
        if rate is None or rate in (0.0, 1.0):
            return score.select(key, F.lit(0.5 if rate is None else rate).alias(name))
        fitted = pipeline.fit(train)
    finally:
        train.unpersist()
    return fitted.transform(score).select(key, vector_to_array("probability")[1].alias(name))
