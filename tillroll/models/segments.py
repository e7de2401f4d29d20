"""Customer segments by k-means on recency, frequency and spend."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import customer_rfm

SEGMENTS = 4
FEATURES = ["f_recency", "f_frequency", "f_monetary"]


def rfm_features(orders: DataFrame) -> DataFrame:
    """z-scored recency, log frequency and log spend per customer with complete RFM values.

    The means and population standard deviations are one global aggregate
    (three pairs of numbers) applied back as constants.
    """
    rfm = customer_rfm(orders).where(
        F.col("recency_days").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull()
    )
    raw = rfm.select(
        "customer_id",
        F.col("recency_days").cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"{c}_mean") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}_std") for c in "rfm"]).first()

    def z(c: str) -> Column:
        std = stats[f"{c}_std"] or 0.0
        centred = F.col(c) - F.lit(stats[f"{c}_mean"])
        return centred / F.lit(std) if std > 0 else centred * F.lit(0.0)

    return raw.select("customer_id", z("r").alias("f_recency"), z("f").alias("f_frequency"), z("m").alias("f_monetary"))


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center by squared Euclidean distance (first on ties)."""
    dists = [
        sum((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(FEATURES, center))
        for center in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


def _lloyd_polish(features: DataFrame, centers: list[list[float]], max_steps: int = 1000) -> list[list[float]]:
    """Repeat assign-and-average until centers stop moving, so every member's
    segment has the nearest centroid of its final members.  Fails if they never do."""
    for _ in range(max_steps):
        assigned = features.select(*FEATURES, _nearest(centers).alias("segment"))
        means = {
            r["segment"]: [r[c] for c in FEATURES]
            for r in assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        }
        updated = [means.get(i, centers[i]) for i in range(len(centers))]
        if all(math.isclose(a, b, rel_tol=0.0, abs_tol=1e-12) for u, c in zip(updated, centers) for a, b in zip(u, c)):
            return updated
        centers = updated
    raise RuntimeError(f"segment centres still move after {max_steps} steps")


def customer_segments_kmeans(orders: DataFrame, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Segment (0..k-1) and the three standardised features per customer.

    MLlib's k-means|| initialisation and Lloyd iterations train the model on
    the cached features; a final assign-and-average loop makes sure the
    returned assignment is converged.  Without customers there are no rows.
    """
    features = rfm_features(orders).persist()
    if features.isEmpty():
        return features.select("customer_id", F.lit(0).alias("segment"), *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centers = _lloyd_polish(features, [list(map(float, c)) for c in model.clusterCenters()])
    return features.select("customer_id", _nearest(centers).alias("segment"), *FEATURES)
