"""Ordering helpers: deterministic survivors and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, key: str, rest: Sequence[str]) -> DataFrame:
    """Keep one row per value of `key` (NULL keys form one group).

    The survivor is the smallest row by the `rest` columns in the given order,
    ascending with NULLs first, so the choice is the same on every run and
    every partitioning.  It is an aggregate, not a window: each task keeps one
    candidate per key before the shuffle, so a key with millions of copies
    still costs one row per task.
    """
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in rest])
