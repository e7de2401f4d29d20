"""Aggregation building blocks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count_and_sums(
    df: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    count_name: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Per group of `keys`: the exact number of distinct non-NULL `distinct_col`
    values and the sums of other columns over every row.

    Written as two aggregations, first per (keys, distinct_col) and then per
    keys, instead of count(DISTINCT) beside sum(), which Spark would expand
    into two copies of every row.  Both steps combine map-side, so a hot group
    reaches the final task as one partial row per upstream task; when the
    input is already hash-partitioned by `distinct_col` (a join on it), the
    first step needs no exchange at all.

    `sums` maps an output name to the column it sums.  A sum is NULL when
    every value in the group is NULL, as SQL's SUM.
    """
    per_item = df.groupBy(*keys, distinct_col).agg(
        *[F.sum(src).alias(f"_sum_{name}") for name, src in sums.items()]
    )
    return per_item.groupBy(*keys).agg(
        F.count(distinct_col).alias(count_name),
        *[F.sum(f"_sum_{name}").alias(name) for name in sums],
    )
