"""Per-key sequences (position and previous row) that stay
distributed when one key holds a large share of the rows.

A plain window partitioned by the key sends every row of a key to one task.
Here each key's rows are split into time buckets (for example UTC days): the
row-level windows run per (key, bucket), and a small window over one summary
row per (key, bucket) carries positions and values across bucket edges.  The
bucket must grow with the ordering, so that ordering by (bucket, order)
equals ordering by order; a key then costs at most one task per bucket.

The bucket is a column of the input.  Rows are exchanged once by
(key, bucket); the per-bucket summaries are built from those already
partitioned rows, and the join back to them keeps that partitioning, and
the rows themselves are exchanged only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_window(key: str, bucket: str) -> Window:
    return Window.partitionBy(key).orderBy(bucket)


def with_previous(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    seq_name: str = "seq",
) -> DataFrame:
    """Add `seq_name` (1-based position of the row within its key by `order`)
    and `prev_<c>` for each column in `carry` (its value on the previous row
    of the key, NULL on the first row).  `bucket` names a column of `df`."""
    local_w = Window.partitionBy(key, bucket).orderBy(*order)
    local = df.withColumn("_local_seq", F.row_number().over(local_w))
    for c in carry:
        local = local.withColumn(f"_local_prev_{c}", F.lag(c).over(local_w))

    last_fields = list(dict.fromkeys([*order, *carry]))
    per_bucket = local.groupBy(key, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*[F.col(c) for c in last_fields])).alias("_last"),
    )
    bw = _bucket_window(key, bucket)
    edges = per_bucket.select(
        key,
        bucket,
        F.coalesce(
            F.sum("_n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(bw).alias("_prev_last"),
    )
    out = local.join(edges, [key, bucket]).withColumn(
        seq_name, (F.col("_offset") + F.col("_local_seq")).cast("int")
    )
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_local_seq") == 1, F.col(f"_prev_last.{c}")).otherwise(
                F.col(f"_local_prev_{c}")
            ),
        )
    helpers = ["_local_seq", "_offset", "_prev_last", *[f"_local_prev_{c}" for c in carry]]
    return out.drop(*helpers)
