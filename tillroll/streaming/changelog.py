"""A keyed result table kept as a changelog of micro-batch updates.

Each micro-batch's updated rows are written to <path>/batch_id=<n>,
replacing that folder, so a batch replayed after a restart rewrites the same
files instead of adding rows.  Reading the table keeps, per key, the row of
the greatest batch: an upsert by key without rewriting the whole table on
every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str):
    """A foreachBatch function appending one idempotent batch folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The current table: per key, the values written by the latest batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
