"""Streaming scans of raw tables and the common run pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.schemas import raw_schema

# Files per micro-batch unless a caller sets another number, so that a large backlog is worked off in parts.
FILES_PER_BATCH = 1000

# How late an event may arrive, in event time, and still be counted.  Events
# arrive up to three days late; the margin covers the watermark's lag.
LATE_EVENT_DELAY = "4 days"


def stream_raw(
    spark: SparkSession,
    path: str,
    table: str,
    base_path: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read raw table `table` as a stream of files arriving under `path` (a folder or glob).

    Files are taken in arrival order; `max_files_per_trigger` bounds the
    files per micro-batch.
    """
    reader = spark.readStream.schema(raw_schema(table)).format(file_format)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).load(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger to drain its input."""
    query.awaitTermination()
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        raise RuntimeError(f"{late} rows came later than the watermark allows and are missing from the result")
    if query.exception() is not None:
        raise query.exception()
