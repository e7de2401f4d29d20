"""Typed CSV scans of raw files.

Fields bind by position to the declared schema (header names are ignored);
a field that does not parse becomes NULL and its row stays.  Dates are
yyyy-MM-dd and timestamps yyyy-MM-dd HH:mm:ss in UTC, whatever the session
time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.schemas import raw_schema

CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "enforceSchema": "true",
}

# CSV writer settings that keep text exactly as stored (padding included).
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV file(s) at `path` with `schema`; a missing path raises FileNotFoundError naming it."""
    reader = spark.read.schema(schema).options(**{**CSV_OPTIONS, **(options or {})})
    try:
        return reader.csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"raw file not found: {path}") from err
        raise


def read_csv_table(
    spark: SparkSession, path: str, table: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read raw table `table` (for example 'retail_orders') from its CSV file at `path`."""
    return read_csv(spark, path, raw_schema(table), options)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing `path`, keeping padding and case."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
