"""Parquet folders: lossless sinks and scans with the stored schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at `path` with `df`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder (or file) back with its stored schema; a missing path raises FileNotFoundError."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"parquet path not found: {path}") from err
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system the path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to this folder came to its end."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def kpi_path(root: str, name: str) -> str:
    """Folder of a published KPI: <root>/<name>/data.parquet (itself a folder)."""
    return f"{root.rstrip('/')}/{name}/data.parquet"
