"""Intermediate results kept in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.session import run_dir

# Folders written by `keep`, for `settle` to know those of its own run.
_KEPT: list[str] = []


def keep(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a result once and read it back, so that later steps neither recompute it nor depend on one executor."""
    spark = frame.sparkSession
    path = run_dir(spark, purpose)
    _KEPT.append(path)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def settle(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Keep the result of `build` and remove what was kept on the way to it."""
    before = len(_KEPT)
    result = keep(build(), purpose)
    spark, own = result.sparkSession, _KEPT.pop()
    for path in _KEPT[before:]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    _KEPT[before:] = [own]
    return result
