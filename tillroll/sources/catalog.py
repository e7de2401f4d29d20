"""Catalog tables: existence checks, scans by name and managed-table sinks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Follows a table's name in that of its staging table.
_STAGED = "__staged"
# A property that a staging table gets once it has all rows.
_COMPLETE = "rows.complete"


class MissingTablesError(RuntimeError):
    """Raised when tables a job needs are absent; names every missing table."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing tables: " + ", ".join(self.missing))


def qualified(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def require_tables(spark: SparkSession, names: Sequence[str], database: str | None = None) -> None:
    """Fail with one MissingTablesError naming every table of `names` that does not exist."""
    missing = [n for n in names if not spark.catalog.tableExists(qualified(database, n))]
    if missing:
        raise MissingTablesError(missing)


def read_tables(
    spark: SparkSession, names: Sequence[str], database: str | None = None
) -> dict[str, DataFrame]:
    """Check every table exists, then read each by name."""
    require_tables(spark, names, database)
    return {n: spark.table(qualified(database, n)) for n in names}


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """(label, row_count) for each table, as one lazy union of per-table counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_tables(spark: SparkSession, names: Sequence[str], database: str | None = None) -> DataFrame:
    """Row counts of the required tables read by name; one error names all missing tables."""
    return row_counts(read_tables(spark, names, database))


def write_managed_table(df: DataFrame, name: str, database: str | None = None) -> None:
    """Create or replace a managed table, schema included.

    The rows are first written to a staging table, which then takes the name,
    so `df` may read the table that it replaces.  A write that is stopped leaves
    either the old table or, complete, its new rows, which the next call of
    this function or of `recover_table` puts in place.  A table has one staging
    table, which every write uses anew: stopped writes leave nothing that
    grows.  Only one job at a time may write a table.
    """
    spark, staged = df.sparkSession, qualified(database, f"{name}{_STAGED}")
    recover_table(spark, name, database)
    # The staging table is known to the catalog before it has rows, so that no write leaves unknown files.
    df.limit(0).write.format("parquet").mode("overwrite").saveAsTable(staged)
    df.write.insertInto(staged)
    spark.sql(f"ALTER TABLE {staged} SET TBLPROPERTIES ('{_COMPLETE}' = 'true')")
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    recover_table(spark, name, database)


def recover_table(spark: SparkSession, name: str, database: str | None = None) -> None:
    """If a table is missing but a complete staging table waits for its name, give it the name."""
    staged = qualified(database, f"{name}{_STAGED}")
    if spark.catalog.tableExists(qualified(database, name)) or not spark.catalog.tableExists(staged):
        return
    if spark.sql(f"SHOW TBLPROPERTIES {staged}").where(F.col("key") == _COMPLETE).isEmpty():
        return
    _set_unknown_files_aside(spark, name, database)
    spark.sql(f"ALTER TABLE {staged} RENAME TO {qualified(database, name)}")


def _set_unknown_files_aside(spark: SparkSession, name: str, database: str | None) -> None:
    """Rename a folder that lies where a table should go but that the catalog does not know; it is never deleted."""
    location = spark.sql(f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}") \
        .where("info_name = 'Location'").first()["info_value"]
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{location}/{name}")
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(folder):
        files.rename(folder, jvm.org.apache.hadoop.fs.Path(f"{location}/{name}__left_{uuid.uuid4().hex}"))


def create_database(spark: SparkSession, database: str, location: str) -> str:
    """Create a database whose managed tables live under `location`."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database
