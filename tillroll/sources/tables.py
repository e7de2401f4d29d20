"""Read the raw retail tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import raw_schema


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of raw table `name`, in order and with their types.

    Only a projection: Catalyst folds it into the scan, so pruning and filter
    pushdown still reach the files.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema(name)])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table `name` stored as `<root>/<name>.parquet`."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


class RawTables:
    """Lazy accessor for the eight raw tables, from a folder of Parquet tables or a catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, loader=None):
        self.spark = spark
        self.root = root
        self._loader = loader or (lambda name: read_raw(spark, root, name))
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "RawTables":
        """Raw tables registered in a catalog under their raw names (raw_orders, raw_payments, ...)."""
        from tillroll.sources.catalog import qualified
        from tillroll.sources.schemas import RAW_TABLE_NAMES

        return cls(spark, loader=lambda name: conform(spark.table(qualified(database, RAW_TABLE_NAMES[name])), name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    @property
    def stores(self) -> DataFrame:
        return self["stores"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def orders(self) -> DataFrame:
        return self["retail_orders"]

    @property
    def payments(self) -> DataFrame:
        return self["payments"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def inventory(self) -> DataFrame:
        return self["inventory"]

    @property
    def clickstream(self) -> DataFrame:
        return self["clickstream"]
