"""The star schema built lazily from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.operators import dimensions, facts
from tillroll.sources.tables import RawTables


class StarSchema:
    """Dimensions and facts over one set of raw tables, each built on first use."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.raw.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.raw.products)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return dimensions.dim_stores(self.raw.stores)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.raw.orders, self.raw.clickstream, self.raw.payments)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.raw.orders, self.raw.payments)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.raw.order_items, self.raw.orders, self.raw.products)

    @cached_property
    def fact_clickstream(self) -> DataFrame:
        return facts.fact_clickstream(self.raw.clickstream)

    def tables(self) -> dict[str, DataFrame]:
        """The seven star tables by name."""
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_stores": self.dim_stores,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
            "fact_clickstream": self.fact_clickstream,
        }
