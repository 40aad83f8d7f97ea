"""Loading the landing tables and the layers built from them."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from salesmart.functions import utc_date
from salesmart.schemas import landing_schema
from salesmart.operators import silver as sv
from salesmart.session import as_timestamp_col, spread_large_inputs
from salesmart.sources.landing import bronze_from_landing, read_landing_table
from salesmart.sources.tables import stored_bytes

FEED_TABLES = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "customers": "raw_customers",
    "products": "raw_products",
}


@dataclass
class Inputs:
    """Lazy DataFrames of every layer over one landing folder. Nothing is
    read until an action runs; Spark prunes what a job does not use. ``at`` is
    the run time, now unless given; a past time repeats an earlier run."""

    spark: SparkSession
    root: str
    at: str | datetime | None = None

    def __post_init__(self):
        spread_large_inputs(self.spark, sum(stored_bytes(self.spark, self._path(feed)) for feed in FEED_TABLES))

    def _path(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/{FEED_TABLES[feed]}.parquet"

    def landed(self, feed: str) -> DataFrame:
        path = self._path(feed)
        return read_landing_table(self.spark, path, landing_schema(feed))

    def bronze(self, feed: str) -> DataFrame:
        return bronze_from_landing(self.landed(feed), feed)

    @property
    def run_ts(self) -> Column:
        """The time that tables are stamped with."""
        return as_timestamp_col(self.at)

    @property
    def as_of(self) -> Column:
        """The UTC day that ages are counted to."""
        return utc_date(self.run_ts)

    @cached_property
    def orders(self) -> DataFrame:
        return sv.silver_orders(self.bronze("orders"), as_of=self.as_of, run_ts=self.run_ts)

    @cached_property
    def customers(self) -> DataFrame:
        return sv.silver_customers(self.bronze("customers"), run_ts=self.run_ts)

    @cached_property
    def products(self) -> DataFrame:
        return sv.silver_products(self.bronze("products"), run_ts=self.run_ts)

    @cached_property
    def items(self) -> DataFrame:
        return sv.silver_order_items(self.bronze("order_items"), run_ts=self.run_ts)
