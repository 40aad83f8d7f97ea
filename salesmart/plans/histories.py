"""Stored type-2 histories, kept current load by load.

A load appends what it changes: the periods that it opens, and those that it closes once more with
their end. Nothing that is stored is rewritten, and keys that a load doesn't mention cost nothing.
Of several rows for one period, the newest load's counts.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import below_tiers
from salesmart.functions.tiers import PRICE_TIER_BOUNDS, PRICE_TIER_LABELS
from salesmart.operators import history
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.tables import path_exists

PRICES = {"price": "double"}
CONTACTS = dict.fromkeys(history.CUSTOMER_ATTRS, "string")


class StoredHistory:
    """The periods during which each key's ``attributes`` (name to type) held, stored in ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, attributes: Mapping[str, str]):
        self.spark, self.path, self.key, self.attributes = spark, path, key, dict(attributes)
        fields = {key: "string", **attributes, "valid_from": "timestamp", "valid_to": "timestamp", "is_current": "boolean", "load": "string"}
        self.schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())

    def stored(self) -> DataFrame:
        """All rows as they were written, with their load."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _periods(self, stored: DataFrame) -> DataFrame:
        newest = Window.partitionBy(self.key, "valid_from").orderBy(F.desc("load"))
        return stored.withColumn("_row", F.row_number().over(newest)).where("_row = 1").drop("_row", "load")

    def loads(self) -> set[str]:
        """The loads that are in the history."""
        return {r.load for r in self.stored().select("load").distinct().collect()}

    def merge(self, versions: DataFrame, load: str) -> None:
        """Add the versions of one load: the key, its attributes and ``_ingestion_timestamp``, one row
        per key and time. Loads come in the order of their names and of landing; one that is
        repeated after a failure replaces what it wrote."""
        earlier = self._periods(self.stored().where(F.col("load") < load))
        is_open = earlier.where("is_current").join(versions.select(self.key), self.key, "left_semi")
        columns = [self.key, *self.attributes]
        before = is_open.select(*columns, F.col("valid_from").alias("_ingestion_timestamp"))
        periods = history.periods(before.unionByName(versions.select(*columns, "_ingestion_timestamp")), self.key, list(self.attributes))
        same = periods.where("is_current").join(is_open.select(self.key, "valid_from"), [self.key, "valid_from"], "left_semi")
        changed = periods.join(same.select(self.key, "valid_from"), [self.key, "valid_from"], "left_anti")
        changed.select(periods.columns).write.mode("overwrite").parquet(f"{self.path}/load={load}")

    def read(self) -> DataFrame:
        """The key, its attributes, ``valid_from``, ``valid_to`` and ``is_current`` of every period."""
        return self._periods(self.stored())


def contact_history(spark: SparkSession, path: str) -> StoredHistory:
    return StoredHistory(spark, path, "customer_id", CONTACTS)


def price_history(spark: SparkSession, path: str) -> StoredHistory:
    return StoredHistory(spark, path, "product_id", PRICES)


def merge_by_landing_year(stored: StoredHistory, versions: DataFrame) -> StoredHistory:
    """Build a history from all landed versions, one landing year per load."""
    year = F.year("_ingestion_timestamp")
    for r in versions.select(year.alias("year")).distinct().orderBy("year").collect():
        stored.merge(versions.where(year == r.year), str(r.year))
    return stored


def with_price_tier(prices: DataFrame) -> DataFrame:
    tier = below_tiers("price", PRICE_TIER_BOUNDS, PRICE_TIER_LABELS)
    return prices.select("product_id", "price", tier.alias("price_tier"), "valid_from", "valid_to", "is_current")


def update_histories(spark: SparkSession, wh: Warehouse) -> None:
    """Bring a warehouse's histories of contact details and list prices up to its finished loads."""
    for feed, name, kept, versions in (
        ("customers", "customer_history", contact_history, history.customer_versions),
        ("products", "product_price_history", price_history, history.price_versions),
    ):
        stored = kept(spark, wh.path("silver", name))
        done = stored.loads()
        loads = {r.load for r in wh.loaded_files(spark, feed).select("load").distinct().collect()}
        for load in sorted(loads - done):
            stored.merge(versions(wh.stored_bronze(spark, feed).where(F.col("_load") == load)), load)
