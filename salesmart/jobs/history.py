"""Jobs of the type-2 histories. The first two merge the landed versions into the
history stored in ``dest``, a new folder unless given, and return it."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.inputs import Inputs
from salesmart.operators import history as h
from salesmart.plans import histories
from salesmart.session import new_run_dir


def customer_history(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Type-2 periods of customer contact details."""
    stored = histories.contact_history(spark, dest or new_run_dir(spark, "customer-history"))
    versions = h.customer_versions(Inputs(spark, root).bronze("customers"))
    return histories.merge_by_landing_year(stored, versions).read()


def product_price_history(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Type-2 periods of product list prices."""
    stored = histories.price_history(spark, dest or new_run_dir(spark, "price-history"))
    versions = h.price_versions(Inputs(spark, root).bronze("products"))
    return histories.with_price_tier(histories.merge_by_landing_year(stored, versions).read())


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each order's status periods across deliveries."""
    return h.order_status_history(Inputs(spark, root).bronze("orders"))
