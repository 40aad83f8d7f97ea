"""Erasing customers' personal data from a warehouse on request.

Their rows leave the bronze and silver customers and the stored history of contact details; the
lifetime values keep their rows, without name, email and country, in every stored version. Orders
stay, so revenue doesn't change. The ids are recorded first: from then on no load brings the data
back, and erasing again after a stop finishes the work.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.histories import contact_history
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import GOLD_TABLES
from salesmart.sources.tables import path_exists, read_table

#: What each table holds about a person besides the customer id and their orders.
DETAILS = ("full_name", "email", "phone", "country_code")
#: Of these, what a person can be reached or known by.
EXPOSED = ("full_name", "email", "phone")


def _drop(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, "customer_id", "left_anti").select(rows.columns)


def _blank(rows: DataFrame, ids: DataFrame) -> DataFrame:
    marked = rows.join(ids.withColumn("_erase", F.lit(True)), "customer_id", "left")
    kept = [F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in DETAILS else c for c in rows.columns]
    return marked.select(kept)


def _count_exposed(rows: DataFrame, ids: DataFrame) -> int:
    known = [F.col(c).isNotNull() for c in EXPOSED if c in rows.columns]
    return rows.join(ids, "customer_id", "left_semi").where(F.greatest(*known)).count()


def erase_customers(spark: SparkSession, wh: Warehouse, customer_ids: DataFrame) -> DataFrame:
    """Erase the customers in column ``customer_id``, matched exactly.

    One row each for ``bronze_customers``, ``silver_customers`` and ``gold_customer_clv``: rows with
    such an id before (``affected_rows``), all rows afterwards (``row_count``), and rows
    afterwards that still tell who somebody is (``exposed_rows``, always 0). Without ids nothing
    is written."""
    wh.finish_rewrites(spark)
    ids = customer_ids.select(F.col("customer_id").cast("string")).where("customer_id is not null").distinct()
    some = not ids.isEmpty()
    if some:
        ids = wh.remember_erased(ids)

    def read(layer: str, name: str) -> DataFrame:
        return wh.read(spark, layer, name)

    tables = {"bronze_customers": ("bronze", "customers"), "silver_customers": ("silver", "customers"), "gold_customer_clv": ("gold", "customer_clv")}
    affected = {name: read(*place).join(ids, "customer_id", "left_semi").count() if some else 0 for name, place in tables.items()}

    def change(folder: str, rows: DataFrame, how: Callable[[DataFrame, DataFrame], DataFrame], partition_by=()) -> None:
        wh.rewrite(how(rows, ids), folder, partition_by)

    if some:
        change("bronze/customers", wh.stored_bronze(spark, "customers"), _drop, ["_load"])
        change("silver/customers", read("silver", "customers"), _drop)
        if path_exists(spark, wh.path("silver", "customer_history")):
            change("silver/customer_history", contact_history(spark, wh.path("silver", "customer_history")).stored(), _drop, ["load"])
        schema, partition_by, _ = GOLD_TABLES["customer_clv"]
        for r in wh.versions(spark).where("table_name = 'customer_clv'").select("folder").distinct().collect():
            change(r.folder, read_table(spark, wh.path(r.folder), schema), _blank, partition_by)
    rows = [(name, affected[name], read(*place).count(), _count_exposed(read(*place), ids)) for name, place in tables.items()]
    return spark.createDataFrame(rows, "table_name string, affected_rows bigint, row_count bigint, exposed_rows bigint")
