"""Jobs of the core pipeline: bronze, silver, gold and the serving views.

Each bronze, silver and gold job stores its table in ``dest``, logs the rows
written and returns what is stored. Without ``dest`` it takes a new folder under
the shared storage root.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.inputs import Inputs
from salesmart.operators import marts, silver, views
from salesmart.plans.pipeline import quarantine_order_rejects
from salesmart.schemas import GOLD_TABLES, bronze_schema
from salesmart.session import new_run_dir
from salesmart.sources.tables import append_table, overwrite_table, read_table

log = logging.getLogger(__name__)


def _append_bronze(spark: SparkSession, root: str, feed: str, dest: str | None) -> DataFrame:
    dest = dest or new_run_dir(spark, f"bronze-{feed}")
    log.info("%d %s rows appended to %s", append_table(Inputs(spark, root).bronze(feed), dest), feed, dest)
    return read_table(spark, dest, bronze_schema(feed))


def _store_silver(table: DataFrame, name: str, dest: str | None) -> DataFrame:
    spark = table.sparkSession
    dest = dest or new_run_dir(spark, f"silver-{name}")
    log.info("%d clean %s written to %s", overwrite_table(table, dest), name, dest)
    return read_table(spark, dest)


def _store_gold(table: DataFrame, name: str, dest: str | None) -> DataFrame:
    spark = table.sparkSession
    dest = dest or new_run_dir(spark, f"gold-{name}")
    schema, partition_by, _ = GOLD_TABLES[name]
    log.info("%d rows of %s written to %s", overwrite_table(table, dest, partition_by), name, dest)
    return read_table(spark, dest, schema)


def ingest_orders_bronze(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Landed order records with load time, source file and source name."""
    return _append_bronze(spark, root, "orders", dest)


def ingest_customers_bronze(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Landed customer records with audit columns."""
    return _append_bronze(spark, root, "customers", dest)


def ingest_products_bronze(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Landed product records, nested fields untouched, with audit columns."""
    return _append_bronze(spark, root, "products", dest)


def ingest_order_items_bronze(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Landed order line records with audit columns."""
    return _append_bronze(spark, root, "order_items", dest)


def silver_orders(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """One clean row per order: its latest valid version, parsed and derived."""
    return _store_silver(Inputs(spark, root).orders, "orders", dest)


def silver_customers(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """One clean row per customer with normalised contact details."""
    return _store_silver(Inputs(spark, root).customers, "customers", dest)


def silver_products(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """One clean row per product with trimmed name, category, price and tier."""
    return _store_silver(Inputs(spark, root).products, "products", dest)


def silver_order_items(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Every line of each order's newest delivered file, quantity parsed."""
    return _store_silver(Inputs(spark, root).items, "order_items", dest)


def silver_orders_rejects(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Landed order rows failing a required-field, date or amount check, from
    the quarantine table that keeps them."""
    dest = dest or new_run_dir(spark, "quarantine-orders")
    log.info("orders rejected by reason: %s", quarantine_order_rejects(Inputs(spark, root).landed("orders"), dest))
    return read_table(spark, dest)


# The load time (UTC) the recovery job rebuilds to by default.
AS_OF_LOAD = "2024-06-30 23:59:59Z"


def silver_orders_as_of(spark: SparkSession, root: str, as_of_load: str = AS_OF_LOAD) -> DataFrame:
    """Clean orders as they stood at a past load time."""
    inp = Inputs(spark, root)
    return silver.silver_orders_as_of(
        inp.bronze("orders"),
        as_of_load,
        as_of=inp.as_of,
        run_ts=inp.run_ts,
    )


def silver_orders_changes(
    spark: SparkSession, root: str, from_load: str = AS_OF_LOAD, to_load: str = "2024-09-30 23:59:59Z"
) -> DataFrame:
    """Clean orders added or changed between two load times, with old and new values."""
    return silver.silver_orders_changes(Inputs(spark, root).bronze("orders"), from_load, to_load)


def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per clean line with its order, customer and product."""
    inp = Inputs(spark, root)
    return marts.enriched_order_lines(inp.items, inp.orders, inp.customers, inp.products)


def gold_monthly_revenue(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Monthly revenue over order lines (an order counts once per line)."""
    inp = Inputs(spark, root)
    table = marts.monthly_revenue(inp.items, inp.orders, run_ts=inp.run_ts)
    return marts.sort_months(_store_gold(table, "monthly_revenue", dest))


def gold_monthly_revenue_order_grain(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Monthly revenue with each order counted once."""
    inp = Inputs(spark, root)
    table = marts.monthly_revenue_order_grain(inp.orders, run_ts=inp.run_ts)
    return marts.sort_months(_store_gold(table, "monthly_revenue", dest))


def gold_top_products(spark: SparkSession, root: str, k: int = 50, dest: str | None = None) -> DataFrame:
    """Products by catalogue revenue, top k with ties."""
    inp = Inputs(spark, root)
    table = marts.top_products(inp.items, inp.products, k=k, run_ts=inp.run_ts)
    return _store_gold(table, "top_products", dest)


def gold_customer_clv(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Customer lifetime value over order lines, with value segments."""
    inp = Inputs(spark, root)
    table = marts.customer_clv(inp.items, inp.orders, inp.customers, run_ts=inp.run_ts)
    return _store_gold(table, "customer_clv", dest)


def gold_customer_clv_order_grain(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Customer lifetime value with each order counted once."""
    inp = Inputs(spark, root)
    table = marts.customer_clv_order_grain(
        inp.orders, inp.customers, run_ts=inp.run_ts
    )
    return _store_gold(table, "customer_clv", dest)


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """The category with the highest catalogue revenue."""
    inp = Inputs(spark, root)
    return views.top_category(inp.items, inp.products)


def kpi_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs straight from clean orders."""
    return views.kpi_summary_exact(Inputs(spark, root).orders)


def vw_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with growth over the previous row."""
    return views.vw_monthly_revenue(gold_monthly_revenue(spark, root))


def vw_monthly_revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with growth over the previous calendar month."""
    return views.vw_monthly_revenue_calendar(gold_monthly_revenue(spark, root))


def vw_monthly_revenue_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """Order-grain monthly revenue with growth over the previous row."""
    return views.vw_monthly_revenue(gold_monthly_revenue_order_grain(spark, root))


def vw_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-ranked products."""
    return views.vw_top_products(gold_top_products(spark, root))


def vw_clv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, revenue, mean value and mean orders per value segment."""
    return views.vw_clv_summary(gold_customer_clv(spark, root))


def vw_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The single-row KPI feed summed over the monthly table."""
    return views.vw_kpi_summary(gold_monthly_revenue(spark, root))
