"""Jobs that store tables: the full refresh and the jobs over stored gold
tables. Each run writes under a fresh folder in the shared storage root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.inputs import FEED_TABLES, Inputs
from salesmart.operators.marts import sort_months
from salesmart.plans import pipeline
from salesmart.plans.incremental import merge_by_landing_year
from salesmart.plans.kept_totals import CustomerValues, ProductTotals, apply_in_batches
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import GOLD_TABLES
from salesmart.session import new_run_dir
from salesmart.sources.layout import overlapping_file_pairs


def _warehouse_with_gold(spark: SparkSession, root: str, name: str) -> tuple[Warehouse, Inputs]:
    inp = Inputs(spark, root)
    wh = Warehouse(new_run_dir(spark, name))
    pipeline.ingest_bronze({f: inp.landed(f) for f in FEED_TABLES}, wh)
    pipeline.build_silver(spark, wh, as_of=inp.as_of, run_ts=inp.run_ts)
    pipeline.build_gold(spark, wh, run_ts=inp.run_ts)
    return wh, inp


def full_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    wh = Warehouse(new_run_dir(spark, "full-refresh"))
    return pipeline.full_refresh(
        spark, {f: inp.landed(f) for f in FEED_TABLES}, wh, as_of=inp.as_of, run_ts=inp.run_ts
    )


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _warehouse_with_gold(spark, root, "publish-views")
    counts = pipeline.publish_views(spark, wh)
    return spark.createDataFrame(list(counts.items()), "view_name string, row_count bigint")


def compact_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _warehouse_with_gold(spark, root, "compact-gold")
    counts = pipeline.compact_gold(spark, wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def cluster_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _warehouse_with_gold(spark, root, "cluster-gold")
    counts = pipeline.cluster_gold(spark, wh)
    rows = []
    for name, (schema, partition_by, cluster_by) in GOLD_TABLES.items():
        overlaps = 0
        if cluster_by is not None:
            overlaps = overlapping_file_pairs(wh.read(spark, "gold", name), partition_by, cluster_by)
        rows.append((name, counts[name], overlaps))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, overlapping_files bigint"
    )


def monthly_revenue_for_year(spark: SparkSession, root: str, year: str = "2023") -> DataFrame:
    wh, _ = _warehouse_with_gold(spark, root, "monthly-for-year")
    return read_monthly_revenue_for_year(spark, wh, year)


def read_monthly_revenue_for_year(spark: SparkSession, wh: Warehouse, year: str) -> DataFrame:
    """One year of the stored monthly table. The year is a partition column,
    so the filter prunes every other year's folders before any file is
    opened; year and month stay text."""
    return wh.read(spark, "gold", "monthly_revenue").where(F.col("order_year") == F.lit(year))


def silver_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored silver orders after merging every landing day, one
    landing year per batch, in order."""
    inp = Inputs(spark, root)
    merge = merge_by_landing_year(
        spark, inp.bronze("orders"), as_of=inp.as_of, run_ts=inp.run_ts,
        with_gold=False,
    )
    return merge.silver()


def gold_monthly_revenue_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The order-grain monthly table kept current by refreshing, after each
    merged batch, only the months that its orders touched."""
    inp = Inputs(spark, root)
    merge = merge_by_landing_year(
        spark, inp.bronze("orders"), as_of=inp.as_of, run_ts=inp.run_ts
    )
    return sort_months(merge.gold())


def gold_customer_clv_incremental(spark: SparkSession, root: str, batch_days: int = 60) -> DataFrame:
    """Every customer's lifetime value, kept current while orders and contact details land,
    ``batch_days`` landing days at a time."""
    inp, path = Inputs(spark, root), new_run_dir(spark, "customer-values")
    kept = CustomerValues(spark, path)
    apply_in_batches(kept.apply, inp.bronze("orders"), inp.bronze("customers"), f"{path}/landed", batch_days)
    return kept.table()


def product_totals_incremental(spark: SparkSession, root: str, batch_days: int = 60) -> DataFrame:
    """Every product's units, revenue and orders, kept current while order lines and catalogue
    changes land, ``batch_days`` landing days at a time."""
    inp, path = Inputs(spark, root), new_run_dir(spark, "product-totals")
    kept = ProductTotals(spark, path)
    apply_in_batches(kept.apply, inp.bronze("order_items"), inp.bronze("products"), f"{path}/landed", batch_days)
    return kept.table()
