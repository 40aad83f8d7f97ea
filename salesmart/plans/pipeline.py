"""The full refresh: landed files to bronze, silver, gold and the views.

Stages run in order and stop at the first failure (an exception). Bronze is
appended, silver overwritten, gold overwritten partitioned, then compacted and
clustered, and finally the four views are published. Every stage reads what
the previous one stored, so each can also be rerun on its own.
"""

from collections.abc import Mapping

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts, silver, views
from salesmart.plans.histories import update_histories
from salesmart.plans.warehouse import Warehouse
from pyspark.sql.types import StructType

from salesmart.schemas import FILE_SCHEMAS, GOLD_TABLES
from salesmart.sources.landing import bronze_from_landing, read_landed_csv, read_landed_json
from salesmart.sources.layout import cluster_table, compact_table
from salesmart.sources.tables import append_table, overwrite_table

FEEDS = ("orders", "order_items", "customers", "products")
SILVER_TABLES = ("orders", "order_items", "customers", "products")
VIEW_NAMES = ("vw_monthly_revenue", "vw_top_products", "vw_clv_summary", "vw_kpi_summary")


def load_tag() -> str:
    """A label for one bronze load that sorts in load order."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def bronze_ingest(
    spark: SparkSession,
    src: str,
    fmt: str,
    name: str,
    dest: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> int:
    """Load landed files of one feed (``fmt`` 'csv' or 'json') unchanged
    into its bronze history at ``dest``, with audit columns, and return the
    rows appended. Files are read under the feed's declared all-text schema
    unless another is given; a batch whose columns differ from the stored
    table is refused before anything is written."""
    schema = schema or FILE_SCHEMAS[name]
    if fmt == "csv":
        landed = read_landed_csv(spark, src, schema)
    elif fmt == "json":
        landed = read_landed_json(spark, src, schema, multiline=multiline)
    else:
        raise ValueError(f"unsupported landing format: {fmt}")
    return append_table(bronze_from_landing(landed, name), dest)


def quarantine_order_rejects(landed_orders: DataFrame, path: str) -> dict[str, int]:
    """Write every landed order row that fails a check to a quarantine table
    (replacing it), and return the number of rows per reason."""
    rejects = silver.silver_orders_rejects(landed_orders)
    overwrite_table(rejects, path, ["reason"])
    counts = rejects.sparkSession.read.parquet(path).groupBy("reason").count().collect()
    return {r["reason"]: r["count"] for r in counts}


def ingest_bronze(landed: Mapping[str, DataFrame], wh: Warehouse, only_new: bool = False) -> dict[str, int]:
    """Append each feed's landed rows to its bronze history; returns the
    number of files loaded per feed.

    Each append goes to its own ``_load`` partition, which counts once the
    warehouse has recorded its files. Loading the same file twice keeps both
    copies, as an append-only history must, and the load label lets silver
    tell the copies apart: the newest delivery of an order's lines is the
    newest load of its newest file, not both. With ``only_new`` files that an
    earlier load brought are left out. Rows of erased customers are never
    stored again."""
    spark = next(iter(landed.values())).sparkSession
    wh.finish_rewrites(spark)
    files = {}
    tag = load_tag()
    for feed, df in landed.items():
        if only_new:
            df = df.join(wh.loaded_files(spark, feed).select("source_file").distinct(), "source_file", "left_anti")
        if feed == "customers":
            df = df.join(wh.erased(spark), "customer_id", "left_anti").select(df.columns)
        batch = bronze_from_landing(df, feed).withColumn("_load", F.lit(tag))
        append_table(batch, wh.path("bronze", feed), partition_by=["_load"])
        files[feed] = wh.finish_load(spark, feed, tag)
    return files


def bronze_counts(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    return {f"bronze_{feed}": wh.read(spark, "bronze", feed).count() for feed in FEEDS}


def build_silver(spark: SparkSession, wh: Warehouse, as_of=None, run_ts=None) -> dict[str, int]:
    b = {feed: wh.read(spark, "bronze", feed) for feed in FEEDS}
    tables = {
        "orders": silver.silver_orders(b["orders"], as_of=as_of, run_ts=run_ts),
        "order_items": silver.silver_order_items(b["order_items"], run_ts=run_ts),
        "customers": silver.silver_customers(b["customers"], run_ts=run_ts),
        "products": silver.silver_products(b["products"], run_ts=run_ts),
    }
    return {f"silver_{n}": overwrite_table(df, wh.path("silver", n)) for n, df in tables.items()}


def build_gold(spark: SparkSession, wh: Warehouse, run_ts=None) -> dict[str, int]:
    s = {n: wh.read(spark, "silver", n) for n in SILVER_TABLES}
    tables = {
        "monthly_revenue": marts.monthly_revenue(s["order_items"], s["orders"], run_ts=run_ts),
        "top_products": marts.top_products(s["order_items"], s["products"], run_ts=run_ts),
        "customer_clv": marts.customer_clv(
            s["order_items"], s["orders"], s["customers"], run_ts=run_ts
        ),
    }
    written = {}
    for name, df in tables.items():
        _, partition_by, cluster_by = GOLD_TABLES[name]
        folder = wh.new_folder(name)
        # Clustering on a value column range-partitions the write, so a
        # segment holding most customers is still written by many tasks.
        cluster = [cluster_by] if cluster_by else []
        written[name] = folder, overwrite_table(df, wh.path(folder), partition_by, cluster_by=cluster)
    wh.publish(spark, "refresh", written)
    return {f"gold_{name}": rows for name, (_, rows) in written.items()}


def compact_gold(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Publish each gold table again in fewer, larger files."""
    written = {}
    for name, (schema, partition_by, _) in GOLD_TABLES.items():
        folder = wh.new_folder(name)
        written[name] = folder, compact_table(spark, wh.gold_path(spark, name), wh.path(folder), schema, partition_by)
    wh.publish(spark, "compact", written)
    return {name: rows for name, (_, rows) in written.items()}


def cluster_gold(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Publish each gold table again, clustered on its cluster column; a table
    whose only natural cluster columns are its partition columns is just
    compacted."""
    written = {}
    for name, (schema, partition_by, cluster_by) in GOLD_TABLES.items():
        folder = wh.new_folder(name)
        src, dest = wh.gold_path(spark, name), wh.path(folder)
        if cluster_by is None:
            written[name] = folder, compact_table(spark, src, dest, schema, partition_by)
        else:
            written[name] = folder, cluster_table(spark, src, dest, schema, partition_by, cluster_by)
    wh.publish(spark, "cluster", written)
    return {name: rows for name, (_, rows) in written.items()}


def serving_views(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    monthly = wh.read(spark, "gold", "monthly_revenue")
    return {
        "vw_monthly_revenue": views.vw_monthly_revenue(monthly),
        "vw_top_products": views.vw_top_products(wh.read(spark, "gold", "top_products")),
        "vw_clv_summary": views.vw_clv_summary(wh.read(spark, "gold", "customer_clv")),
        "vw_kpi_summary": views.vw_kpi_summary(monthly),
    }


def publish_views(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Create or replace the four named views over the stored gold tables;
    returns each view's current row count."""
    counts = {}
    for name, df in serving_views(spark, wh).items():
        df.createOrReplaceTempView(name)
        counts[name] = spark.table(name).count()
    return counts


def full_refresh(
    spark: SparkSession,
    landed: Mapping[str, DataFrame],
    wh: Warehouse,
    as_of=None,
    run_ts=None,
) -> DataFrame:
    """Run every stage in order; one row per stored table with its rows."""
    ingest_bronze(landed, wh)
    counts = bronze_counts(spark, wh)
    counts.update(build_silver(spark, wh, as_of=as_of, run_ts=run_ts))
    counts.update(build_gold(spark, wh, run_ts=run_ts))
    compact_gold(spark, wh)
    cluster_gold(spark, wh)
    publish_views(spark, wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession, landed: Mapping[str, DataFrame], wh: Warehouse, as_of=None, run_ts=None
) -> DataFrame:
    """Load the landed files that the warehouse has not loaded yet, merge them
    into the histories, then rebuild silver, gold and the views. One row per stored table with its rows
    and, for bronze, the files loaded by this run. A run after a failure
    carries on with the files that are not recorded as loaded."""
    files = ingest_bronze(landed, wh, only_new=True)
    counts = bronze_counts(spark, wh)
    counts.update(build_silver(spark, wh, as_of=as_of, run_ts=run_ts))
    update_histories(spark, wh)
    counts.update(build_gold(spark, wh, run_ts=run_ts))
    publish_views(spark, wh)
    rows = [(table, n, files.get(table.removeprefix("bronze_"))) for table, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, new_files bigint")


# Landed file format of each feed under a landing root.
FEED_FORMATS = {"orders": "csv", "order_items": "csv", "customers": "csv", "products": "json"}


def read_landing_root(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """Landed records of every feed under ``raw_root/<feed>/`` (any depth),
    read under the declared schemas with their file path and landing time."""
    out = {}
    for feed, fmt in FEED_FORMATS.items():
        path = f"{raw_root.rstrip('/')}/{feed}"
        if fmt == "csv":
            out[feed] = read_landed_csv(spark, path, FILE_SCHEMAS[feed], recursiveFileLookup="true")
        else:
            out[feed] = read_landed_json(spark, path, FILE_SCHEMAS[feed])
    return out


def run_pipeline(spark: SparkSession, raw_root: str, out_root: str, as_of=None, run_ts=None) -> DataFrame:
    """Every stage from the landed files under ``raw_root`` to the published
    views, with tables stored under ``out_root``; one row per stored table
    with its rows."""
    return full_refresh(spark, read_landing_root(spark, raw_root), Warehouse(out_root), as_of, run_ts)
