"""Feed quality reports over the landed rows, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import (
    is_decimal_text,
    is_integer_text,
    is_iso_date_text,
    parse_iso_date,
    utc_date,
)
from salesmart.schemas import FEEDS
from salesmart.sources.tables import compare_schemas, schema_accepts

# Which payload columns have a meant type that text must parse as.
PARSED_COLUMNS = {
    "order_date": is_iso_date_text,
    "total_amount": is_decimal_text,
    "price": is_decimal_text,
    "quantity": is_integer_text,
}


def file_manifest(landed: DataFrame, source_name: str) -> DataFrame:
    """Per landed file of a feed: landing time (the latest if several), rows,
    rows without a key, distinct keys, and exact repeats (rows minus distinct
    payload tuples, NULL equal to NULL)."""
    key, payload = FEEDS[source_name]
    per_file = landed.groupBy("source_file").agg(
        F.max("landed_at").cast("timestamp").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    distinct_rows = (
        landed.select("source_file", *payload)
        .distinct()
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_distinct_rows"))
    )
    return per_file.join(distinct_rows, "source_file").select(
        F.lit(source_name).alias("source_name"),
        "source_file",
        "landed_at",
        "rows",
        "null_keys",
        "distinct_keys",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
    )


def bronze_file_manifest(landed_by_feed: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in landed_by_feed.items():
        part = file_manifest(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def bronze_duplicate_report(landed_orders: DataFrame) -> DataFrame:
    """Order keys that arrived more than once: rows, distinct versions
    (payload tuples), files, first and last landing, and exact repeats
    (rows minus distinct payload-and-file tuples)."""
    payload = ["customer_id", "product_id", "order_date", "total_amount", "status", "quantity"]
    keyed = landed_orders.where(F.col("order_id").isNotNull())
    per_version_file = keyed.groupBy("order_id", *payload, "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    per_version = per_version_file.groupBy("order_id", *payload).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("tuples"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    per_key = per_version.groupBy("order_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("tuples").alias("_tuples"),
        F.min("first").cast("timestamp").alias("first_landed_at"),
        F.max("last").cast("timestamp").alias("last_landed_at"),
    )
    files = keyed.groupBy("order_id").agg(F.count_distinct("source_file").alias("files"))
    return (
        per_key.where(F.col("rows") > 1)
        .join(files, "order_id")
        .select(
            "order_id",
            "rows",
            "versions",
            "files",
            "first_landed_at",
            "last_landed_at",
            (F.col("rows") - F.col("_tuples")).cast("long").alias("exact_repeats"),
        )
    )


def late_arrival_profile(landed_orders: DataFrame, late_days: int = 7) -> DataFrame:
    """Per UTC landing day: rows, dated rows, rows more than ``late_days``
    late, rows dated after their landing, and the largest lateness."""
    d = landed_orders.select(
        utc_date("landed_at").alias("landing_date"), parse_iso_date("order_date").alias("_d")
    ).withColumn("_late", F.datediff("landing_date", "_d"))
    return d.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_d").alias("dated_rows"),
        F.count(F.when(F.col("_late") > late_days, 1)).alias("late_rows"),
        F.count(F.when(F.col("_late") < 0, 1)).alias("future_rows"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )


def feed_quality(landed: DataFrame, source_name: str) -> DataFrame:
    """Per payload column of one feed: rows, NULL values, blank text (empty
    once outer spaces go) and text that does not parse as the column's
    meant type. One pass over the feed: all counts are one aggregate, then
    unpivoted."""
    _, payload = FEEDS[source_name]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in payload:
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"))
        if isinstance(landed.schema[c].dataType, T.StringType):
            blank = F.trim(col) == ""
            aggs.append(F.count(F.when(blank, 1)).alias(f"{c}__blank"))
            check = PARSED_COLUMNS.get(c)
            bad = (~blank & ~check(col)) if check else F.lit(False)
            aggs.append(F.count(F.when(col.isNotNull() & bad, 1)).alias(f"{c}__bad"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blank"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__bad"))
    wide = landed.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__bad`" for c in payload)
    return wide.selectExpr(
        f"'{source_name}' AS source_name",
        f"stack({len(payload)}, {stack}) AS (column_name, null_rows, blank_rows, bad_rows)",
        "rows",
    ).select("source_name", "column_name", "rows", "null_rows", "blank_rows", "bad_rows")


def feed_quality_summary(landed_by_feed: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in landed_by_feed.items():
        part = feed_quality(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def schema_check_report(spark: SparkSession, stored: T.StructType, batch: T.StructType) -> DataFrame:
    """One row per column in either schema with both type names, a verdict
    ('same', 'new', 'missing', 'changed') and whether the batch is accepted.
    Schemas are metadata, so this compares them on the driver."""
    diffs = compare_schemas(stored, batch)
    accepted = schema_accepts(diffs)
    schema = "column_name string, stored_type string, batch_type string, verdict string, accepted boolean"
    return spark.createDataFrame([(*d, accepted) for d in diffs], schema)
