"""Different customers over any span of months, from one small stored summary per month.

A summary holds a sketch of the month's customers. Sketches of several months merge into one that
counts somebody who bought in each of them once, so no span needs the orders again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import overwrite_partitions

#: Base-2 logarithm of a sketch's buckets: 16 KB at most, and a standard error of 0.8%.
SKETCH_BITS = 14
SPANS = (3, 6, 12)
SUMMARY = "orders bigint, customers binary, order_year string, order_month string"


def monthly_summaries(orders: DataFrame) -> DataFrame:
    """``orders, customers, order_year, order_month`` per month of dated orders; ``customers`` is a
    sketch of the customer ids."""
    return (
        orders.where("order_date is not null")
        .groupBy("order_year", "order_month")
        .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
        .select("orders", "customers", "order_year", "order_month")
    )


def store_summaries(orders: DataFrame, path: str) -> DataFrame:
    """Summarise the months of ``orders``, which must be whole, into the table at ``path``. Other
    months there stay as they are. Returns the stored table."""
    overwrite_partitions(monthly_summaries(orders), path, ["order_year", "order_month"])
    return orders.sparkSession.read.schema(SUMMARY).parquet(path)


def active_customers_by_span(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """``order_year, order_month, span_months, orders, approx_customers``: per month with orders and
    length, the orders and the estimated number of different customers in that many calendar months
    up to it. Months before the first order, or without any, add nothing."""
    month = F.col("order_year").cast("int") * 12 + F.col("order_month").cast("int")
    numbered = summaries.withColumn("month", month)
    ends = numbered.select(F.col("month").alias("end"), "order_year", "order_month")
    reached = numbered.select("month", "orders", "customers", F.explode(F.array(*map(F.lit, spans))).alias("span_months"))
    reached = reached.withColumn("end", F.explode(F.sequence("month", F.col("month") + F.col("span_months") - 1)))
    return (
        reached.join(ends, "end")
        .groupBy("order_year", "order_month", "span_months")
        .agg(F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
    )
