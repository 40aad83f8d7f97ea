"""Exact global ranks without a single-task window.

An unpartitioned window (``rank() OVER (ORDER BY v)``) sorts every row in one
task. For ranks over all customers that does not scale, so ranks are computed
on the distinct values instead, spread over range buckets:

1. count rows per distinct value (partial aggregation collapses repeats, so a
   value held by a third of the rows is one row);
2. cut the distinct values into buckets at approximate quantiles (the
   boundaries, a bounded list, are the only thing collected);
3. total each bucket (one row per bucket) and turn the totals into bucket
   offsets with a window over those few rows;
4. add the running count inside each bucket, a window partitioned by bucket.

The result has, per distinct value, how many rows come strictly before it,
which gives ``rank()`` (ties share the lowest rank) as ``before + 1``.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def value_positions(
    df: DataFrame, value: str, descending: bool = False, buckets: int | None = None
) -> DataFrame:
    """One row per distinct non-NULL ``value``: (value, rows, before), where
    ``before`` counts rows whose value comes strictly earlier in the order
    (ascending, or descending when ``descending``). The distinct values are
    cut into ``buckets`` ranges, by default as many as shuffle partitions."""
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_key", (-F.col(value) if descending else F.col(value)).cast("double"))
    )
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(counts.approxQuantile("_key", probs, 1.0 / (4 * buckets))))
        splits = [float("-inf"), *cuts, float("inf")]
        counts = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket").transform(counts)
    else:
        counts = counts.withColumn("_bucket", F.lit(0.0))
    totals = counts.groupBy("_bucket").agg(F.sum("rows").alias("_total"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.coalesce(
        F.sum("rows").over(
            Window.partitionBy("_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        counts.withColumn("_local", local)
        # One row per bucket, at most ``buckets`` rows: a proven bound.
        .join(F.broadcast(offsets), "_bucket")
        .select(value, "rows", (F.col("_offset") + F.col("_local")).cast("long").alias("before"))
    )


def with_rank(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """``df`` with ``name`` = rank of ``value`` (1 first, ties sharing the
    lowest rank, NULL values get NULL)."""
    pos = value_positions(df, value, descending).select(
        value, (F.col("before") + 1).cast("int").alias(name)
    )
    return df.join(pos, value, "left")
