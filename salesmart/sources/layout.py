"""File layout jobs for stored tables: compaction and clustering.

Both read a table and write a rewritten copy to a new path, so readers of the
old path never see a half-written table; the caller switches to the new path
once the write has finished. Rows, types and partition values (NULL
partitions included) are unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.tables import overwrite_table, read_table


def compact_table(
    spark: SparkSession,
    src: str,
    dest: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> int:
    """Rewrite a table into as few files per partition as the advisory
    partition size allows. A rebalance lets adaptive execution merge small
    partitions and split a partition value that holds much of the table,
    instead of funnelling it through one writer. Returns rows written."""
    df = read_table(spark, src, schema)
    df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    return overwrite_table(df, dest, partition_by)


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 16):
    """A Z-order (Morton) key interleaving the bits of several numeric
    columns: each column is scaled to ``bits`` bits between its minimum and
    maximum (scalar subqueries, evaluated once), NULL mapping to 0, then bit
    i of column j lands at position i x len(columns) + j. Rows close in every
    column get close keys."""
    scaled = []
    top = (1 << bits) - 1
    for c in columns:
        lo = df.agg(F.min(F.col(c).cast("double"))).scalar()
        hi = df.agg(F.max(F.col(c).cast("double"))).scalar()
        width = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        v = F.floor((F.col(c).cast("double") - lo) / width * top).cast("long")
        scaled.append(F.coalesce(F.least(F.greatest(v, F.lit(0)), F.lit(top)), F.lit(0)))
    key = F.lit(0).cast("long")
    n = len(columns)
    for i in range(bits):
        for j, v in enumerate(scaled):
            key = key + F.shiftleft(F.bit_get(v, F.lit(i)).cast("long"), i * n + j)
    return key


def cluster_table(
    spark: SparkSession,
    src: str,
    dest: str,
    schema: StructType,
    partition_by: Sequence[str],
    cluster_by: str | Sequence[str],
) -> int:
    """Rewrite a table so that, within each partition, files hold disjoint
    ranges of ``cluster_by`` (NULLs together), sorted inside each file, for
    min/max data skipping. Several columns are clustered together on their
    Z-order key. Returns rows written."""
    df = read_table(spark, src, schema)
    if isinstance(cluster_by, str) or len(cluster_by) == 1:
        column = cluster_by if isinstance(cluster_by, str) else cluster_by[0]
        return overwrite_table(df, dest, partition_by, cluster_by=[column])
    keyed = df.withColumn("_zorder", zorder_key(df, cluster_by))
    keyed = keyed.repartitionByRange(*partition_by, "_zorder").sortWithinPartitions(
        *partition_by, "_zorder"
    )
    return overwrite_table(keyed.drop("_zorder"), dest, partition_by, arranged=True)


def file_ranges(df: DataFrame, partition_by: Sequence[str], column: str) -> DataFrame:
    """Per data file: its partition values and the min and max of ``column``
    (files holding only NULLs have NULL bounds)."""
    return df.select(*partition_by, column, F.col("_metadata.file_path").alias("file")).groupBy(
        *partition_by, "file"
    ).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


def overlapping_file_pairs(df: DataFrame, partition_by: Sequence[str], column: str) -> int:
    """Number of file pairs in one partition whose [min, max] ranges of
    ``column`` overlap, counted without pairing files: sorting the range
    starts and ends of a partition, each file overlaps every earlier-starting
    file except those that ended strictly before it starts."""
    ranges = file_ranges(df, partition_by, column).where(F.col("lo").isNotNull())
    parts = list(partition_by)
    starts = ranges.select(*parts, F.col("lo").alias("v"), F.lit(0).alias("kind"), "file")
    ends = ranges.select(*parts, F.col("hi").alias("v"), F.lit(1).alias("kind"), "file")
    events = starts.unionByName(ends)
    w = Window.partitionBy(*parts).orderBy("v", "kind", "file")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    counted = events.withColumn("starts_before", F.sum(1 - F.col("kind")).over(before)).withColumn(
        "ends_before", F.sum("kind").over(before)
    )
    per_file = counted.where(F.col("kind") == 0).select(
        (F.coalesce("starts_before", F.lit(0)) - F.coalesce("ends_before", F.lit(0))).alias("overlaps")
    )
    return int(per_file.agg(F.coalesce(F.sum("overlaps"), F.lit(0))).first()[0])
