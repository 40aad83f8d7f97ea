"""Session helpers: where jobs keep their tables, and the logical clock.

Jobs that store tables (the full refresh, layout jobs, incremental merges and
streams) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in
local mode does a job pick a scratch folder of its own; on a cluster it
refuses rather than write to a machine-local folder.
"""

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="salesmart-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the storage root."""
    return f"{storage_root(spark)}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


def as_date_col(value) -> Column:
    """A date parameter: None means today's date."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (_dt.date, str)):
        return F.lit(str(value)[:10]).cast("date")
    raise TypeError(f"not a date: {value!r}")


def as_timestamp_col(value) -> Column:
    """A timestamp parameter: None means the current time."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        return F.lit(value).cast("timestamp")
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    raise TypeError(f"not a timestamp: {value!r}")


#: Landed bytes for one shuffle partition. The files are compressed: 4 MB hold several 100,000 rows.
PARTITION_BYTES = 4 << 20


def spread_large_inputs(spark: SparkSession, landed_bytes: int) -> None:
    """Cut large inputs into more tasks, so that the memory of one task does not grow with them.
    Inputs that the session's shuffle partitions suffice for change nothing, and sizes that the
    user has set stay. Adaptive execution joins partitions that turn out small."""
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    needed = -(-landed_bytes // PARTITION_BYTES)
    if needed <= int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        return
    spark.conf.set(initial, str(needed))
    for key, value in {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        # By default an opened file counts as 4 MB, so that a task would take two small files, and
        # every path is listed in a task of its own.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_session(spark: SparkSession) -> None:
    """Settings the pipeline relies on for large inputs: adaptive execution
    (runtime broadcast of small sides, skew-join splitting, partition
    coalescing) and UTC as the session time zone."""
    for key, value in {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }.items():
        spark.conf.set(key, value)
