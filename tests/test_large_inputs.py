"""Large inputs are cut into more tasks; small ones and sizes set by the user are left alone."""

from pyspark.sql import functions as F

from salesmart.jobs.inputs import Inputs
from salesmart.session import PARTITION_BYTES, spread_large_inputs

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SPLIT, SIZE = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def settings(session):
    return [session.conf.get(key, None) for key in (PARTITIONS, SPLIT, SIZE)]


def test_partitions_follow_the_input(spark):
    session = spark.newSession()
    spread_large_inputs(session, 0)
    spread_large_inputs(session, 8 * PARTITION_BYTES)
    assert settings(session) == [None, None, None]
    session.conf.set(SPLIT, "32m")
    spread_large_inputs(session, 300 * PARTITION_BYTES)
    spread_large_inputs(session, 200 * PARTITION_BYTES)
    assert settings(session) == ["300", "32m", "16m"]


def test_inputs_measure_their_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # Random numbers, so that 1,000,000 of them can't be stored in less than 4 MB.
    session.range(1_000_000).select(F.rand(1).alias("x")).write.parquet(f"{tmp_path}/raw_orders.parquet")
    Inputs(session, str(tmp_path))
    assert settings(session) == ["2", "8m", "16m"]


def test_small_files_share_tasks(spark, tmp_path):
    session = spark.newSession()
    session.range(80).repartition(80).write.parquet(f"{tmp_path}/small")
    spread_large_inputs(session, 300 * PARTITION_BYTES)
    tasks = session.read.parquet(f"{tmp_path}/small").rdd.getNumPartitions()
    assert tasks <= spark.sparkContext.defaultParallelism + 1
