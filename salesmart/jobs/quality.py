"""Jobs of the feed quality reports."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.inputs import FEED_TABLES, Inputs
from salesmart.operators import quality as q


def bronze_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing keys and repeats per landed file."""
    inp = Inputs(spark, root)
    return q.bronze_file_manifest({f: inp.landed(f) for f in FEED_TABLES})


def bronze_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Order keys sent more than once, with versions and files."""
    return q.bronze_duplicate_report(Inputs(spark, root).landed("orders"))


def late_arrival_profile(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Late and future-dated order rows per landing day."""
    return q.late_arrival_profile(Inputs(spark, root).landed("orders"), late_days)


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and unparseable values per feed column."""
    inp = Inputs(spark, root)
    return q.feed_quality_summary({f: inp.landed(f) for f in FEED_TABLES})
