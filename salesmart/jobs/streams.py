"""Jobs of the watermarked daily arrival count."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.inputs import Inputs
from salesmart.streaming.jobs import daily_arrivals_replay


def stream_daily_arrivals_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Daily order rows and amounts as the per-file watermarked stream ends
    with, replayed over the landing table in one batch job."""
    return daily_arrivals_replay(Inputs(spark, root).landed("orders"))
