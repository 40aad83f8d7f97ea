"""Choosing one version of a record among its deliveries.

A record is re-sent when it changes, whole files are delivered twice, and rows
repeat inside a file. The winning version of a key is the one from the latest
landed file, then the greatest file name, then the greatest payload text
column by column with NULL lowest; what is left are exact repeats.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_ORDER = ("_ingestion_timestamp", "_source_file")


def version_ordering(payload: Sequence[str], load_order: Sequence[str] = LOAD_ORDER) -> list[Column]:
    """Newest first: load time, file name, then payload text, NULL lowest."""
    return [F.desc(c) for c in load_order] + [F.desc_nulls_last(c) for c in payload]


def latest_per_key(df: DataFrame, key: str | Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``ordering``.

    ``row_number() == 1`` plans as a map-side ``WindowGroupLimit`` before the
    shuffle, so a key with very many versions is cut to one row per map task
    before it moves; the shuffle carries at most one row per key per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def rows_of_newest_file(
    df: DataFrame, key: str, load_order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Every row of each key that came in the key's newest file.

    Ranking keeps ties, so one scan and one shuffle find all rows of that
    file; older deliveries are dropped before the shuffle where a task sees
    both.
    """
    newest_first = Window.partitionBy(key).orderBy(*[F.desc(c) for c in load_order])
    return df.withColumn("_delivery", F.rank().over(newest_first)).where("_delivery = 1").drop("_delivery")
