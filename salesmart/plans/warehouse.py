"""Where each layer's tables are stored under one warehouse folder, and the
warehouse's own records of what was loaded and published.

Small append-only tables live beside the layers. ``_loads`` names the
landed files of every finished bronze load; rows of a load that is not listed
there, because its job died, are never read. ``_versions`` lists every
published version of the gold tables. ``_erased`` holds the ids of customers
whose data may not be stored again, ``_rewrites`` the tables that were replaced
in place. Each record is appended as one file, so readers see a whole load or
version or nothing, and any process that opens the folder finds the same state.
One job at a time may write to a warehouse.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import GOLD_TABLES, bronze_schema
from salesmart.sources.tables import overwrite_table, path_exists, read_table

LOADS = "feed string, load string, source_file string"
VERSIONS = "table_name string, version int, operation string, row_count bigint, restored_from int, folder string"
ERASED = "customer_id string, request string"
REWRITES = "folder string, partition_by array<string>, staged string, finished boolean"


@dataclass
class Warehouse:
    """Tables under ``root``: bronze/<feed>, silver/<table>, and one folder
    for every version of a gold table."""

    root: str

    def path(self, *parts: str) -> str:
        """A place in the warehouse, such as ``path("silver", "orders")``."""
        return "/".join([self.root.rstrip("/"), *parts])

    def _records(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = self.path(name)
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def _record(self, rows: DataFrame, name: str) -> None:
        rows.coalesce(1).write.mode("append").parquet(self.path(name))

    def loaded_files(self, spark: SparkSession, feed: str) -> DataFrame:
        """``load, source_file`` of every finished load of a feed."""
        return self._records(spark, "_loads", LOADS).where(F.col("feed") == feed).drop("feed")

    def finish_load(self, spark: SparkSession, feed: str, load: str) -> int:
        """Make a stored load of a feed readable; returns its number of files."""
        stored = self.stored_bronze(spark, feed).where(F.col("_load") == load)
        files = stored.select(F.lit(feed).alias("feed"), F.lit(load).alias("load"), F.col("_source_file").alias("source_file"))
        self._record(files.distinct(), "_loads")
        return self.loaded_files(spark, feed).where(F.col("load") == load).count()

    def erased(self, spark: SparkSession, request: str | None = None) -> DataFrame:
        """``customer_id`` of everybody whose data was erased, or of those in one request."""
        records = self._records(spark, "_erased", ERASED)
        return (records.where(F.col("request") == request) if request else records).select("customer_id").distinct()

    def remember_erased(self, ids: DataFrame) -> DataFrame:
        """Keep these customers' rows out of all later loads; returns the ids as stored."""
        request = uuid.uuid4().hex
        self._record(ids.select("customer_id", F.lit(request).alias("request")), "_erased")
        return self.erased(ids.sparkSession, request)

    def rewrite(self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
        """Replace a stored table, which ``rows`` may be read from. The new rows are stored whole
        beside it first, so that ``finish_rewrites`` can go on after a stop."""
        staged = f"_staged/{uuid.uuid4().hex}"
        rows.write.parquet(self.path(staged))
        self._record(rows.sparkSession.createDataFrame([(folder, list(partition_by), staged, False)], REWRITES), "_rewrites")
        self.finish_rewrites(rows.sparkSession)

    def finish_rewrites(self, spark: SparkSession) -> None:
        """Write every stored replacement over its table, and empty the stored copy."""
        records = self._records(spark, "_rewrites", REWRITES)
        done = records.where("finished").select("staged")
        for r in records.join(done, "staged", "left_anti").collect():
            table = spark.read.parquet(self.path(r.staged))
            overwrite_table(table, self.path(r.folder), r.partition_by)
            self._record(spark.createDataFrame([(r.folder, r.partition_by, r.staged, True)], REWRITES), "_rewrites")
            spark.createDataFrame([], "emptied boolean").write.mode("overwrite").parquet(self.path(r.staged))

    def versions(self, spark: SparkSession) -> DataFrame:
        """Every published version of the gold tables; the highest of a table is its current one."""
        newest = F.max("version").over(Window.partitionBy("table_name"))
        return self._records(spark, "_versions", VERSIONS).withColumn("is_current", F.col("version") == newest)

    def new_folder(self, name: str) -> str:
        """A folder for the next version of a gold table, which no reader uses yet."""
        return f"gold/{name}/{uuid.uuid4().hex}"

    def publish(self, spark: SparkSession, operation: str, tables: dict[str, tuple[str, int]], restored_from=None) -> None:
        """Make stored folders (with their row counts) the current versions of their tables, all at once."""
        last = {r.table_name: r.version for r in self.versions(spark).where("is_current").collect()}
        rows = [(name, last.get(name, 0) + 1, operation, n, restored_from, folder) for name, (folder, n) in tables.items()]
        self._record(spark.createDataFrame(rows, VERSIONS), "_versions")

    def roll_back(self, spark: SparkSession, version: int) -> None:
        """Publish an earlier version of every gold table again; nothing is copied."""
        old = self.versions(spark).where(F.col("version") == version).collect()
        if not old:
            raise ValueError(f"no version {version} in {self.root}")
        self.publish(spark, "rollback", {r.table_name: (r.folder, r.row_count) for r in old}, restored_from=version)

    def gold_path(self, spark: SparkSession, name: str, version: int | None = None) -> str:
        """Where the current or a given version of a gold table is stored."""
        wanted = F.col("is_current") if version is None else F.col("version") == version
        found = self.versions(spark).where((F.col("table_name") == name) & wanted).first()
        if found is None:
            raise ValueError(f"no such version of {name} in {self.root}: {version or 'current'}")
        return self.path(found.folder)

    def stored_bronze(self, spark: SparkSession, feed: str) -> DataFrame:
        """All stored rows of a feed with their load, also of loads that did not finish."""
        schema = T.StructType([*bronze_schema(feed).fields, T.StructField("_load", T.StringType())])
        return read_table(spark, self.path("bronze", feed), schema)

    def read(self, spark: SparkSession, layer: str, name: str, version: int | None = None) -> DataFrame:
        """Read a stored table. Bronze and gold are read under their declared
        schemas, so an append that lacked a column reads back as NULL there
        and text partition values stay text."""
        if layer == "gold":
            return read_table(spark, self.gold_path(spark, name, version), GOLD_TABLES[name][0])
        if layer == "bronze":
            loads = [r.load for r in self.loaded_files(spark, name).select("load").distinct().collect()]
            return self.stored_bronze(spark, name).where(F.col("_load").isin(loads))
        return read_table(spark, self.path(layer, name))
