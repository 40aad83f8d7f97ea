"""Stored tables: Parquet directories written by the layers.

* Bronze is append-only history. Before appending, the batch's schema is
  compared with the stored one, and a batch with new or changed columns is
  refused before anything is written (Parquet itself would accept it and fail
  on a later read). ``approve_columns`` lets a history grow: the approved schema
  is kept beside the data, and older rows read as NULL in the new columns.
* Silver is rebuilt and overwritten, rows and schema.
* Gold is overwritten partitioned; partition columns are read back under a
  declared schema, so month '01' stays the text '01' and NULL partitions stay
  NULL.

Writers return the number of rows written, counted by an ``Observation``
during the write itself rather than by a second pass over the data.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException


class SchemaMismatch(ValueError):
    """A batch's columns differ from the stored table's."""

    def __init__(self, differences):
        self.differences = differences
        super().__init__(
            "schema mismatch: "
            + ", ".join(f"{n} ({v}: {s} -> {b})" for n, s, b, v in differences)
        )


def compare_schemas(stored: StructType, batch: StructType) -> list[tuple]:
    """One (column_name, stored_type, batch_type, verdict) per column name in
    either schema, names matched exactly. verdict is 'same', 'new' (only the
    batch has it), 'missing' (only the table has it) or 'changed'."""
    s = {f.name: f.dataType.simpleString() for f in stored.fields}
    b = {f.name: f.dataType.simpleString() for f in batch.fields}
    rows = []
    for name in list(s) + [n for n in b if n not in s]:
        st, bt = s.get(name), b.get(name)
        if st is None:
            verdict = "new"
        elif bt is None:
            verdict = "missing"
        elif st == bt:
            verdict = "same"
        else:
            verdict = "changed"
        rows.append((name, st, bt, verdict))
    return rows


def schema_accepts(differences: Sequence[tuple]) -> bool:
    """A batch is accepted when no column is new or changed."""
    return not any(v in ("new", "changed") for *_, v in differences)


def file_system(spark: SparkSession, path: str):
    """The file system that a path names, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or folder, 0 if there is none."""
    fs, hpath = file_system(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table."""
    if not path_exists(spark, path):
        return False
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def _approvals(path: str) -> str:
    # Readers of the table pass over folders whose name begins with an underscore.
    return f"{path}/_approved_schemas"


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType:
    """A stored table's columns: the schema approved last, or that of its files."""
    if path_exists(spark, _approvals(path)):
        newest = spark.read.parquet(_approvals(path)).orderBy(F.desc("approved_at")).first()
        return StructType.fromJson(json.loads(newest["schema"]))
    return spark.read.format(fmt).load(path).schema


def approve_columns(spark: SparkSession, path: str, columns: Sequence[StructField], fmt: str = "parquet") -> StructType:
    """Let batches with these new columns be appended from now on; nothing that is stored is
    rewritten. Returns the table's new schema. A column that is there already, under any case, is
    refused: its type can't change."""
    stored = stored_schema(spark, path, fmt)
    known = {f.name.lower() for f in stored}
    for column in columns:
        if column.name.lower() in known:
            raise SchemaMismatch([(column.name, "stored", column.dataType.simpleString(), "changed")])
        known.add(column.name.lower())
    grown = StructType([*stored, *(StructField(c.name, c.dataType) for c in columns)])
    record = spark.createDataFrame([(grown.json(),)], "schema string").withColumn("approved_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(_approvals(path))
    return grown


def _counted_write(df: DataFrame, write) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def append_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> int:
    """Append a batch to a history table, keeping all stored rows; refuse
    (write nothing) when the batch adds or changes a column. Returns rows
    appended."""
    spark = df.sparkSession
    if table_exists(spark, path, fmt):
        stored = stored_schema(spark, path, fmt)
        diffs = compare_schemas(stored, df.schema)
        if not schema_accepts(diffs):
            raise SchemaMismatch([d for d in diffs if d[3] != "same"])

    def write(d):
        w = d.write.format(fmt).mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)

    return _counted_write(df, write)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    cluster_by: Sequence[str] = (),
    arranged: bool = False,
) -> int:
    """Replace a table's rows and schema. With ``partition_by`` the whole
    table is replaced (static overwrite), one directory per partition value.
    With ``cluster_by`` rows are range-partitioned on the partition and
    cluster columns and sorted inside each file, so a large partition is split
    across several files whose value ranges do not overlap. Rows that are
    ``arranged`` already, by the partition columns first, are written as they
    lie. Returns rows written."""
    out = df
    if cluster_by:
        keys = [*partition_by, *cluster_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    elif partition_by and not arranged:
        # Few files per partition value, and several writers for a large one.
        out = out.hint("rebalance", *partition_by)

    def write(d):
        w = d.write.format(fmt).mode("overwrite")
        if partition_by:
            w = w.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        w.save(path)

    return _counted_write(out, write)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> int:
    """Replace only the partitions present in ``df``; other partitions stay
    untouched (dynamic partition overwrite). Returns rows written."""

    def write(d):
        (
            d.write.format(fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(path)
        )

    # A rebalance groups rows by partition value but lets adaptive execution
    # split a large partition over several writers.
    return _counted_write(df.hint("rebalance", *partition_by), write)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored table; with ``schema`` partition columns keep their
    declared types instead of inferred ones."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df
