"""Landed files and their audit columns.

A landed record is a payload row plus the file it arrived in
(``source_file``) and when that file landed (``landed_at``). Records come
either straight from the landing store, as CSV or multi-line JSON files read
under a declared schema, or from a landing table that already carries both
columns. ``bronze_from_landing`` turns either form into bronze rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.schemas import FILE_SCHEMAS
from salesmart.sources.tables import SchemaMismatch, compare_schemas


# CSV reading that keeps NULL and empty text apart: an unquoted empty field
# is NULL, a quoted "" is empty text. Spark treats both as NULL unless the
# NULL marker is something that never occurs in the data. Quotes inside a quoted
# value are doubled, such a value may hold line breaks, and a file whose header
# differs from the declared columns fails instead of being read by position.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}
FILE_COLUMNS = ("source_file", "landed_at")


def _with_file_columns(df: DataFrame) -> DataFrame:
    # The hidden _metadata column names the file each row was read from and
    # when that file was last written, which is when it landed.
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "landed_at": F.col("_metadata.file_modification_time"),
        }
    )


def read_landed_csv(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Headed CSV files under ``schema``; no inference, so text such as
    '007' or '+91 98' keeps every character. Quoted empty text stays empty,
    an empty unquoted field is NULL. A feed without line breaks inside values
    can pass ``multiLine="false"``, which lets Spark split its files."""
    reader = spark.read.schema(schema).options(**CSV_TEXT_OPTIONS)
    for k, v in options.items():
        reader = reader.option(k, v)
    return _with_file_columns(reader.csv(path))


def read_landed_json(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """JSON files under ``schema``. With ``multiline`` each file is one
    document that may span lines, and a top-level array gives one row per
    element; without it each line is one record (JSON Lines)."""
    df = (
        spark.read.schema(schema)
        .option("multiLine", multiline)
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    return _with_file_columns(df)


def read_landing_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A landing table: payload columns plus ``source_file`` and
    ``landed_at``, one row per landed record. With a declared ``schema`` no
    job is spent inferring it from file footers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def bronze_from_landing(landed: DataFrame, source_name: str, schema: StructType | None = None) -> DataFrame:
    """Bronze rows of a feed: the payload unchanged (NULL stays NULL, empty
    text stays empty, exact repeats kept) plus ``_ingestion_timestamp`` (when
    the file landed), ``_source_file`` and ``_source_name``. Raises when the
    landed columns are not the declared ones, before anything is written.
    ``schema`` declares others for files from before or after a feed changed."""
    schema = schema or FILE_SCHEMAS[source_name]
    payload = StructType([f for f in landed.schema.fields if f.name not in FILE_COLUMNS])
    differences = [d for d in compare_schemas(schema, payload) if d[3] != "same"]
    if differences:
        raise SchemaMismatch(differences)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return landed.select(
        *cols,
        F.col("landed_at").cast("timestamp").alias("_ingestion_timestamp"),
        F.col("source_file").alias("_source_file"),
        F.lit(source_name).alias("_source_name"),
    )

