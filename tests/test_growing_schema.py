"""A history that gains an approved column keeps every old row."""

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField

from salesmart.sources.tables import SchemaMismatch, append_table, approve_columns, read_table, stored_schema


def stored(spark, path):
    return sorted(map(tuple, read_table(spark, path, stored_schema(spark, path)).collect()), key=repr)


def files(tmp_path):
    return sorted(str(f) for f in tmp_path.rglob("*") if "_approved" not in str(f))


def test_only_approved_columns_are_taken_in(spark, tmp_path):
    path = str(tmp_path / "t")
    old = spark.createDataFrame([("1", "a")], "id string, name string")
    new = spark.createDataFrame([("2", "b", "x"), ("3", None, None)], "id string, name string, size string")
    append_table(old, path)
    before = files(tmp_path)
    with pytest.raises(SchemaMismatch):
        append_table(new, path)
    assert files(tmp_path) == before and stored(spark, path) == [("1", "a")]

    approve_columns(spark, path, [StructField("size", StringType())])
    assert stored(spark, path) == [("1", "a", None)]
    append_table(new, path)
    append_table(old, path)  # late files from before the change
    assert stored(spark, path) == [("1", "a", None), ("1", "a", None), ("2", "b", "x"), ("3", None, None)]

    with pytest.raises(SchemaMismatch):
        append_table(new.withColumnRenamed("size", "colour"), path)
    with pytest.raises(SchemaMismatch):
        append_table(new.withColumn("size", new["size"].cast("int")), path)
    for name in ("size", "Name"):
        with pytest.raises(SchemaMismatch):
            approve_columns(spark, path, [StructField(name, IntegerType())])
    approve_columns(spark, path, [StructField("weight", IntegerType())])
    assert stored_schema(spark, path).names == ["id", "name", "size", "weight"] and len(stored(spark, path)) == 4
