"""Finding a few keys in a large table without shuffling the table."""

from salesmart.operators.key_filter import rows_of_keys
from tests.test_plans import plan


def test_equals_a_semi_join(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, null, cast(id % 7000 as string)) as key", "id")
    keys = spark.range(0, 30_000, 37).selectExpr("if(id = 37, null, cast(id as string)) as key")
    found = rows_of_keys(rows, keys.unionByName(keys), "key")
    assert sorted(found.collect()) == sorted(rows.join(keys, "key", "left_semi").collect())
    assert found.count() > 0


def test_rows_are_dropped_before_the_shuffle(spark, tmp_path):
    spark.range(1000).selectExpr("cast(id as string) as key").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps = plan(rows_of_keys(rows, rows.where("key < '2'"), "key"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert steps.index("SortMergeJoin") < steps.index("Exchange hashpartitioning(key") < steps.index("BroadcastHashJoin")
