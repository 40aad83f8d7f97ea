"""Round trips of the table writers: static overwrite drops stale
partitions, dynamic overwrite touches only its own, NULL and zero-padded
partition values read back unchanged, and counts come from the write."""

from pyspark.sql import functions as F

from salesmart.schemas import MONTHLY_REVENUE_SCHEMA
from salesmart.sources.tables import overwrite_partitions, overwrite_table, read_table

COLS = (
    "order_year string, order_month string, total_revenue double, total_orders bigint, "
    "unique_customers bigint, avg_order_value double, max_order_value double, _gold_timestamp timestamp"
)


def _months(spark, rows):
    return spark.createDataFrame([(y, m, 1.0, 1, 1, 1.0, 1.0, None) for y, m in rows], COLS)


def test_static_overwrite_drops_stale_and_keeps_text(spark, tmp_path):
    path = str(tmp_path / "monthly")
    assert overwrite_table(_months(spark, [("2024", "01"), ("2024", "02"), (None, None)]), path,
                           ["order_year", "order_month"]) == 3
    back = read_table(spark, path, MONTHLY_REVENUE_SCHEMA)
    assert sorted((r.order_year or "", r.order_month or "") for r in back.collect()) == [
        ("", ""), ("2024", "01"), ("2024", "02")]
    overwrite_table(_months(spark, [("2024", "01")]), path, ["order_year", "order_month"])
    assert [(r.order_year, r.order_month) for r in read_table(spark, path, MONTHLY_REVENUE_SCHEMA).collect()] == [
        ("2024", "01")]


def test_dynamic_overwrite_touches_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "monthly")
    overwrite_table(_months(spark, [("2024", "01"), ("2024", "02")]), path, ["order_year", "order_month"])
    fresh = _months(spark, [("2024", "02"), ("2024", "03")]).withColumn(
        "total_orders", F.lit(7).cast("bigint")
    )
    assert overwrite_partitions(fresh, path, ["order_year", "order_month"]) == 2
    got = {(r.order_month, r.total_orders) for r in read_table(spark, path, MONTHLY_REVENUE_SCHEMA).collect()}
    assert got == {("01", 1), ("02", 7), ("03", 7)}
