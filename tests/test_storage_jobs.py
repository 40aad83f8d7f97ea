"""Jobs over stored tables: counts against the DuckDB queries, rerun
behaviour of the full refresh, layout laws and partition pruning."""

from pyspark.sql import functions as F

from salesmart.jobs import storage
from salesmart.jobs.inputs import FEED_TABLES, Inputs
from salesmart.operators.silver_sql import SILVER_ORDERS_REJECTS_SQL
from salesmart.plans import pipeline, pipeline_sql
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import GOLD_TABLES
from salesmart.session import new_run_dir
from salesmart.sources.layout import cluster_table, overlapping_file_pairs
from tests.oracle import assert_same, duck


def test_full_refresh_counts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same(storage.full_refresh_run(spark, root), duck(root), pipeline_sql.FULL_REFRESH_RUN_SQL)


def test_second_run_doubles_bronze_only(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    inp = Inputs(spark, root)
    wh = Warehouse(new_run_dir(spark, "rerun-test"))
    landed = {f: inp.landed(f) for f in FEED_TABLES}
    first = dict(pipeline.full_refresh(spark, landed, wh, as_of="2025-06-01").collect())
    gold_before = wh.read(spark, "gold", "customer_clv").drop("_gold_timestamp")
    second = dict(pipeline.full_refresh(spark, landed, wh, as_of="2025-06-01").collect())
    for name, rows in first.items():
        assert second[name] == (2 * rows if name.startswith("bronze_") else rows), name
    gold_after = wh.read(spark, "gold", "customer_clv").drop("_gold_timestamp")
    assert gold_before.exceptAll(gold_after).count() == 0
    assert gold_after.exceptAll(gold_before).count() == 0


def test_views_compaction_and_clustering(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    assert_same(storage.publish_views(spark, root), con, pipeline_sql.PUBLISH_VIEWS_SQL)
    assert_same(storage.compact_gold_tables(spark, root), con, pipeline_sql.COMPACT_GOLD_TABLES_SQL)
    assert_same(storage.cluster_gold_tables(spark, root), con, pipeline_sql.CLUSTER_GOLD_TABLES_SQL)


def test_layout_keeps_rows_and_separates_ranges(spark, data_dir):
    root = f"{data_dir}/odd"
    inp = Inputs(spark, root)
    wh = Warehouse(new_run_dir(spark, "layout-test"))
    pipeline.ingest_bronze({f: inp.landed(f) for f in FEED_TABLES}, wh)
    pipeline.build_silver(spark, wh, as_of="2025-06-01", run_ts="2025-06-01 00:00:00")
    pipeline.build_gold(spark, wh, run_ts="2025-06-01 00:00:00")
    before = {n: wh.read(spark, "gold", n) for n in GOLD_TABLES}
    before = {n: df.collect() for n, df in before.items()}
    pipeline.compact_gold(spark, wh)
    pipeline.cluster_gold(spark, wh)
    for name, (_, partition_by, cluster_by) in GOLD_TABLES.items():
        after = wh.read(spark, "gold", name)
        assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, before[name]), key=repr)
        if cluster_by:
            assert overlapping_file_pairs(after, partition_by, cluster_by) == 0
    clv = wh.read(spark, "gold", "customer_clv")
    assert clv.where(F.col("customer_id").isNull()).count() == 1


def test_overlap_count_on_made_up_files(spark, tmp_path):
    # Three files in one partition with ranges [1,5], [4,8], [9,9]: one overlap.
    rows = [("a", 1), ("a", 5), ("a", 4), ("a", 8), ("a", 9)]
    df = spark.createDataFrame(rows, "p string, v int")
    path = str(tmp_path / "t")
    df.coalesce(1).limit(2).write.parquet(path)
    spark.createDataFrame(rows[2:4], "p string, v int").coalesce(1).write.mode("append").parquet(path)
    spark.createDataFrame(rows[4:], "p string, v int").coalesce(1).write.mode("append").parquet(path)
    assert overlapping_file_pairs(spark.read.parquet(path), ["p"], "v") == 1


def test_year_read_prunes_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = storage.monthly_revenue_for_year(spark, root, "2023")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2023" in plan
    assert_same(df, duck(root), pipeline_sql.MONTHLY_REVENUE_FOR_YEAR_SQL)
    assert {r.order_month for r in df.collect()} <= {f"{m:02d}" for m in range(1, 13)}


def test_quarantine_counts_per_reason(spark, data_dir, tmp_path):
    from salesmart.plans.pipeline import quarantine_order_rejects

    root = f"{data_dir}/odd"
    landed = Inputs(spark, root).landed("orders")
    counts = quarantine_order_rejects(landed, str(tmp_path / "quarantine"))
    expected = dict(
        duck(root).sql(
            "SELECT reason, count(*) FROM ("
            + SILVER_ORDERS_REJECTS_SQL
            + ") GROUP BY reason"
        ).fetchall()
    )
    assert counts == expected and set(counts) == {"missing_required", "bad_date", "bad_amount"}


def test_zorder_clustering_keeps_rows(spark, tmp_path):
    from salesmart.schemas import CUSTOMER_CLV_SCHEMA
    from salesmart.sources.tables import overwrite_table, read_table

    rows = [
        (f"c{i}", None, None, None, float(i % 97) * 10.0, (i * 7) % 31, 1.0, None, None, "GOLD", None)
        for i in range(400)
    ] + [("cnull", None, None, None, None, 1, None, None, None, None, None)]
    df = spark.createDataFrame(rows, CUSTOMER_CLV_SCHEMA)
    src, dest = str(tmp_path / "src"), str(tmp_path / "dest")
    overwrite_table(df, src, ["clv_segment"])
    n = cluster_table(spark, src, dest, CUSTOMER_CLV_SCHEMA, ["clv_segment"], ["lifetime_value", "total_orders"])
    back = read_table(spark, dest, CUSTOMER_CLV_SCHEMA)
    assert n == 401 and back.exceptAll(read_table(spark, src, CUSTOMER_CLV_SCHEMA)).count() == 0
    assert read_table(spark, src, CUSTOMER_CLV_SCHEMA).exceptAll(back).count() == 0


def test_full_refresh_stops_at_first_failing_stage(spark, data_dir):
    import os

    import pytest as _pytest

    from salesmart.sources.tables import SchemaMismatch

    inp = Inputs(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(new_run_dir(spark, "failing-refresh"))
    # A stored bronze orders table with a changed column type makes the first
    # stage refuse its batch.
    conflicting = spark.createDataFrame([("x", 1)], "order_id string, total_amount int")
    conflicting.write.parquet(wh.path("bronze", "orders"))
    with _pytest.raises(SchemaMismatch):
        pipeline.full_refresh(spark, {f: inp.landed(f) for f in FEED_TABLES}, wh, as_of="2025-06-01")
    assert not os.path.exists(wh.path("silver", "orders"))
    assert not os.path.exists(wh.path("gold", "monthly_revenue"))


def test_clustering_by_two_columns_narrows_both(spark, tmp_path):
    rows = spark.range(8000).selectExpr("cast(id % 2 as string) as part", "id * 7919 % 1009 as x", "id * 104729 % 997 as y")
    rows.write.partitionBy("part").parquet(f"{tmp_path}/before")
    schema = rows.select("x", "y", "part").schema
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert cluster_table(spark, f"{tmp_path}/before", f"{tmp_path}/after", schema, ["part"], ["x", "y"]) == 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    after = spark.read.schema(schema).parquet(f"{tmp_path}/after")
    assert after.exceptAll(rows.select("x", "y", "part")).count() == 0
    area = (F.max("x") - F.min("x")) * (F.max("y") - F.min("y")) / F.lit(1009 * 997)
    files = after.groupBy("part", F.col("_metadata.file_path")).agg(area.alias("area"), F.count(F.lit(1)).alias("n")).where("n > 100")
    areas = [r.area for r in files.collect()]
    # A file of rows in any other order spans nearly all values of both columns.
    assert len(areas) >= 6 and sum(areas) / len(areas) < 0.5
