"""Erasing customers: no stored file holds their data any more, and no load brings it back."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.jobs.inputs import FEED_TABLES, Inputs
from salesmart.plans import pipeline
from salesmart.plans.erasure import erase_customers
from salesmart.plans.warehouse import Warehouse

STAMPS = ("_gold_timestamp", "_silver_timestamp", "_load", "load")


def rows(df):
    return sorted(map(repr, df.drop(*STAMPS).collect()))


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/odd")
    return {feed: inp.landed(feed) for feed in FEED_TABLES}


def test_erased_everywhere_for_good(spark, landed, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    pipeline.refresh_warehouse(spark, landed, wh, as_of="2025-06-01")
    pipeline.compact_gold(spark, wh)
    revenue = rows(wh.read(spark, "gold", "monthly_revenue"))
    customers = wh.read(spark, "silver", "customers")
    before = {r.table_name: r for r in erase_customers(spark, wh, customers.limit(0)).collect()}
    assert all(r.affected_rows == r.exposed_rows == 0 for r in before.values())

    chosen = [(r.customer_id, r.email) for r in customers.where("country_code = 'DE'").collect()]
    others = {r.email for r in customers.where("country_code != 'DE'").collect()}
    emails = {email for _, email in chosen} - others
    ids = spark.createDataFrame([(c,) for c, _ in chosen] + [(None,), (chosen[0][0],)], "customer_id string")
    report = {r.table_name: r for r in erase_customers(spark, wh, ids).collect()}
    assert report["silver_customers"].affected_rows == len(chosen) > 0
    for name in ("bronze_customers", "silver_customers"):
        assert report[name].row_count == before[name].row_count - report[name].affected_rows
    assert report["gold_customer_clv"].row_count == before["gold_customer_clv"].row_count
    assert {r.exposed_rows for r in report.values()} == {0}
    assert rows(wh.read(spark, "gold", "monthly_revenue")) == revenue

    # Every stored data file, whatever table or version it belongs to.
    for folder in {str(f.parent) for f in Path(wh.root).rglob("*.parquet")}:
        table = spark.read.parquet(folder)
        if "email" in table.columns:
            found = table.select(F.lower(F.trim("email")).alias("email")).distinct().collect()
            assert not {r.email for r in found} & emails, folder

    # The same as a warehouse that never had these customers' rows.
    without = landed | {"customers": landed["customers"].join(ids, "customer_id", "left_anti").select(landed["customers"].columns)}
    other = Warehouse(str(tmp_path / "other"))
    pipeline.refresh_warehouse(spark, without, other, as_of="2025-06-01")
    for layer, name in (("bronze", "customers"), ("silver", "customers"), ("silver", "customer_history"), ("gold", "customer_clv")):
        assert rows(wh.read(spark, layer, name)) == rows(other.read(spark, layer, name))

    # Loading everything again doubles the history but brings nothing back.
    pipeline.full_refresh(spark, landed, wh, as_of="2025-06-01")
    assert wh.read(spark, "bronze", "customers").join(ids, "customer_id", "left_semi").isEmpty()
    assert rows(wh.read(spark, "gold", "customer_clv")) == rows(other.read(spark, "gold", "customer_clv"))


def test_a_stopped_rewrite_goes_on(spark, tmp_path, monkeypatch):
    wh = Warehouse(str(tmp_path))
    spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string").write.partitionBy("part").parquet(wh.path("t"))
    new = spark.read.parquet(wh.path("t")).where("n = 2").select("n", "part")
    monkeypatch.setattr(Warehouse, "finish_rewrites", lambda *_: None)
    wh.rewrite(new, "t", ["part"])
    assert spark.read.parquet(wh.path("t")).count() == 2
    monkeypatch.undo()
    for _ in range(2):
        Warehouse(str(tmp_path)).finish_rewrites(spark)
        assert [tuple(r) for r in spark.read.parquet(wh.path("t")).collect()] == [(2, "b")]
