"""What a warehouse records about itself: loaded files and gold versions."""

import pytest

from salesmart.jobs.inputs import FEED_TABLES, Inputs
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse


def _rows(df):
    return sorted(map(repr, df.drop("_gold_timestamp", "_silver_timestamp").collect()))


def test_files_load_once_and_versions_stay_readable(spark, data_dir, tmp_path):
    inp = Inputs(spark, f"{data_dir}/odd")
    every = {feed: inp.landed(feed) for feed in FEED_TABLES}
    early = {feed: df.where("source_file < '/landing/' or landed_at < timestamp'2024-01-01'") for feed, df in every.items()}
    root = str(tmp_path / "wh")
    first = {r.table_name: r for r in pipeline.refresh_warehouse(spark, early, Warehouse(root), as_of="2025-06-01").collect()}
    clv = _rows(Warehouse(root).read(spark, "gold", "customer_clv"))

    # A load that stopped before its files were recorded is not read, and loads again.
    rest = pipeline.bronze_from_landing(every["orders"], "orders").selectExpr("*", "'0' as _load")
    pipeline.append_table(rest, Warehouse(root).path("bronze", "orders"), partition_by=["_load"])
    assert Warehouse(root).read(spark, "bronze", "orders").count() == first["bronze_orders"].row_count

    second = {r.table_name: r for r in pipeline.refresh_warehouse(spark, every, Warehouse(root), as_of="2025-06-01").collect()}
    for feed, df in every.items():
        files = df.select("source_file").distinct().count()
        assert second[f"bronze_{feed}"].row_count == df.count()
        assert first[f"bronze_{feed}"].new_files + second[f"bronze_{feed}"].new_files == files
    again = {r.table_name: r for r in pipeline.refresh_warehouse(spark, every, Warehouse(root), as_of="2025-06-01").collect()}
    assert {t: r.row_count for t, r in again.items()} == {t: r.row_count for t, r in second.items()}
    assert {r.new_files for r in again.values()} == {0, None}

    Warehouse(root).roll_back(spark, 1)
    opened = Warehouse(root)
    assert _rows(opened.read(spark, "gold", "customer_clv")) == clv
    current = opened.versions(spark).where("is_current").collect()
    assert {(r.version, r.operation, r.restored_from) for r in current} == {(4, "rollback", 1)}
    assert opened.read(spark, "gold", "customer_clv", version=3).count() == second["gold_customer_clv"].row_count
    with pytest.raises(ValueError):
        opened.roll_back(spark, 9)
