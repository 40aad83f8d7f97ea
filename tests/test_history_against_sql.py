"""Type-2 histories against their DuckDB queries, and their laws."""

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import core, history
from salesmart.operators import history_sql as s
from tests.oracle import assert_same, duck

CASES = {
    "customer_history": (history.customer_history, s.CUSTOMER_HISTORY_SQL),
    "product_price_history": (history.product_price_history, s.PRODUCT_PRICE_HISTORY_SQL),
    "order_status_history": (history.order_status_history, s.ORDER_STATUS_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_current_customer_rows_equal_silver(spark, data_dir):
    root = f"{data_dir}/odd"
    cur = history.customer_history(spark, root).where("is_current").drop(
        "valid_from", "valid_to", "is_current"
    )
    silver = core.silver_customers(spark, root).select(*cur.columns)
    assert cur.exceptAll(silver).count() == 0 and silver.exceptAll(cur).count() == 0
    assert cur.groupBy("customer_id").count().where(F.col("count") > 1).count() == 0


def test_last_status_equals_silver(spark, data_dir):
    root = f"{data_dir}/odd"
    last = history.order_status_history(spark, root).where("status_to IS NULL").select(
        "order_id", "status"
    )
    silver = core.silver_orders(spark, root).select("order_id", "status")
    assert last.exceptAll(silver).count() == 0 and silver.exceptAll(last).count() == 0


def test_loads_add_up_and_write_only_changes(spark, data_dir, tmp_path):
    from salesmart.jobs.inputs import Inputs
    from salesmart.operators.history import customer_history, customer_versions
    from salesmart.plans.histories import contact_history

    bronze = Inputs(spark, f"{data_dir}/odd").bronze("customers")
    versions = customer_versions(bronze)
    late = F.col("_ingestion_timestamp") > F.lit("2023-06-30").cast("timestamp")
    stored = contact_history(spark, str(tmp_path / "history"))
    stored.merge(versions.where(~late), "1")
    before = stored.read().where("is_current")
    assert before.count() > 0
    full = customer_history(bronze)
    for _ in range(2):  # a load that is repeated changes nothing
        stored.merge(versions.where(late), "2")
        merged = stored.read().select(full.columns)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    second = stored.stored().where("load = '2'")
    touched = versions.where(late).select("customer_id").distinct()
    assert second.join(touched, "customer_id", "left_anti").isEmpty()
    unchanged = full.where("is_current").join(before.select("customer_id", "valid_from"), ["customer_id", "valid_from"], "left_semi")
    assert second.join(unchanged, ["customer_id", "valid_from"], "left_semi").isEmpty() and not unchanged.isEmpty()
    stored.merge(versions, "3")  # all files once more
    assert stored.read().select(full.columns).exceptAll(full).isEmpty() and stored.read().count() == full.count()
