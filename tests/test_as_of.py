"""Laws of rebuilding clean orders as of a past load time."""

from pyspark.sql import functions as F

from salesmart.jobs import core
from salesmart.jobs.inputs import Inputs
from salesmart.operators.silver import silver_orders, silver_orders_as_of
from salesmart.operators.silver_sql import SILVER_ORDERS_CHANGES_SQL
from tests.oracle import assert_same, duck

AS_OF, RUN_TS = "2025-06-01", "2025-06-01 00:00:00"


def test_as_of_laws(spark, data_dir):
    bronze = Inputs(spark, f"{data_dir}/odd").bronze("orders")
    full = silver_orders(bronze, as_of=AS_OF, run_ts=RUN_TS)
    late = silver_orders_as_of(bronze, "2030-01-01 00:00:00Z", as_of=AS_OF, run_ts=RUN_TS)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0
    cuts = ["2023-01-01 00:00:00Z", "2024-06-30 23:59:59Z"]
    earlier = silver_orders_as_of(bronze, cuts[0], as_of=AS_OF, run_ts=RUN_TS)
    later = silver_orders_as_of(bronze, cuts[1], as_of=AS_OF, run_ts=RUN_TS)
    assert later.agg(F.max("_ingestion_timestamp")).first()[0] <= spark.sql(
        "SELECT TIMESTAMP'2024-06-30 23:59:59Z' AS t"
    ).first()[0]
    lost = earlier.select("order_id").subtract(later.select("order_id"))
    assert lost.count() == 0 and earlier.count() < later.count()


def test_changes_between_two_loads(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        root = f"{data_dir}/{folder}"
        assert_same(core.silver_orders_changes(spark, root), duck(root), SILVER_ORDERS_CHANGES_SQL)
    changes = core.silver_orders_changes(spark, root)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "update"}
    assert core.silver_orders_changes(spark, root, "2024-06-30 00:00:00Z", "2024-06-30 00:00:00Z").count() == 0
