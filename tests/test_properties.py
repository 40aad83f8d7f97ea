"""Properties of the cleaning and marts: keys are unique, results do not
depend on row order or partitioning, joins keep the line count, and the
order-grain totals equal the silver totals."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.jobs.inputs import Inputs
from salesmart.operators import marts, silver
from salesmart.schemas import bronze_schema

AS_OF, RUN_TS = "2025-06-01", "2025-06-01 00:00:00"


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keys_unique_and_order_independent(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/odd")
    bronze = inp.bronze("orders")
    shuffled = bronze.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = silver.silver_orders(bronze, as_of=AS_OF, run_ts=RUN_TS)
    b = silver.silver_orders(shuffled, as_of=AS_OF, run_ts=RUN_TS)
    assert a.groupBy("order_id").count().where("count > 1").count() == 0
    _same(a, b)
    for name, fn in (("customers", silver.silver_customers), ("products", silver.silver_products)):
        x = fn(inp.bronze(name), run_ts=RUN_TS)
        y = fn(inp.bronze(name).repartition(5, F.rand(seed=1)), run_ts=RUN_TS)
        _same(x, y)
    items = silver.silver_order_items(inp.bronze("order_items"), run_ts=RUN_TS)
    per_order_files = items.groupBy("order_id").agg(F.count_distinct("_source_file").alias("n"))
    assert per_order_files.where("n > 1").count() == 0


def test_joins_keep_lines_and_totals_match(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/odd")
    orders = silver.silver_orders(inp.bronze("orders"), as_of=AS_OF, run_ts=RUN_TS)
    items = silver.silver_order_items(inp.bronze("order_items"), run_ts=RUN_TS)
    customers = silver.silver_customers(inp.bronze("customers"), run_ts=RUN_TS)
    products = silver.silver_products(inp.bronze("products"), run_ts=RUN_TS)
    lines = marts.enriched_order_lines(items, orders, customers, products)
    assert lines.count() == items.count()
    monthly = marts.monthly_revenue_order_grain(orders, run_ts=RUN_TS)
    m = monthly.agg(F.sum("total_orders"), F.sum(F.col("total_revenue").cast("decimal(20,2)"))).first()
    o = orders.agg(F.count(F.lit(1)), F.sum(F.col("total_amount").cast("decimal(20,2)"))).first()
    assert m[0] == o[0] and m[1] == o[1]


TEXT = st.sampled_from([None, "", " 12.50 ", "12.505", "abc", "2024-02-29", "2023-02-29", "x", "7"])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", None]), TEXT, TEXT, st.integers(0, 3), st.sampled_from(["f1", "f2"])),
        min_size=0,
        max_size=12,
    )
)
def test_silver_orders_any_rows(spark, rows):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    data = [
        (k, "c1", None, d, a, " shipped ", "1", base + dt.timedelta(hours=h), f"/landing/{f}.csv", "orders")
        for k, d, a, h, f in rows
    ]
    df = spark.createDataFrame(data, bronze_schema("orders"))
    out = silver.silver_orders(df, as_of=AS_OF, run_ts=RUN_TS).collect()
    keys = [r.order_id for r in out]
    assert len(keys) == len(set(keys))
    valid = {k for k, d, a, _, _ in rows if k is not None and d is not None and a is not None}
    assert set(keys) == valid
    for r in out:
        newest = max(
            (h, f, d, a) for k, d, a, h, f in rows if k == r.order_id and d is not None and a is not None
        )
        assert r._source_file == f"/landing/{newest[1]}.csv"
        assert (r.order_date is None) == (newest[2] not in ("2024-02-29",))
