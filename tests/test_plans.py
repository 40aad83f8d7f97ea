"""Plan shapes that matter at scale: filters reach the scan, only used
columns are read, dedup and top-k cut rows before the shuffle, no Python
evaluation, and marts scan only the tables they need."""

import pytest

from salesmart.jobs import analytics, core, quality
from salesmart.jobs.inputs import Inputs
from salesmart.operators import marts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The tables as they are planned before a job stores them.
def monthly_revenue(spark, root):
    return marts.monthly_revenue(Inputs(spark, root).items, Inputs(spark, root).orders)


def top_products(spark, root):
    return marts.top_products(Inputs(spark, root).items, Inputs(spark, root).products)


def customer_clv(spark, root):
    inp = Inputs(spark, root)
    return marts.customer_clv(inp.items, inp.orders, inp.customers)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_required_fields_pushed_and_columns_pruned(spark, root):
    p = plan(Inputs(spark, root).orders)
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_date), IsNotNull(total_amount)]" in p
    p = plan(quality.late_arrival_profile(spark, root))
    assert "ReadSchema: struct<order_date:string,landed_at:timestamp>" in p


def test_dedup_limits_before_shuffle(spark, root):
    p = plan(Inputs(spark, root).customers)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_k_limits_before_single_partition(spark, root):
    assert "WindowGroupLimit" in plan(top_products(spark, root))
    assert "WindowGroupLimit" in plan(analytics.top_products_per_category(spark, root))
    assert "WindowGroupLimit" in plan(analytics.top_customers(spark, root))


def test_top_n_view_is_bounded(spark, root):
    assert "TakeOrderedAndProject" in plan(core.vw_top_products(spark, root))


@pytest.mark.parametrize(
    "job",
    [monthly_revenue, customer_clv, analytics.customer_rfm, analytics.daily_revenue,
     analytics.product_pair_cooccurrence, quality.feed_quality_summary],
)
def test_no_python_evaluation(spark, root, job):
    p = plan(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_monthly_revenue_scans_no_dimension(spark, root):
    p = plan(monthly_revenue(spark, root))
    assert "raw_customers" not in p and "raw_products" not in p
    p = plan(marts.monthly_revenue_order_grain(Inputs(spark, root).orders))
    assert "raw_order_items" not in p
    p = plan(core.kpi_summary_exact(spark, root))
    assert p.count("FileScan") == 1 and "raw_orders" in p


def test_order_lines_take_one_scan_and_one_shuffle(spark, root):
    p = plan(Inputs(spark, root).items)
    assert p.count("FileScan") == 1 and p.count("Exchange hashpartitioning") == 1


def test_year_filter_prunes_partitions(spark, root):
    from salesmart.jobs.storage import monthly_revenue_for_year

    p = plan(monthly_revenue_for_year(spark, root, "2024"))
    assert "PartitionFilters: [isnotnull(order_year" in p
