"""Cross-checks between analyses on the odd tables: partitions of the clean
tables add back up, and per-month breakdowns sum to the monthly table."""

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import analytics, core


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_customer_and_product_partitions(spark, root):
    customers = core.silver_customers(spark, root).select("customer_id")
    without = analytics.customers_without_orders(spark, root).select("customer_id")
    buyers = core.silver_orders(spark, root).select("customer_id").distinct().join(customers, "customer_id")
    assert without.union(buyers).distinct().count() == customers.count()
    assert without.join(buyers, "customer_id").count() == 0
    products = core.silver_products(spark, root).select("product_id")
    never = analytics.products_never_sold(spark, root).select("product_id")
    sold = core.silver_order_items(spark, root).select("product_id").distinct().join(products, "product_id")
    assert never.union(sold).distinct().count() == products.count()


def test_lines_partition(spark, root):
    items = core.silver_order_items(spark, root)
    orphans = analytics.orphan_order_lines(spark, root)
    matched = (
        items.join(core.silver_orders(spark, root).select("order_id"), "order_id")
        .join(core.silver_products(spark, root).select("product_id"), "product_id")
    )
    assert orphans.count() + matched.count() == items.count()


def test_breakdowns_sum_to_totals(spark, root):
    orders = core.silver_orders(spark, root)
    assert analytics.basket_size_distribution(spark, root).agg(F.sum("orders")).first()[0] == orders.count()
    monthly = core.gold_monthly_revenue_order_grain(spark, root).where("order_year IS NOT NULL")
    by_country = analytics.revenue_by_country_month(spark, root).groupBy("order_year", "order_month").agg(
        F.sum("orders").alias("n")
    )
    joined = monthly.join(by_country, ["order_year", "order_month"])
    assert joined.where(F.col("n") != F.col("total_orders")).count() == 0
    assert joined.count() == monthly.count()
    shares = analytics.status_mix_by_month(spark, root).groupBy("order_year", "order_month").agg(
        F.sum("order_share").alias("s")
    )
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    newret = analytics.new_vs_returning_by_month(spark, root).join(
        monthly.select("order_year", "order_month", "unique_customers"), ["order_year", "order_month"]
    )
    assert newret.where(
        F.col("new_customers") + F.col("returning_customers") != F.col("unique_customers")
    ).count() == 0


def test_calendar_growth_agrees_where_months_are_adjacent(spark, root):
    from pyspark.sql import Window

    rows = core.vw_monthly_revenue(spark, root).withColumn(
        "_n", F.col("order_year").cast("int") * 12 + F.col("order_month").cast("int")
    )
    prev = F.lag("_n").over(Window.orderBy(F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month")))
    rows = rows.withColumn("_adjacent", prev == F.col("_n") - 1)
    cal = core.vw_monthly_revenue_calendar(spark, root).select(
        "order_year", "order_month", F.col("mom_revenue_growth_pct").alias("cal")
    )
    both = rows.join(cal, ["order_year", "order_month"])
    assert both.where("_adjacent AND NOT (mom_revenue_growth_pct <=> cal)").count() == 0
    assert both.where("NOT coalesce(_adjacent, false) AND cal IS NOT NULL").count() == 0


def test_history_periods_chain_without_overlap(spark, root):
    from pyspark.sql import Window

    from salesmart.jobs import history

    for job, key in ((history.customer_history, "customer_id"), (history.product_price_history, "product_id")):
        h = job(spark, root)
        w = Window.partitionBy(key).orderBy("valid_from")
        chained = h.withColumn("_next", F.lead("valid_from").over(w))
        assert chained.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0
        assert chained.where("NOT (valid_to <=> _next)").count() == 0
        assert h.where("is_current").groupBy(key).count().where("count > 1").count() == 0
        assert h.select(key).distinct().count() == h.where("is_current").count()


def test_orders_with_and_without_lines_split_revenue(spark, root):
    orders = core.silver_orders(spark, root)
    without = analytics.orders_without_lines(spark, root)
    reconciled = analytics.order_line_reconciliation(spark, root)
    assert without.count() + reconciled.count() == orders.count()

    def cents(df):
        return df.agg(F.sum(F.col("total_amount").cast("decimal(20,2)"))).first()[0] or 0

    assert cents(without) + cents(reconciled) == cents(orders)


def test_file_manifest_and_duplicate_laws(spark, root):
    from salesmart.jobs import quality
    from salesmart.jobs.inputs import FEED_TABLES, Inputs

    manifest = quality.bronze_file_manifest(spark, root)
    inp = Inputs(spark, root)
    totals = {r.source_name: r.n for r in manifest.groupBy("source_name").agg(F.sum("rows").alias("n")).collect()}
    assert totals == {f: inp.landed(f).count() for f in FEED_TABLES}
    bad = manifest.where(
        F.col("distinct_keys") + F.when(F.col("null_keys") > 0, 1).otherwise(0) > F.col("rows")
    )
    assert bad.count() == 0
    dups = quality.bronze_duplicate_report(spark, root)
    assert dups.where("versions > rows OR files > rows OR rows < 2").count() == 0


def test_arrival_and_quality_counts_are_bounded(spark, root):
    from salesmart.jobs import quality

    late = quality.late_arrival_profile(spark, root)
    assert late.where("late_rows + future_rows > dated_rows OR dated_rows > rows").count() == 0
    fq = quality.feed_quality_summary(spark, root)
    assert fq.where("null_rows + blank_rows + bad_rows > rows").count() == 0
    assert fq.where("column_name IN ('attributes', 'tags') AND (blank_rows > 0 OR bad_rows > 0)").count() == 0
