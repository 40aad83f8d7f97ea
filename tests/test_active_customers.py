"""Estimates of different customers against exact counts, and what a renewed month changes."""

import pandas as pd
from pyspark.sql import functions as F

from salesmart.jobs.inputs import Inputs
from salesmart.operators.active_customers import active_customers_by_span, store_summaries


def test_within_the_stated_error(spark, data_dir, tmp_path):
    orders = Inputs(spark, f"{data_dir}/sf0.01").orders.where("order_month != '05'")  # months without orders
    summaries = store_summaries(orders, str(tmp_path / "months"))
    found = active_customers_by_span(summaries).toPandas()
    assert not found.duplicated(["order_year", "order_month", "span_months"]).any()
    rows = orders.where("order_date is not null").select("order_year", "order_month", "customer_id").toPandas()
    rows["month"] = rows.order_year.astype(int) * 12 + rows.order_month.astype(int)
    assert len(found) == 3 * rows.month.nunique()
    for r in found.itertuples():
        end = int(r.order_year) * 12 + int(r.order_month)
        inside = rows[(rows.month <= end) & (rows.month > end - r.span_months)]
        assert r.orders == len(inside)
        assert abs(r.approx_customers / inside.customer_id.nunique() - 1) < 0.05


def test_a_renewed_month_changes_only_its_spans(spark, tmp_path):
    rows = [(f"c{k % 7}", f"{2023 + m // 12}", f"{m % 12 + 1:02d}") for m in range(18) for k in range(m + 1)]
    orders = spark.createDataFrame(rows, "customer_id string, order_year string, order_month string")
    orders = orders.withColumn("order_date", F.to_date(F.concat("order_year", "order_month", F.lit("01")), "yyyyMMdd"))
    path = str(tmp_path / "months")
    before = active_customers_by_span(store_summaries(orders, path)).toPandas()
    june = orders.where("order_year = '2023' and order_month = '06'")
    more = june.unionByName(june.withColumn("customer_id", F.lit("new")))
    after = active_customers_by_span(store_summaries(more, path)).toPandas()
    both = pd.merge(before, after, on=["order_year", "order_month", "span_months"])
    assert len(both) == len(before) == len(after)
    back = both.order_year.astype(int) * 12 + both.order_month.astype(int) - (2023 * 12 + 6)
    holds_june = (back >= 0) & (back < both.span_months)
    assert ((both.orders_x != both.orders_y) == holds_june).all()
    assert ((both.approx_customers_x != both.approx_customers_y) == holds_june).all()
