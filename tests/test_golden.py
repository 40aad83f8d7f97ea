"""Hand-built inputs with hand-worked results: a ten-order shop sample and
two delivery batches full of edge cases (late corrections, invalid updates,
bad dates, unknown keys, rounding on the half cent)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import silver
from salesmart.schemas import bronze_schema

T1 = dt.datetime(2024, 3, 31, 1, 0, 0)
T2 = dt.datetime(2024, 3, 31, 2, 0, 0)
RUN_TS = "2024-04-01 00:00:00"
AS_OF = "2024-04-01"


def _orders(spark, rows):
    return spark.createDataFrame(rows, bronze_schema("orders"))


def _items_from(orders):
    return orders.select("order_id", "product_id", F.lit(1).alias("quantity"))


@pytest.fixture(scope="module")
def sample(spark):
    # Made up for this test, with sums that are easy to work out by hand.
    amounts = [
        ("2023-11-03", "400.00", "A", "completed"),
        ("2023-11-09", "250.25", "B", "shipped"),
        ("2023-11-30", "1200.00", "A", "completed"),
        ("2023-12-01", "75.50", "C", "returned"),
        ("2023-12-15", "3000.00", "D", "completed"),
        ("2023-12-24", "24.50", "B", "pending"),
        ("2023-12-31", "500.00", "A", "completed"),
        ("2024-01-02", "60.00", "E", "cancelled"),
        ("2024-01-10", "40.00", "E", "completed"),
        ("2024-01-20", "1001.00", "B", "shipped"),
    ]
    rows = [
        (f"ORD{i:03d}", cust, f"PRD{i:03d}", d, a, s, "1", T1, "/landing/orders/a.csv", "orders")
        for i, (d, a, cust, s) in enumerate(amounts, 1)
    ]
    orders = silver.silver_orders(_orders(spark, rows), as_of=AS_OF, run_ts=RUN_TS)
    return orders, _items_from(orders)


@pytest.fixture(scope="module")
def edge(spark):
    # Made-up deliveries: batch 2 corrects o1, sends an invalid update of o2
    # and a new order o6 without lines.
    f1, f2 = "/landing/orders/b1.csv", "/landing/orders/b2.csv"
    rows = [
        ("o1", "c1", None, "2024-01-05", "100.00", " completed ", None, T1, f1, "orders"),
        ("o2", "c1", None, "2024-01-20", "1000.004", "shipped", None, T1, f1, "orders"),
        ("o3", "c2", None, "2024-03-02", "2000.00", "cancelled", None, T1, f1, "orders"),
        ("o4", None, None, "2024-03-03", "50.00", "completed", None, T1, f1, "orders"),
        ("o5", "c9", None, "not-a-date", "10.00", None, None, T1, f1, "orders"),
        ("o1", "c1", None, "2024-01-05", "150.00", " completed ", None, T2, f2, "orders"),
        ("o2", "c1", None, "2024-01-20", None, "shipped", None, T2, f2, "orders"),
        ("o6", "c2", None, "2024-03-09", "75.00", "completed", None, T2, f2, "orders"),
    ]
    orders = silver.silver_orders(_orders(spark, rows), as_of=AS_OF, run_ts=RUN_TS)
    cust_rows = [
        ("c1", " Ann@Example.COM ", " Ann Lee ", "+91 (22) 555-0100", None, T1, "/c.csv", "customers"),
        ("c2", "bo@example.com", "Bo", "n/a", " us ", T1, "/c.csv", "customers"),
        ("c3", None, "Cy", None, "IN", T1, "/c.csv", "customers"),
    ]
    customers = silver.silver_customers(
        spark.createDataFrame(cust_rows, bronze_schema("customers")), run_ts=RUN_TS
    )
    prod_rows = [
        ("p1", " Cable ", " audio ", "499.995", None, None, T1, "/p.json", "products"),
        ("p2", "Plug", "audio", "499.99", None, None, T1, "/p.json", "products"),
        ("p3", "Screen", "video", "2000", None, None, T1, "/p.json", "products"),
        ("p4", "Lamp", "home", "abc", None, None, T1, "/p.json", "products"),
        ("p5", None, "home", "5", None, None, T1, "/p.json", "products"),
    ]
    products = silver.silver_products(
        spark.createDataFrame(prod_rows, bronze_schema("products")), run_ts=RUN_TS
    )
    item_rows = [("o1", "p1", "1"), ("o1", "p2", "2"), ("o2", "p1", "1"), ("o3", "p3", "1"),
                 ("o3", "p4", "1"), ("o5", "p9", "1"), ("o7", "p2", "1")]
    items = silver.silver_order_items(
        spark.createDataFrame(
            [(*r, T1, "/i.csv", "order_items") for r in item_rows], bronze_schema("order_items")
        ),
        run_ts=RUN_TS,
    )
    return orders, customers, products, items


def test_edge_silver(edge):
    orders, customers, products, _ = edge
    o = {r.order_id: r for r in orders.collect()}
    assert sorted(o) == ["o1", "o2", "o3", "o5", "o6"]
    assert o["o1"].total_amount == 150.0 and o["o1"].status == "COMPLETED"
    assert o["o1"].days_since_order == 87
    assert o["o2"].total_amount == 1000.0 and not o["o2"].is_high_value
    assert o["o3"].status == "CANCELLED" and o["o3"].is_high_value
    assert o["o5"].order_date is None and o["o5"].order_year is None
    c = {r.customer_id: r for r in customers.collect()}
    assert sorted(c) == ["c1", "c2"]
    assert (c["c1"].email, c["c1"].full_name, c["c1"].phone, c["c1"].country_code) == (
        "ann@example.com", "Ann Lee", "+91225550100", "IN")
    assert (c["c2"].phone, c["c2"].country_code) == ("", "US")
    p = {r.product_id: r for r in products.collect()}
    assert sorted(p) == ["p1", "p2", "p3", "p4"]
    assert (p["p1"].product_name, p["p1"].category, p["p1"].price, p["p1"].price_tier) == (
        "Cable", "AUDIO", 500.0, "MID")
    assert p["p2"].price_tier == "BUDGET" and p["p3"].price_tier == "PREMIUM"
    assert p["p4"].price is None and p["p4"].price_tier == "PREMIUM"
