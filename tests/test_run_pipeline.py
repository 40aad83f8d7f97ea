"""The whole pipeline from landed files in a folder to published views."""

import json

from salesmart.plans.pipeline import run_pipeline


def test_run_pipeline_from_files(spark, tmp_path):
    # Made-up landed files for a tiny shop: two order files (the second
    # corrects ORD-1), one line file, one customer file, one product file.
    raw = tmp_path / "raw"
    for d in ("orders/dt=2024-01-01", "orders/dt=2024-01-02", "order_items/dt=2024-01-01",
              "customers/dt=2024-01-01", "products/dt=2024-01-01"):
        (raw / d).mkdir(parents=True)
    header = "order_id,customer_id,product_id,order_date,total_amount,status,quantity\n"
    (raw / "orders/dt=2024-01-01/orders_1.csv").write_text(
        header + "ORD-1,CUST-1,PRD-1,2024-01-01,100.00,completed,1\nORD-2,CUST-2,PRD-2,2024-01-01,50.005,shipped,2\n"
    )
    (raw / "orders/dt=2024-01-02/orders_2.csv").write_text(header + "ORD-1,CUST-1,PRD-1,2024-01-01,120.00,completed,1\n")
    (raw / "order_items/dt=2024-01-01/items_1.csv").write_text(
        "order_id,product_id,quantity\nORD-1,PRD-1,1\nORD-2,PRD-2,2\nORD-2,PRD-1,1\n"
    )
    (raw / "customers/dt=2024-01-01/customers_1.csv").write_text(
        "customer_id,email,full_name,phone,country_code\nCUST-1,a@x.test,Ann,+91 98,\nCUST-2,b@x.test,Bo,,us\n"
    )
    (raw / "products/dt=2024-01-01/products_1.json").write_text(
        json.dumps([
            {"product_id": "PRD-1", "product_name": "Lamp", "category": "home", "price": "10.00",
             "attributes": {"brand": "B", "color": None, "weight_kg": 1.0}, "tags": []},
            {"product_id": "PRD-2", "product_name": "Cable", "category": "electronics", "price": "5.00",
             "attributes": None, "tags": ["new"]},
        ])
    )
    counts = dict(run_pipeline(spark, str(raw), str(tmp_path / "wh"), as_of="2024-02-01").collect())
    assert counts["bronze_orders"] == 3 and counts["silver_orders"] == 2
    assert counts["bronze_order_items"] == 3 and counts["silver_order_items"] == 3
    assert counts["silver_customers"] == 2 and counts["silver_products"] == 2
    assert counts["gold_monthly_revenue"] == 1 and counts["gold_top_products"] == 2
    kpi = spark.table("vw_kpi_summary").first()
    assert kpi.total_revenue_all_time == 220.02
    assert spark.table("vw_top_products").first().product_id == "PRD-1"
