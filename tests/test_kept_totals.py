"""Customer values and product totals kept current: after every batch they equal a rebuild over all
rows landed so far, and only rows that changed carry the batch's time. All rows are made up."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from salesmart.jobs import storage
from salesmart.operators import marts, marts_sql, silver
from salesmart.plans.kept_totals import CustomerValues, KeptTable, ProductTotals
from tests.oracle import assert_same, duck
from tests.test_plans import plan

TEXT = {
    "orders": ("order_id", "customer_id", "product_id", "order_date", "total_amount", "status", "quantity"),
    "customers": ("customer_id", "email", "full_name", "phone", "country_code"),
    "order_items": ("order_id", "product_id", "quantity"),
}
PRODUCT = "product_id string, product_name string, category string, price string, attributes struct<brand: string>, tags array<string>"


def landed(spark, feed, day, rows):
    schema = PRODUCT if feed == "products" else ", ".join(f"{c} string" for c in TEXT[feed])
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", f"timestamp'{day}' as _ingestion_timestamp", f"'{feed}-{day}.csv' as _source_file", f"'{feed}' as _source_name"
    )


def rows_by_key(df):
    return {r[0]: tuple(r[1:-1]) for r in df.collect()}


def times(kept):
    return {r[0]: f"{r._gold_timestamp:%Y-%m-%d}" for r in kept.table().collect()}


def order(key, customer, day, amount):
    return key, customer, "p", day, amount, "shipped", "1"


def contact(customer, name):
    return customer, f"{name}@example.com", name, None, None


ORDER_BATCHES = [
    (
        "2024-01-31",
        [order("1", "a", "2024-01-01", "10.10"), order("2", "a", "2024-01-20", "5000"), order("3", "b", "2024-01-05", "abc"),
         order("4", "c", "2024-01-06", "7"), order("5", "d", "not a day", "1")],
        [contact("a", "Ann"), contact("z", "Without Orders")],
    ),
    # a loses its first order to b, c loses its only one, and d's order gets a day.
    (
        "2024-02-29",
        [order("1", "b", "2024-01-01", "10.10"), order("4", "a", "2024-01-10", "0.05"), order("5", "d", "2024-02-01", "1")],
        [contact("d", "Dee")],
    ),
    # New contact details without orders, and those of a customer who still has none.
    ("2024-03-31", [], [contact("a", "Anna"), contact("z", "Still Without")]),
    # c returns; a's last order moves back; b's stays as it is.
    ("2024-04-30", [order("2", "a", "2024-01-02", "20"), order("6", "c", "2024-04-01", "9"), order("3", "b", "2024-01-05", "abc")], []),
]


def test_customer_values_follow_every_batch(spark, tmp_path, monkeypatch):
    seen: dict[str, list[DataFrame]] = {"orders": [], "customers": []}
    before = {}
    for day, orders, customers in ORDER_BATCHES:
        batch = landed(spark, "orders", day, orders), landed(spark, "customers", day, customers)
        kept = CustomerValues(spark, str(tmp_path), run_ts=day)
        if day == "2024-02-29":
            with monkeypatch.context() as stopped:
                stopped.setattr(KeptTable, "merge", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    kept.apply(*batch, day)
        kept.apply(*batch, day)
        for feed, rows in zip(seen, batch):
            seen[feed].append(rows)
        every = [reduce(DataFrame.unionByName, rows) for rows in seen.values()]
        now = rows_by_key(kept.table())
        assert now == rows_by_key(marts.customer_clv_order_grain(silver.silver_orders(every[0]), silver.silver_customers(every[1])))
        stamped = times(kept)
        assert {k for k, time in stamped.items() if time == day} == {k for k in now if before.get(k) != now[k]}
        before = now
    CustomerValues(spark, str(tmp_path), run_ts="2024-05-31").apply(*batch, day)
    # The same rows under another name change nothing either.
    kept = CustomerValues(spark, str(tmp_path), run_ts="2024-05-31")
    kept.apply(*batch, "2024-05-31")
    assert times(kept) == stamped
    assert {r.batch: (r.added, r.changed, r.removed) for r in kept.report().collect()} == {
        "2024-01-31": (4, 0, 0), "2024-02-29": (0, 3, 1), "2024-03-31": (0, 1, 0), "2024-04-30": (1, 1, 0),
    }


def product(key, price):
    return key, f"Product {key}", "toys", price, None, None


LINE_BATCHES = [
    (
        "2024-01-31",
        [("1", "p", "2"), ("1", "p", "2"), ("1", "q", None), ("2", "p", "1"), ("2", "r", "4"), ("3", "unlisted", "5")],
        [product("p", "10.50"), product("q", "3"), product("never sold", "1")],
    ),
    # The new lines of order 2 replace all of its old ones, so r has none left.
    ("2024-02-29", [("2", "q", "3")], []),
    # A new price values all units sold so far.
    ("2024-03-31", [], [product("p", "1000"), product("never sold", "2")]),
]


def test_product_totals_follow_every_batch(spark, tmp_path):
    items, products, before = [], [], {}
    for day, lines, catalogue in LINE_BATCHES:
        items.append(landed(spark, "order_items", day, lines))
        products.append(landed(spark, "products", day, catalogue))
        kept = ProductTotals(spark, str(tmp_path), run_ts=day)
        kept.apply(items[-1], products[-1], day)
        all_items, all_products = (reduce(DataFrame.unionByName, rows) for rows in (items, products))
        ranked = marts.top_products(silver.silver_order_items(all_items), silver.silver_products(all_products), k=100)
        now = rows_by_key(kept.table())
        assert now == rows_by_key(ranked.drop("revenue_rank"))
        assert {k for k, time in times(kept).items() if time == day} == {k for k in now if before.get(k) != now[k]}
        before = now
    assert {r.batch: (r.added, r.changed, r.removed) for r in kept.report().collect()} == {
        "2024-01-31": (4, 0, 0), "2024-02-29": (0, 2, 1), "2024-03-31": (0, 1, 0),
    }


def test_jobs_equal_a_rebuild(spark, data_dir):
    root = f"{data_dir}/odd"
    con = duck(root)
    assert_same(storage.gold_customer_clv_incremental(spark, root, 400), con, marts_sql.GOLD_CUSTOMER_CLV_ORDER_GRAIN_SQL)
    assert_same(storage.product_totals_incremental(spark, root, 400), con, marts_sql.PRODUCT_TOTALS_SQL)


def test_a_batch_reads_few_earlier_ones(spark, tmp_path):
    path = f"{tmp_path}/totals"
    totals = KeptTable(spark, path, "key", "n bigint, sums bigint", ("n",), ("sums",), "n")
    for batch in range(1, 11):
        rows = spark.createDataFrame([("a", batch, 1), (f"only in {batch}", 1, 1)], "key string, n bigint, sums bigint")
        known = totals.before(rows, f"{batch:02}")
        totals.merge(rows.join(known, "key", "left"), f"{batch:02}")
    assert {r.key: r.n for r in totals.table().collect()} == {"a": 10} | {f"only in {b}": 1 for b in range(1, 11)}
    assert "> 08)" in plan(totals.stored.current()).split("PartitionFilters: ")[1].split("]")[0]
    assert totals.report().count() == 10
    # A batch that is looked at again still sees only those before it.
    assert [r.was.n for r in totals.before(rows, "06").collect()] == [5]
