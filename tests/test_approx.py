"""Approximate queries checked against exact answers computed in DuckDB:
distinct counts within 5%, quantiles whose rank lies within 1% of the
exact rank."""

import math

from salesmart.jobs import analytics
from salesmart.operators import marts_sql, silver_sql
from tests.oracle import duck


def test_monthly_unique_customers_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = dict(
        ((y, m), (n, c))
        for y, m, n, c in duck(root)
        .sql(
            f"SELECT order_year, order_month, count(*), count(DISTINCT customer_id) "
            f"FROM ({silver_sql.SILVER_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    got = analytics.approx_monthly_unique_customers(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.order_year, r.order_month)]
        assert r.orders == n
        assert abs(r.approx_customers - c) <= 0.05 * c and r.approx_customers >= 1


def _rank_ok(values, v, q, tolerance=0.01):
    values = sorted(values)
    target = math.ceil(q * len(values))
    slack = max(1, tolerance * len(values))
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return positions and any(abs(p - target) <= slack for p in positions)


def test_order_value_quantiles_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = duck(root).sql(
        f"SELECT order_year, order_month, total_amount FROM ({silver_sql.SILVER_ORDERS_SQL}) "
        f"WHERE order_date IS NOT NULL AND total_amount IS NOT NULL"
    ).fetchall()
    by_month = {}
    for y, m, v in rows:
        by_month.setdefault((y, m), []).append(v)
    for r in analytics.approx_order_value_quantiles(spark, root).collect():
        values = by_month[(r.order_year, r.order_month)]
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r, q)


def test_clv_deciles_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = [
        v
        for (v,) in duck(root)
        .sql(
            f"SELECT lifetime_value FROM ({marts_sql.GOLD_CUSTOMER_CLV_ORDER_GRAIN_SQL}) "
            f"WHERE lifetime_value IS NOT NULL"
        )
        .fetchall()
    ]
    got = analytics.approx_clv_quantiles(spark, root).orderBy("quantile").collect()
    assert [round(r.quantile, 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(r.customers == len(values) for r in got)
    assert all(a.approx_value <= b.approx_value for a, b in zip(got, got[1:]))
    for r in got:
        assert _rank_ok(values, r.approx_value, r.quantile)
