"""DuckDB SQL stating what is returned by the jobs over stored tables: the row counts
they report equal the counts of the matching DuckDB queries."""

from salesmart.operators import marts_sql as m
from salesmart.operators import silver_sql as s


def _counts(label: str, pairs: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in pairs
    )


FULL_REFRESH_RUN_SQL = _counts(
    "table_name",
    [
        ("bronze_orders", s.BRONZE_ORDERS_SQL),
        ("bronze_order_items", s.BRONZE_ORDER_ITEMS_SQL),
        ("bronze_customers", s.BRONZE_CUSTOMERS_SQL),
        ("bronze_products", s.BRONZE_PRODUCTS_SQL),
        ("silver_orders", s.SILVER_ORDERS_SQL),
        ("silver_order_items", s.SILVER_ORDER_ITEMS_SQL),
        ("silver_customers", s.SILVER_CUSTOMERS_SQL),
        ("silver_products", s.SILVER_PRODUCTS_SQL),
        ("gold_monthly_revenue", m.GOLD_MONTHLY_REVENUE_SQL),
        ("gold_top_products", m.GOLD_TOP_PRODUCTS_SQL),
        ("gold_customer_clv", m.GOLD_CUSTOMER_CLV_SQL),
    ],
)

PUBLISH_VIEWS_SQL = _counts(
    "view_name",
    [
        ("vw_monthly_revenue", m.VW_MONTHLY_REVENUE_SQL),
        ("vw_top_products", m.VW_TOP_PRODUCTS_SQL),
        ("vw_clv_summary", m.VW_CLV_SUMMARY_SQL),
        ("vw_kpi_summary", m.VW_KPI_SUMMARY_SQL),
    ],
)

_GOLD = [
    ("monthly_revenue", m.GOLD_MONTHLY_REVENUE_SQL),
    ("top_products", m.GOLD_TOP_PRODUCTS_SQL),
    ("customer_clv", m.GOLD_CUSTOMER_CLV_SQL),
]

COMPACT_GOLD_TABLES_SQL = _counts("table_name", _GOLD)

CLUSTER_GOLD_TABLES_SQL = (
    f"SELECT table_name, row_count, CAST(0 AS BIGINT) AS overlapping_files "
    f"FROM ({_counts('table_name', _GOLD)})"
)

MONTHLY_REVENUE_FOR_YEAR_SQL = (
    f"SELECT * FROM ({m.GOLD_MONTHLY_REVENUE_SQL}) WHERE order_year = '2023'"
)
