"""DuckDB SQL stating what is returned by the gold marts, the views and the KPIs,
composed from the silver DuckDB queries."""

from salesmart.functions.sql_fragments import exact_sum, growth, mean, sum_of_products
from salesmart.operators.silver_sql import (
    RUN_TIME,
    SILVER_CUSTOMERS_SQL,
    SILVER_ORDER_ITEMS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PRODUCTS_SQL,
)

SILVER_CTES = f"""
silver_orders AS ({SILVER_ORDERS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL})"""

ENRICHED_CTE = """
enriched AS (
  SELECT i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.total_amount,
    o.status, o.order_year, o.order_month, c.full_name, c.email, c.country_code,
    p.product_name, p.category, p.price, p.price_tier
  FROM silver_order_items i
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
  LEFT JOIN silver_products p ON i.product_id = p.product_id
)"""

ENRICHED_ORDER_LINES_SQL = f"WITH {SILVER_CTES}, {ENRICHED_CTE} SELECT * FROM enriched"


def _monthly(source: str, clock: str) -> str:
    return f"""
SELECT order_year, order_month,
  {exact_sum('total_amount')} AS total_revenue,
  count(order_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers,
  {mean('total_amount')} AS avg_order_value,
  max(total_amount) AS max_order_value,
  {clock} AS _gold_timestamp
FROM {source}
GROUP BY order_year, order_month
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"""


GOLD_MONTHLY_REVENUE_SQL = (
    f"WITH {SILVER_CTES}, {ENRICHED_CTE} {_monthly('enriched', RUN_TIME)}"
)
GOLD_MONTHLY_REVENUE_ORDER_GRAIN_SQL = (
    f"WITH {SILVER_CTES} {_monthly('silver_orders', RUN_TIME)}"
)

PRODUCT_SALES_CTE = f"""
product_sales AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
    {sum_of_products('quantity', 'price')} AS product_revenue,
    count(DISTINCT order_id) AS order_count
  FROM enriched GROUP BY product_id
)"""


def gold_top_products_sql(k: int = 50) -> str:
    return f"""
WITH {SILVER_CTES}, {ENRICHED_CTE}, {PRODUCT_SALES_CTE}
SELECT * FROM (
  SELECT s.product_id, p.product_name, p.category, p.price_tier, s.units_sold,
    s.product_revenue, s.order_count,
    CAST(rank() OVER (ORDER BY s.product_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    {RUN_TIME} AS _gold_timestamp
  FROM product_sales s LEFT JOIN silver_products p ON s.product_id = p.product_id
) WHERE revenue_rank <= {k}"""


GOLD_TOP_PRODUCTS_SQL = gold_top_products_sql()
PRODUCT_TOTALS_SQL = f"SELECT * EXCLUDE (revenue_rank) FROM ({gold_top_products_sql(1 << 62)})"


def _clv(source: str, clock: str) -> str:
    return f"""
SELECT a.customer_id, c.full_name, c.email, c.country_code, a.lifetime_value, a.total_orders,
  a.avg_order_value, a.first_order_date, a.last_order_date,
  CASE WHEN a.lifetime_value >= 10000 THEN 'PLATINUM' WHEN a.lifetime_value >= 5000 THEN 'GOLD'
       WHEN a.lifetime_value >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS clv_segment,
  {clock} AS _gold_timestamp
FROM (
  SELECT customer_id, {exact_sum('total_amount')} AS lifetime_value,
    count(order_id) AS total_orders, {mean('total_amount')} AS avg_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM {source} GROUP BY customer_id
) a LEFT JOIN silver_customers c ON a.customer_id = c.customer_id"""


GOLD_CUSTOMER_CLV_SQL = f"WITH {SILVER_CTES}, {ENRICHED_CTE} {_clv('enriched', RUN_TIME)}"
GOLD_CUSTOMER_CLV_ORDER_GRAIN_SQL = (
    f"WITH {SILVER_CTES} {_clv('silver_orders', RUN_TIME)}"
)

TOP_CATEGORY_SQL = f"""
WITH {SILVER_CTES}, {ENRICHED_CTE}
SELECT category, {sum_of_products('quantity', 'price')} AS category_revenue
FROM enriched WHERE category IS NOT NULL GROUP BY category
HAVING category_revenue IS NOT NULL
ORDER BY category_revenue DESC, category LIMIT 1"""

KPI_SUMMARY_EXACT_SQL = f"""
WITH {SILVER_CTES}
SELECT {exact_sum('total_amount')} AS total_revenue_all_time,
  count(*) AS total_orders_all_time,
  count(DISTINCT customer_id) AS total_unique_customers,
  {mean('total_amount')} AS overall_avg_order_value,
  max(total_amount) AS highest_single_order
FROM silver_orders"""

_MONTHLY_COLS = (
    "order_year, order_month, total_revenue, total_orders, unique_customers, "
    "avg_order_value, max_order_value"
)


def _vw_monthly(monthly_sql: str) -> str:
    return f"""
WITH m AS ({monthly_sql})
SELECT {_MONTHLY_COLS},
  {growth('total_revenue', 'lag(total_revenue) OVER w')} AS mom_revenue_growth_pct
FROM m
WINDOW w AS (ORDER BY order_year NULLS FIRST, order_month NULLS FIRST)
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"""


VW_MONTHLY_REVENUE_SQL = _vw_monthly(GOLD_MONTHLY_REVENUE_SQL)
VW_MONTHLY_REVENUE_ORDER_GRAIN_SQL = _vw_monthly(GOLD_MONTHLY_REVENUE_ORDER_GRAIN_SQL)

VW_MONTHLY_REVENUE_CALENDAR_SQL = f"""
WITH m AS ({GOLD_MONTHLY_REVENUE_SQL}),
k AS (SELECT *, CAST(order_year AS INTEGER) * 12 + CAST(order_month AS INTEGER) AS n FROM m)
SELECT k.order_year, k.order_month, k.total_revenue, k.total_orders, k.unique_customers,
  k.avg_order_value, k.max_order_value,
  {growth('k.total_revenue', 'p.total_revenue')} AS mom_revenue_growth_pct
FROM k LEFT JOIN k p ON p.n = k.n - 1
ORDER BY k.order_year NULLS FIRST, k.order_month NULLS FIRST"""

VW_TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, price_tier, units_sold, product_revenue,
  order_count, revenue_rank
FROM ({GOLD_TOP_PRODUCTS_SQL}) ORDER BY revenue_rank, product_id LIMIT 10"""

VW_CLV_SUMMARY_SQL = f"""
SELECT clv_segment, count(*) AS customer_count,
  {exact_sum('lifetime_value')} AS segment_total_revenue,
  {mean('lifetime_value')} AS avg_clv,
  CAST(sign(sum(total_orders)) * (abs(sum(total_orders)) // count(total_orders)) AS BIGINT)
    AS avg_orders_per_customer
FROM ({GOLD_CUSTOMER_CLV_SQL})
GROUP BY clv_segment ORDER BY avg_clv DESC NULLS LAST, clv_segment"""

VW_KPI_SUMMARY_SQL = f"""
SELECT {exact_sum('total_revenue')} AS total_revenue_all_time,
  CAST(sum(total_orders) AS BIGINT) AS total_orders_all_time,
  CAST(sum(unique_customers) AS BIGINT) AS total_unique_customers,
  {mean('avg_order_value')} AS overall_avg_order_value,
  max(max_order_value) AS highest_single_order
FROM ({GOLD_MONTHLY_REVENUE_SQL})"""

STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT order_year, order_month, total_revenue, total_orders, unique_customers, avg_order_value,
  max_order_value
FROM ({GOLD_MONTHLY_REVENUE_ORDER_GRAIN_SQL})
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"""
