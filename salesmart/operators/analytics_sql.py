"""DuckDB SQL stating what is returned by the customer, product, revenue and
reconciliation analyses, composed from the silver DuckDB queries."""

from salesmart.functions.sql_fragments import (
    exact_sum,
    growth,
    iso_date,
    mean,
    money,
    ratio_cents,
    sum_of_products,
    sum_or_zero,
    utc,
    utc_date,
)
from salesmart.operators.history_sql import PRODUCT_PRICE_HISTORY_SQL
from salesmart.operators.marts_sql import (
    ENRICHED_CTE,
    GOLD_CUSTOMER_CLV_ORDER_GRAIN_SQL,
    GOLD_MONTHLY_REVENUE_ORDER_GRAIN_SQL,
    SILVER_CTES,
)

AS_OF = utc_date("now()")
DATED = "(SELECT * FROM silver_orders WHERE order_date IS NOT NULL)"

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {SILVER_CTES},
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM {DATED} d),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM a),
g AS (
  SELECT CAST(cohort_month AS DATE) AS cohort_month,
    CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(*) AS active_customers
  FROM c GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers,
  max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
  active_customers / max(CASE WHEN months_since = 0 THEN active_customers END)
    OVER (PARTITION BY cohort_month) AS retention
FROM g"""

CUSTOMER_RFM_SQL = f"""
WITH {SILVER_CTES},
p AS (
  SELECT customer_id, CAST(date_diff('day', max(order_date), {AS_OF}) AS INTEGER) AS recency_days,
    count(*) AS frequency, {sum_or_zero('total_amount')} AS monetary
  FROM {DATED} d GROUP BY customer_id
), r AS (
  SELECT *, rank() OVER (ORDER BY recency_days) AS r1, rank() OVER (ORDER BY frequency DESC) AS f1,
    rank() OVER (ORDER BY monetary DESC) AS m1, count(*) OVER () AS n FROM p
)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(floor(5 * (r1 - 1) / n) + 1 AS INTEGER) AS r_score,
  CAST(floor(5 * (f1 - 1) / n) + 1 AS INTEGER) AS f_score,
  CAST(floor(5 * (m1 - 1) / n) + 1 AS INTEGER) AS m_score
FROM r"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""
WITH {SILVER_CTES},
f AS (SELECT customer_id, min(order_year || order_month) AS first_month FROM {DATED} d GROUP BY customer_id),
o AS (
  SELECT d.*, (d.order_year || d.order_month) = f.first_month AS is_new
  FROM {DATED} d JOIN f USING (customer_id)
)
SELECT order_year, order_month,
  count(DISTINCT CASE WHEN is_new THEN customer_id END) AS new_customers,
  count(DISTINCT CASE WHEN NOT is_new THEN customer_id END) AS returning_customers,
  {sum_or_zero('CASE WHEN is_new THEN total_amount END')} AS new_revenue,
  {sum_or_zero('CASE WHEN NOT is_new THEN total_amount END')} AS returning_revenue
FROM o GROUP BY order_year, order_month"""

LAPSED_CUSTOMERS_SQL = f"""
WITH {SILVER_CTES},
s AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders,
    {sum_or_zero('total_amount')} AS lifetime_value
  FROM {DATED} d GROUP BY customer_id
)
SELECT s.customer_id, c.email, s.last_order_date,
  CAST(date_diff('day', s.last_order_date, {AS_OF}) AS INTEGER) AS days_since_last,
  s.orders, s.lifetime_value
FROM s LEFT JOIN silver_customers c USING (customer_id)
WHERE date_diff('day', s.last_order_date, {AS_OF}) > 180"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
WITH {SILVER_CTES}
SELECT customer_id, email, full_name, country_code FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.customer_id = c.customer_id)"""

COUNTRY_CUSTOMER_SUMMARY_SQL = f"""
WITH {SILVER_CTES},
j AS (
  SELECT c.customer_id, c.country_code, o.order_id, o.total_amount
  FROM silver_customers c LEFT JOIN silver_orders o ON o.customer_id = c.customer_id
)
SELECT country_code, count(DISTINCT customer_id) AS customers,
  count(DISTINCT CASE WHEN order_id IS NOT NULL THEN customer_id END) AS buyers,
  count(order_id) AS orders, {sum_or_zero('total_amount')} AS revenue
FROM j GROUP BY country_code"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT customer_id, full_name, country_code, lifetime_value, total_orders,
    CAST(rank() OVER (ORDER BY lifetime_value DESC) AS INTEGER) AS customer_rank
  FROM ({GOLD_CUSTOMER_CLV_ORDER_GRAIN_SQL}) WHERE lifetime_value IS NOT NULL
) WHERE customer_rank <= 100"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH {SILVER_CTES},
g AS (
  SELECT customer_id, order_date,
    date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM {DATED} d
)
SELECT customer_id, count(*) AS orders,
  date_diff('day', min(order_date), max(order_date)) / (count(*) - 1) AS avg_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""
WITH c AS (
  SELECT lifetime_value AS v,
    row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS pos,
    count(*) OVER () AS n
  FROM ({GOLD_CUSTOMER_CLV_ORDER_GRAIN_SQL}) WHERE lifetime_value IS NOT NULL
), t AS (
  SELECT count(*) AS customers, sum(CAST(v AS DECIMAL(18,2))) AS total,
    sum(CASE WHEN pos <= ceil(0.01 * n) THEN CAST(v AS DECIMAL(18,2)) END) AS top1,
    sum(CASE WHEN pos <= ceil(0.10 * n) THEN CAST(v AS DECIMAL(18,2)) END) AS top10
  FROM c
)
SELECT customers, CAST(total AS DOUBLE) AS total_revenue,
  CASE WHEN CAST(total AS DOUBLE) <> 0 THEN CAST(coalesce(top1, 0) AS DOUBLE) / CAST(total AS DOUBLE) END
    AS top_1pct_share,
  CASE WHEN CAST(total AS DOUBLE) <> 0 THEN CAST(coalesce(top10, 0) AS DOUBLE) / CAST(total AS DOUBLE) END
    AS top_10pct_share
FROM t"""

PRODUCTS_NEVER_SOLD_SQL = f"""
WITH {SILVER_CTES}
SELECT product_id, product_name, category, price, price_tier FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.product_id = p.product_id)"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH {SILVER_CTES},
b AS (SELECT DISTINCT order_id, product_id FROM silver_order_items),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
  any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sa ON sa.product_id = x.product_id JOIN s sb ON sb.product_id = y.product_id
GROUP BY x.product_id, y.product_id HAVING count(*) >= 10"""

PRODUCT_MONTHLY_SALES_SQL = f"""
WITH {SILVER_CTES}, {ENRICHED_CTE}
SELECT product_id, order_year, order_month, CAST(sum(quantity) AS BIGINT) AS units,
  {sum_of_products('quantity', 'price')} AS line_revenue, count(DISTINCT order_id) AS orders
FROM enriched WHERE order_year IS NOT NULL GROUP BY ALL"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH {SILVER_CTES}
SELECT category, count(*) AS products, min(price) AS min_price, max(price) AS max_price,
  {mean('price')} AS avg_price,
  count(CASE WHEN price_tier = 'BUDGET' THEN 1 END) AS budget,
  count(CASE WHEN price_tier = 'MID' THEN 1 END) AS mid,
  count(CASE WHEN price_tier = 'PREMIUM' THEN 1 END) AS premium
FROM silver_products GROUP BY category"""

PRODUCT_NAME_COLLISIONS_SQL = f"""
WITH {SILVER_CTES}
SELECT lower(trim(product_name, ' ')) AS name_key, count(DISTINCT product_id) AS products,
  count(DISTINCT category) AS categories, min(price) AS min_price, max(price) AS max_price
FROM silver_products GROUP BY 1 HAVING count(DISTINCT product_id) >= 2"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTES},
l AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM silver_order_items GROUP BY order_id),
o AS (
  SELECT CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, l.units, s.total_amount
  FROM silver_orders s LEFT JOIN l USING (order_id)
)
SELECT lines, count(*) AS orders, {mean('total_amount')} AS avg_order_value,
  CAST(coalesce(sum(units), 0) AS BIGINT) AS units
FROM o GROUP BY lines"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {SILVER_CTES}, {ENRICHED_CTE}
SELECT order_year, order_month, category, CAST(sum(quantity) AS BIGINT) AS units,
  {sum_of_products('quantity', 'price')} AS line_revenue, count(DISTINCT order_id) AS orders
FROM enriched WHERE order_year IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {SILVER_CTES}, {ENRICHED_CTE},
s AS (
  SELECT category, product_id, any_value(product_name) AS product_name,
    CAST(sum(quantity) AS BIGINT) AS units_sold,
    {sum_of_products('quantity', 'price')} AS product_revenue,
    count(DISTINCT order_id) AS order_count
  FROM enriched WHERE category IS NOT NULL GROUP BY category, product_id
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY product_revenue DESC NULLS LAST) AS INTEGER)
    AS category_rank FROM s
) WHERE category_rank <= 10"""

PRICE_TIER_SUMMARY_SQL = f"""
WITH {SILVER_CTES}, {ENRICHED_CTE}
SELECT price_tier, count(DISTINCT product_id) AS products, CAST(sum(quantity) AS BIGINT) AS units,
  {sum_of_products('quantity', 'price')} AS line_revenue, count(DISTINCT order_id) AS orders
FROM enriched GROUP BY price_tier"""

DAILY_REVENUE_SQL = f"""
WITH {SILVER_CTES}
SELECT order_date, {exact_sum('total_amount')} AS revenue, count(*) AS orders,
  count(DISTINCT customer_id) AS customers,
  count(CASE WHEN is_high_value THEN 1 END) AS high_value_orders,
  {mean('total_amount')} AS avg_order_value
FROM {DATED} d GROUP BY order_date"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH {SILVER_CTES}
SELECT d.order_year, d.order_month, c.country_code, {exact_sum('d.total_amount')} AS revenue,
  count(*) AS orders, count(DISTINCT d.customer_id) AS customers
FROM {DATED} d LEFT JOIN silver_customers c USING (customer_id) GROUP BY ALL"""

STATUS_MIX_BY_MONTH_SQL = f"""
WITH {SILVER_CTES},
g AS (
  SELECT order_year, order_month, status, count(*) AS orders, {exact_sum('total_amount')} AS revenue
  FROM {DATED} d GROUP BY ALL
)
SELECT *, orders / sum(orders) OVER (PARTITION BY order_year, order_month) AS order_share FROM g"""

_MONTHS = f"""
m AS (
  SELECT *, CAST(order_year AS INTEGER) * 12 + CAST(order_month AS INTEGER) AS n
  FROM ({GOLD_MONTHLY_REVENUE_ORDER_GRAIN_SQL}) WHERE order_year IS NOT NULL
)"""

MONTHLY_REVENUE_ROLLING_3M_SQL = f"""
WITH {_MONTHS},
r AS (
  SELECT a.order_year, a.order_month, a.total_revenue,
    CAST(coalesce(sum(CAST(b.total_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) AS rolling_revenue,
    CAST(coalesce(sum(b.total_orders), 0) AS BIGINT) AS rolling_orders
  FROM m a JOIN m b ON b.n BETWEEN a.n - 2 AND a.n GROUP BY ALL
)
SELECT *, {ratio_cents('rolling_revenue', 'rolling_orders')} AS rolling_avg_order_value FROM r"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {_MONTHS}
SELECT order_year, order_month, total_revenue,
  CAST(sum(CAST(coalesce(total_revenue, 0) AS DECIMAL(18,2))) OVER (ORDER BY n) AS DOUBLE)
    AS cumulative_revenue,
  CAST(sum(CAST(coalesce(total_revenue, 0) AS DECIMAL(18,2))) OVER (PARTITION BY order_year ORDER BY n)
    AS DOUBLE) AS year_to_date_revenue
FROM m ORDER BY n"""

YEAR_OVER_YEAR_REVENUE_SQL = f"""
WITH {_MONTHS}
SELECT a.order_year, a.order_month, a.total_revenue, b.total_revenue AS prior_year_revenue,
  {growth('a.total_revenue', 'b.total_revenue')} AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.n = a.n - 12"""

HIGH_VALUE_SHARE_BY_MONTH_SQL = f"""
WITH {SILVER_CTES},
g AS (
  SELECT order_year, order_month, count(*) AS orders,
    count(CASE WHEN is_high_value THEN 1 END) AS high_value_orders,
    {sum_or_zero('CASE WHEN is_high_value THEN total_amount END')} AS high_value_revenue,
    {sum_or_zero('total_amount')} AS revenue
  FROM {DATED} d GROUP BY ALL
)
SELECT order_year, order_month, orders, high_value_orders, high_value_revenue,
  high_value_orders / orders AS order_share,
  CASE WHEN revenue <> 0 THEN high_value_revenue / revenue END AS revenue_share
FROM g"""

ORDERS_WITHOUT_LINES_SQL = f"""
WITH {SILVER_CTES}
SELECT order_id, customer_id, order_date, total_amount, status FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id)"""

ORPHAN_ORDER_LINES_SQL = f"""
WITH {SILVER_CTES},
j AS (
  SELECT i.order_id, i.product_id, i.quantity, i._source_file,
    o.order_id IS NULL AS no_order, p.product_id IS NULL AS no_product
  FROM silver_order_items i LEFT JOIN silver_orders o ON o.order_id = i.order_id
  LEFT JOIN silver_products p ON p.product_id = i.product_id
)
SELECT order_id, product_id, quantity, _source_file,
  CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'order' ELSE 'product' END AS missing
FROM j WHERE no_order OR no_product"""

ORDER_LINE_RECONCILIATION_SQL = f"""
WITH {SILVER_CTES},
l AS (
  SELECT i.order_id,
    sum(CASE WHEN i.quantity IS NOT NULL AND p.price IS NOT NULL
        THEN CAST(i.quantity AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,2)) END) AS lt,
    count(*) AS lines,
    count(CASE WHEN i.quantity IS NOT NULL AND p.price IS NOT NULL THEN 1 END) AS priced_lines
  FROM silver_order_items i LEFT JOIN silver_products p ON p.product_id = i.product_id
  GROUP BY i.order_id
)
SELECT o.order_id, o.total_amount, CAST(l.lt AS DOUBLE) AS line_total, l.lines, l.priced_lines,
  CAST(CAST(o.total_amount AS DECIMAL(18,2)) - l.lt AS DOUBLE) AS difference,
  CASE WHEN l.lt IS NULL OR o.total_amount IS NULL THEN 'unpriced'
       WHEN abs(CAST(o.total_amount AS DECIMAL(18,2)) - l.lt) <= 0.01 THEN 'match'
       ELSE 'mismatch' END AS verdict
FROM silver_orders o JOIN l USING (order_id)"""

CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
WITH {SILVER_CTES},
y AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year,
    sum(CAST(total_amount AS DECIMAL(18,2))) AS value
  FROM {DATED} d GROUP BY ALL
), s AS (
  SELECT customer_id, year,
    CASE WHEN value >= 10000 THEN 'PLATINUM' WHEN value >= 5000 THEN 'GOLD'
         WHEN value >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS segment
  FROM y
), b AS (SELECT min(year) AS lo, max(year) AS hi FROM s),
p AS (
  SELECT coalesce(a.year, n.year - 1) AS from_year, coalesce(a.segment, 'NONE') AS from_segment,
    coalesce(n.segment, 'NONE') AS to_segment
  FROM s a FULL JOIN s n ON n.customer_id = a.customer_id AND n.year = a.year + 1
)
SELECT from_year, from_year + 1 AS to_year, from_segment, to_segment, count(*) AS customers
FROM p, b WHERE from_year >= lo AND from_year < hi GROUP BY ALL"""

RETURNS_RATE_BY_PRODUCT_SQL = f"""
WITH {SILVER_CTES},
l AS (SELECT i.product_id, i.quantity, o.status FROM silver_order_items i JOIN silver_orders o USING (order_id)),
g AS (
  SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(CASE WHEN status = 'RETURNED' THEN quantity END), 0) AS BIGINT) AS returned_units,
    CAST(coalesce(sum(CASE WHEN status = 'CANCELLED' THEN quantity END), 0) AS BIGINT) AS cancelled_units
  FROM l GROUP BY product_id
)
SELECT *, CASE WHEN units <> 0 THEN (returned_units + cancelled_units) / units END AS return_rate FROM g"""

CUSTOMER_SEGMENT_MIGRATION_BY_COUNTRY_SQL = f"""
WITH {SILVER_CTES},
y AS (
  SELECT customer_id, year(order_date) AS year, coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS value
  FROM {DATED} d GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN value >= 10000 THEN 'PLATINUM' WHEN value >= 5000 THEN 'GOLD'
    WHEN value >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS segment FROM y
), p AS (
  SELECT coalesce(a.customer_id, n.customer_id) AS customer_id, coalesce(a.year, n.year - 1) AS from_year,
    a.segment AS from_segment, n.segment AS to_segment, coalesce(a.value, 0) AS x, coalesce(n.value, 0) AS z
  FROM s a FULL JOIN s n ON n.customer_id = a.customer_id AND n.year = a.year + 1
)
SELECT c.country_code, CAST(from_year AS VARCHAR) AS from_year, from_segment, to_segment, count(*) AS customers,
  CAST(sum(x) AS DOUBLE) AS from_value, CAST(sum(z) AS DOUBLE) AS to_value, CAST(sum(z) - sum(x) AS DOUBLE) AS value_change
FROM p LEFT JOIN silver_customers c USING (customer_id)
WHERE from_year >= (SELECT min(year) FROM s) AND from_year < (SELECT max(year) FROM s) GROUP BY ALL"""

PRODUCT_REVENUE_AT_SALE_PRICE_SQL = f"""
WITH {SILVER_CTES}, h AS ({PRODUCT_PRICE_HISTORY_SQL}),
l AS (SELECT i.product_id, i.quantity, o.order_date FROM silver_order_items i JOIN {DATED} o USING (order_id)),
d AS (
  SELECT k.product_id, k.order_date, h.price
  FROM (SELECT DISTINCT product_id, order_date FROM l) k JOIN h USING (product_id)
  QUALIFY row_number() OVER (PARTITION BY k.product_id, k.order_date ORDER BY
    CASE WHEN CAST(valid_from AS DATE) <= k.order_date THEN valid_from END DESC NULLS LAST, valid_from) = 1
), g AS (
  SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units,
    {sum_of_products('l.quantity', 'd.price')} AS revenue_at_sale_price,
    {sum_of_products('l.quantity', 'h.price')} AS revenue_at_current_price
  FROM l JOIN d ON d.product_id = l.product_id AND d.order_date = l.order_date
  JOIN h ON h.product_id = l.product_id AND h.is_current GROUP BY l.product_id
)
SELECT *, CAST(CAST(revenue_at_sale_price AS DECIMAL(18,2)) - CAST(revenue_at_current_price AS DECIMAL(18,2)) AS DOUBLE) AS difference
FROM g"""

REPEAT_PURCHASE_INTERVAL_BY_CATEGORY_SQL = f"""
WITH {SILVER_CTES},
b AS (
  SELECT DISTINCT p.category, o.customer_id, o.order_id, o.order_date
  FROM silver_order_items i JOIN silver_products p USING (product_id) JOIN {DATED} o USING (order_id)
  WHERE p.category IS NOT NULL
), g AS (
  SELECT category, customer_id,
    order_date - lag(order_date) OVER (PARTITION BY category, customer_id ORDER BY order_date) AS days FROM b
)
SELECT category, count(*) AS repeat_purchases, count(DISTINCT customer_id) AS repeat_customers, median(days) AS median_days
FROM g WHERE days IS NOT NULL GROUP BY category"""

# Every close chooses the versions afresh from the rows landed before it.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {SILVER_CTES},
v AS (
  SELECT *, {iso_date('order_date')} AS day, {money('total_amount')} AS amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
), m AS (SELECT DISTINCT date_trunc('month', day) AS month FROM v WHERE day IS NOT NULL),
w AS (
  SELECT m.month, v.day, v.amount FROM m JOIN v ON {utc('v.landed_at')} < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, v.order_id ORDER BY landed_at DESC, source_file DESC,
    customer_id DESC, product_id DESC NULLS LAST, order_date DESC, total_amount DESC, status DESC NULLS LAST,
    quantity DESC NULLS LAST) = 1
), c AS (
  SELECT month, {exact_sum('amount')} AS closed_revenue, count(*) AS closed_orders
  FROM w WHERE date_trunc('month', day) = month GROUP BY month
), f AS (
  SELECT date_trunc('month', order_date) AS month, {exact_sum('total_amount')} AS final_revenue, count(*) AS final_orders
  FROM {DATED} o GROUP BY ALL
)
SELECT strftime(month, '%Y') AS order_year, strftime(month, '%m') AS order_month, closed_revenue,
  coalesce(closed_orders, 0) AS closed_orders, final_revenue, coalesce(final_orders, 0) AS final_orders,
  CAST(CAST(coalesce(final_revenue, 0) AS DECIMAL(18,2)) - CAST(coalesce(closed_revenue, 0) AS DECIMAL(18,2)) AS DOUBLE) AS restated,
  {growth('coalesce(final_revenue, 0)', 'closed_revenue')} AS restated_pct
FROM c FULL JOIN f USING (month)"""
