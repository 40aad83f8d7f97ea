"""DuckDB SQL stating what is returned by the type-2 histories."""

from salesmart.functions.sql_fragments import money
from salesmart.operators.silver_sql import (
    BRONZE_CUSTOMERS_SQL,
    BRONZE_ORDERS_SQL,
    BRONZE_PRODUCTS_SQL,
)


def _periods(src: str, key: str, attrs: list[str]) -> str:
    same = " AND ".join(
        f"{a} IS NOT DISTINCT FROM lag({a}) OVER (PARTITION BY {key} ORDER BY ts)" for a in attrs
    )
    cols = ", ".join(attrs)
    return f"""
SELECT {key}, {cols}, ts AS valid_from,
  lead(ts) OVER (PARTITION BY {key} ORDER BY ts) AS valid_to,
  lead(ts) OVER (PARTITION BY {key} ORDER BY ts) IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts) = 1 AS first, {same} AS same
  FROM ({src})
) WHERE first OR NOT same"""


CUSTOMER_HISTORY_SQL = _periods(
    f"""
  SELECT customer_id, lower(trim(email, ' ')) AS email, trim(full_name, ' ') AS full_name,
    regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
    upper(trim(coalesce(country_code, 'IN'), ' ')) AS country_code, _ingestion_timestamp AS ts
  FROM ({BRONZE_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, _ingestion_timestamp ORDER BY
    _source_file DESC, email DESC NULLS LAST, full_name DESC NULLS LAST, phone DESC NULLS LAST,
    country_code DESC NULLS LAST) = 1""",
    "customer_id",
    ["email", "full_name", "phone", "country_code"],
)

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT product_id, price,
  CASE WHEN price < 500 THEN 'BUDGET' WHEN price < 2000 THEN 'MID' ELSE 'PREMIUM' END AS price_tier,
  valid_from, valid_to, is_current
FROM ({_periods(f'''
  SELECT product_id, {money('price')} AS price, _ingestion_timestamp AS ts
  FROM ({BRONZE_PRODUCTS_SQL})
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, _ingestion_timestamp ORDER BY
    _source_file DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    attributes DESC NULLS LAST, tags DESC NULLS LAST) = 1''', "product_id", ["price"])})"""

ORDER_STATUS_HISTORY_SQL = f"""
SELECT order_id, status, lag(status) OVER (PARTITION BY order_id ORDER BY valid_from) AS previous_status,
  valid_from AS status_from, valid_to AS status_to
FROM ({_periods(f'''
  SELECT order_id, upper(trim(status, ' ')) AS status, _ingestion_timestamp AS ts
  FROM ({BRONZE_ORDERS_SQL})
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND total_amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, _ingestion_timestamp ORDER BY
    _source_file DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
    order_date DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    quantity DESC NULLS LAST) = 1''', "order_id", ["status"])})"""

