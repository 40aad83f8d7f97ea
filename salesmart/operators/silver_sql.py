"""DuckDB SQL stating what is returned by the bronze and silver jobs, over the landing
tables registered as views under their names (raw_orders, raw_order_items,
raw_customers, raw_products). The logical clock is the latest landing."""

from salesmart.functions.sql_fragments import integer, iso_date, money, utc, utc_date


def _bronze(table: str, payload: str, name: str) -> str:
    return (
        f"SELECT {payload}, {utc('landed_at')} AS _ingestion_timestamp, "
        f"source_file AS _source_file, '{name}' AS _source_name FROM {table}"
    )


BRONZE_ORDERS_SQL = _bronze(
    "raw_orders",
    "order_id, customer_id, product_id, order_date, total_amount, status, quantity",
    "orders",
)
BRONZE_ORDER_ITEMS_SQL = _bronze("raw_order_items", "order_id, product_id, quantity", "order_items")
BRONZE_CUSTOMERS_SQL = _bronze(
    "raw_customers", "customer_id, email, full_name, phone, country_code", "customers"
)
BRONZE_PRODUCTS_SQL = _bronze(
    "raw_products", "product_id, product_name, category, price, attributes, tags", "products"
)


RUN_TIME = utc("now()")


def silver_orders_sql(where: str = "TRUE") -> str:
    """Clean orders over the landing rows that satisfy ``where``."""
    return f"""
WITH b AS (
  SELECT * FROM ({BRONZE_ORDERS_SQL}) WHERE {where}
), v AS (
  SELECT * FROM b
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_date IS NOT NULL AND total_amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    _ingestion_timestamp DESC, _source_file DESC, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, order_date DESC NULLS LAST, total_amount DESC NULLS LAST,
    status DESC NULLS LAST, quantity DESC NULLS LAST) = 1
), p AS (
  SELECT order_id, customer_id, product_id, {iso_date('order_date')} AS order_date,
    {money('total_amount')} AS total_amount, upper(trim(status, ' ')) AS status,
    {integer('quantity')} AS quantity,
    _ingestion_timestamp, _source_file, _source_name
  FROM v
)
SELECT order_id, customer_id, product_id, order_date, total_amount, status, quantity,
  strftime(order_date, '%Y') AS order_year, strftime(order_date, '%m') AS order_month,
  CAST(date_diff('day', order_date, {utc_date('now()')}) AS INTEGER)
    AS days_since_order,
  coalesce(total_amount > 1000, false) AS is_high_value,
  _ingestion_timestamp, _source_file, _source_name,
  {RUN_TIME} AS _silver_timestamp
FROM p"""


SILVER_ORDERS_SQL = silver_orders_sql()

SILVER_ORDERS_AS_OF_SQL = silver_orders_sql(
    "_ingestion_timestamp <= TIMESTAMP '2024-06-30 23:59:59'"
)

_VALUES = ("customer_id", "product_id", "order_date", "total_amount", "status", "quantity")
_DIFFERING = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(_VALUES))
SILVER_ORDERS_CHANGES_SQL = f"""
WITH b AS ({SILVER_ORDERS_AS_OF_SQL}),
a AS ({silver_orders_sql("_ingestion_timestamp <= TIMESTAMP '2024-09-30 23:59:59'")}),
c AS (
  SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'insert' ELSE 'update' END AS change,
    {", ".join(f"a.{c}" for c in _VALUES)},
    CASE WHEN b.order_id IS NOT NULL THEN {{{", ".join(f"'{c}': b.{c}" for c in _VALUES)}}} END AS previous,
    CASE WHEN b.order_id IS NOT NULL THEN list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM a LEFT JOIN b ON a.order_id = b.order_id
)
SELECT * FROM c WHERE change = 'insert' OR len(changed_columns) > 0"""

SILVER_CUSTOMERS_SQL = f"""
WITH v AS (
  SELECT * FROM ({BRONZE_CUSTOMERS_SQL})
  WHERE customer_id IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
    _ingestion_timestamp DESC, _source_file DESC, email DESC NULLS LAST,
    full_name DESC NULLS LAST, phone DESC NULLS LAST, country_code DESC NULLS LAST) = 1
)
SELECT customer_id, lower(trim(email, ' ')) AS email, trim(full_name, ' ') AS full_name,
  regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
  upper(trim(coalesce(country_code, 'IN'), ' ')) AS country_code,
  _ingestion_timestamp, _source_file, _source_name,
  {RUN_TIME} AS _silver_timestamp
FROM v"""

SILVER_PRODUCTS_SQL = f"""
WITH v AS (
  SELECT * FROM ({BRONZE_PRODUCTS_SQL})
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    _ingestion_timestamp DESC, _source_file DESC, product_name DESC NULLS LAST,
    category DESC NULLS LAST, price DESC NULLS LAST, attributes DESC NULLS LAST,
    tags DESC NULLS LAST) = 1
), p AS (
  SELECT product_id, trim(product_name, ' ') AS product_name,
    upper(trim(category, ' ')) AS category, {money('price')} AS price,
    attributes, tags, _ingestion_timestamp, _source_file, _source_name
  FROM v
)
SELECT product_id, product_name, category, price,
  CASE WHEN price < 500 THEN 'BUDGET' WHEN price < 2000 THEN 'MID' ELSE 'PREMIUM' END AS price_tier,
  attributes, tags, _ingestion_timestamp, _source_file, _source_name,
  {RUN_TIME} AS _silver_timestamp
FROM p"""

SILVER_ORDER_ITEMS_SQL = f"""
WITH v AS (
  SELECT * FROM ({BRONZE_ORDER_ITEMS_SQL})
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), newest AS (
  SELECT order_id, max(_ingestion_timestamp) AS ts FROM v GROUP BY order_id
), newest_file AS (
  SELECT v.order_id, max(v._source_file) AS f FROM v JOIN newest n
    ON v.order_id = n.order_id AND v._ingestion_timestamp = n.ts GROUP BY v.order_id
)
SELECT v.order_id, v.product_id, {integer('v.quantity')} AS quantity,
  v._ingestion_timestamp, v._source_file,
  {RUN_TIME} AS _silver_timestamp
FROM v JOIN newest n ON v.order_id = n.order_id AND v._ingestion_timestamp = n.ts
JOIN newest_file nf ON v.order_id = nf.order_id AND v._source_file = nf.f"""

SILVER_ORDERS_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id, product_id, order_date, total_amount, status, quantity,
    source_file, landed_at,
    CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR total_amount IS NULL
           THEN 'missing_required'
         WHEN {iso_date('order_date')} IS NULL THEN 'bad_date'
         WHEN {money('total_amount')} IS NULL THEN 'bad_amount' END AS reason
  FROM raw_orders
) WHERE reason IS NOT NULL"""
