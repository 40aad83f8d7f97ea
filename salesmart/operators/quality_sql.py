"""DuckDB SQL stating what is returned by the feed quality reports."""

from salesmart.functions.sql_fragments import integer, iso_date, money, utc, utc_date


def _manifest(name: str, table: str, key: str, payload: str) -> str:
    return f"""
SELECT '{name}' AS source_name, source_file, {utc('max(landed_at)')} AS landed_at,
  count(*) AS rows, count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {payload} FROM {table} t2
              WHERE t2.source_file = t.source_file)) AS repeated_rows
FROM {table} t GROUP BY source_file"""


BRONZE_FILE_MANIFEST_SQL = " UNION ALL ".join(
    [
        _manifest(
            "orders",
            "raw_orders",
            "order_id",
            "order_id, customer_id, product_id, order_date, total_amount, status, quantity",
        ),
        _manifest("order_items", "raw_order_items", "order_id", "order_id, product_id, quantity"),
        _manifest(
            "customers",
            "raw_customers",
            "customer_id",
            "customer_id, email, full_name, phone, country_code",
        ),
        _manifest(
            "products",
            "raw_products",
            "product_id",
            "product_id, product_name, category, price, attributes, tags",
        ),
    ]
)

_ORDER_REST = "customer_id, product_id, order_date, total_amount, status, quantity"

BRONZE_DUPLICATE_REPORT_SQL = f"""
SELECT order_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {_ORDER_REST} FROM raw_orders r2 WHERE r2.order_id = r.order_id))
    AS versions,
  count(DISTINCT source_file) AS files,
  {utc('min(landed_at)')} AS first_landed_at, {utc('max(landed_at)')} AS last_landed_at,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ORDER_REST}, source_file FROM raw_orders r3
              WHERE r3.order_id = r.order_id)) AS exact_repeats
FROM raw_orders r WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (
  SELECT {utc_date('landed_at')} AS landing_date, {iso_date('order_date')} AS od FROM raw_orders
), l AS (SELECT landing_date, od, date_diff('day', od, landing_date) AS late FROM d)
SELECT landing_date, count(*) AS rows, count(od) AS dated_rows,
  count(CASE WHEN late > 7 THEN 1 END) AS late_rows,
  count(CASE WHEN late < 0 THEN 1 END) AS future_rows,
  CAST(max(late) AS INTEGER) AS max_lateness_days
FROM l GROUP BY landing_date"""

_CHECKS = {
    "order_date": iso_date,
    "total_amount": money,
    "price": money,
    "quantity": integer,
}


def _quality(name: str, table: str, columns: list[str], nested: tuple = ()) -> str:
    parts = []
    for c in columns:
        if c in nested:
            blank, bad = "0", "0"
        else:
            blank = f"count(CASE WHEN trim({c}, ' ') = '' THEN 1 END)"
            check = _CHECKS.get(c)
            bad = (
                f"count(CASE WHEN {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {check(c)} IS NULL THEN 1 END)"
                if check
                else "0"
            )
        parts.append(
            f"SELECT '{name}' AS source_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS null_rows, CAST({blank} AS BIGINT) AS blank_rows, "
            f"CAST({bad} AS BIGINT) AS bad_rows FROM {table}"
        )
    return " UNION ALL ".join(parts)


FEED_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    [
        _quality(
            "orders",
            "raw_orders",
            ["order_id", "customer_id", "product_id", "order_date", "total_amount", "status", "quantity"],
        ),
        _quality("order_items", "raw_order_items", ["order_id", "product_id", "quantity"]),
        _quality(
            "customers", "raw_customers", ["customer_id", "email", "full_name", "phone", "country_code"]
        ),
        _quality(
            "products",
            "raw_products",
            ["product_id", "product_name", "category", "price", "attributes", "tags"],
            nested=("attributes", "tags"),
        ),
    ]
)
