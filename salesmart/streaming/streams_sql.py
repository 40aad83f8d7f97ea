"""DuckDB SQL stating what is returned by the watermarked daily arrival count."""

from salesmart.functions.sql_fragments import iso_date

_AMOUNT = (
    "(CASE WHEN regexp_full_match(regexp_replace(total_amount, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN round(TRY_CAST(regexp_replace(total_amount, "
    "'^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)), 2) END)"
)

STREAM_DAILY_ARRIVALS_WATERMARKED_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT source_file, landed_at, {iso_date('order_date')} AS d, {_AMOUNT} AS a
    FROM raw_orders WHERE order_id IS NOT NULL
  ) WHERE d IS NOT NULL
), f AS (
  SELECT source_file, landed_at, max(d) AS newest FROM v GROUP BY source_file, landed_at
), m AS (
  SELECT source_file, CAST(max(newest) OVER (ORDER BY landed_at, source_file
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAY AS DATE) AS mark
  FROM f
)
SELECT d AS order_date, count(*) AS rows, CAST(sum(a) AS DOUBLE) AS amount
FROM v JOIN m USING (source_file) WHERE mark IS NULL OR d >= mark GROUP BY d"""
