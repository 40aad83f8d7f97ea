"""Running a DuckDB query in DuckDB and comparing it with a Spark job."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING_TABLES = ("raw_orders", "raw_order_items", "raw_customers", "raw_products")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


# The time of the run: both sides have one, but not the same.
STAMPS = ("_silver_timestamp", "_gold_timestamp")


def _row(columns, values):
    return tuple(v is not None if c in STAMPS else _norm(v) for c, v in zip(columns, values))


def spark_rows(df):
    return [_row(df.columns, r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [_row(rel.columns, r) for r in rel.fetchall()]


def assert_same(df, con, sql, ordered=False):
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
            f"extra {list(extra.items())[:3]}"
        )
