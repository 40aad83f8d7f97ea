"""Silver: one clean row per business key, rebuilt from the bronze history.

Order of steps matters and is fixed: rows missing a required field are
dropped first, then one version per key is chosen, then values are parsed.
So a newer delivery that lacks a required field never hides the older valid
one, and a valid row with an unparseable date or amount is kept with NULL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    below_tiers,
    default_country,
    high_value_flag,
    normalize_code,
    normalize_email,
    normalize_phone,
    parse_int,
    parse_iso_date,
    parse_money,
    trim_spaces,
)
from salesmart.functions.tiers import HIGH_VALUE_AMOUNT, PRICE_TIER_BOUNDS, PRICE_TIER_LABELS
from salesmart.operators.dedup import latest_per_key, rows_of_newest_file, version_ordering
from salesmart.session import as_date_col, as_timestamp_col

ORDER_REQUIRED = ("order_id", "customer_id", "order_date", "total_amount")
CUSTOMER_REQUIRED = ("customer_id", "email")
PRODUCT_REQUIRED = ("product_id", "product_name", "price")
ORDER_ITEM_REQUIRED = ("order_id", "product_id")

AUDIT = ("_ingestion_timestamp", "_source_file", "_source_name")


def require_fields(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL; empty text is kept. Written
    as ``IS NOT NULL`` terms so the filter reaches the Parquet scan."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def clean_orders(df: DataFrame, as_of=None, high_value: float = HIGH_VALUE_AMOUNT) -> DataFrame:
    """Parse and derive the order columns of already-chosen versions."""
    as_of_col: Column = as_date_col(as_of)
    order_date = parse_iso_date("order_date")
    amount = parse_money("total_amount")
    return df.select(
        "order_id",
        "customer_id",
        "product_id",
        order_date.alias("order_date"),
        amount.alias("total_amount"),
        normalize_code("status").alias("status"),
        parse_int("quantity").alias("quantity"),
        *AUDIT,
    ).withColumns(
        {
            "order_year": F.date_format("order_date", "yyyy"),
            "order_month": F.date_format("order_date", "MM"),
            "days_since_order": F.datediff(as_of_col, F.col("order_date")),
            "is_high_value": high_value_flag("total_amount", high_value),
        }
    )


ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "total_amount",
    "status",
    "quantity",
    "order_year",
    "order_month",
    "days_since_order",
    "is_high_value",
    "_ingestion_timestamp",
    "_source_file",
    "_source_name",
)


def silver_orders(
    bronze: DataFrame, as_of=None, high_value: float = HIGH_VALUE_AMOUNT, run_ts=None
) -> DataFrame:
    """The clean order table: one row per order_id, its latest valid version.

    order_date is a date only for exact yyyy-MM-dd text naming a real day;
    total_amount is the text as a finite number rounded half away from zero
    to cents; status is trimmed and upper-cased; quantity is an int for
    sign-and-digits text. order_year/order_month are 'yyyy'/'MM' text,
    days_since_order counts days from the order to ``as_of``, and
    is_high_value is amount > ``high_value`` (false for NULL).
    """
    valid = require_fields(bronze, ORDER_REQUIRED)
    rest = ("customer_id", "product_id", "order_date", "total_amount", "status", "quantity")
    latest = latest_per_key(valid, "order_id", version_ordering(rest))
    return clean_orders(latest, as_of, high_value).select(
        *ORDER_COLUMNS, as_timestamp_col(run_ts).alias("_silver_timestamp")
    )


def clean_customers(df: DataFrame, default: str = "IN") -> DataFrame:
    return df.select(
        "customer_id",
        normalize_email("email").alias("email"),
        trim_spaces("full_name").alias("full_name"),
        normalize_phone("phone").alias("phone"),
        default_country("country_code", default).alias("country_code"),
        *AUDIT,
    )


def silver_customers(bronze: DataFrame, default_country: str = "IN", run_ts=None) -> DataFrame:
    """The clean customer table: one row per customer_id, latest version.

    Customers sharing a mailbox stay separate rows. email is trimmed and
    lower-cased, full_name loses outer spaces only, phone keeps digits and
    '+', and a missing country becomes ``default_country``.
    """
    valid = require_fields(bronze, CUSTOMER_REQUIRED)
    rest = ("email", "full_name", "phone", "country_code")
    latest = latest_per_key(valid, "customer_id", version_ordering(rest))
    return clean_customers(latest, default_country).select(
        "*", as_timestamp_col(run_ts).alias("_silver_timestamp")
    )


def clean_products(
    df: DataFrame,
    tiers: Sequence[float] = PRICE_TIER_BOUNDS,
    labels: Sequence[str] = PRICE_TIER_LABELS,
) -> DataFrame:
    price = parse_money("price")
    return df.select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        normalize_code("category").alias("category"),
        price.alias("price"),
        below_tiers(price, tiers, labels).alias("price_tier"),
        "attributes",
        "tags",
        *AUDIT,
    )


def silver_products(
    bronze: DataFrame,
    tiers: Sequence[float] = PRICE_TIER_BOUNDS,
    labels: Sequence[str] = PRICE_TIER_LABELS,
    run_ts=None,
) -> DataFrame:
    """The clean product table: one row per product_id, latest version, with
    trimmed name, upper-case category, price rounded half away from zero to
    cents (NULL when unparseable, row kept) and a price tier from the rounded
    price; a NULL price is the top tier. Nested attributes and tags pass
    through untouched."""
    valid = require_fields(bronze, PRODUCT_REQUIRED)
    ordering = version_ordering(("product_name", "category", "price", "attributes", "tags"))
    latest = latest_per_key(valid, "product_id", ordering)
    return clean_products(latest, tiers, labels).select(
        "*", as_timestamp_col(run_ts).alias("_silver_timestamp")
    )


def silver_order_items(bronze: DataFrame, run_ts=None) -> DataFrame:
    """The clean order line table: for each order, every line of its newest
    delivered file (a re-sent order replaces its lines). Lines have no key,
    so repeats within that file are all kept; quantity is an int for
    sign-and-digits text, else NULL."""
    valid = require_fields(bronze, ORDER_ITEM_REQUIRED)
    load_order = ("_ingestion_timestamp", "_source_file")
    if "_load" in bronze.columns:
        # A history that records separate loads: a file loaded twice counts
        # once, through its latest load.
        load_order += ("_load",)
    kept = rows_of_newest_file(valid, "order_id", load_order)
    return kept.select(
        "order_id",
        "product_id",
        parse_int("quantity").alias("quantity"),
        "_ingestion_timestamp",
        "_source_file",
        as_timestamp_col(run_ts).alias("_silver_timestamp"),
    )


def bronze_as_of(bronze: DataFrame, as_of_load) -> DataFrame:
    """The bronze history as it stood at a past load time (inclusive): a
    plain filter on the load time, which reaches the scan."""
    return bronze.where(F.col("_ingestion_timestamp") <= as_timestamp_col(as_of_load))


def silver_orders_as_of(
    bronze: DataFrame, as_of_load, as_of=None, high_value: float = HIGH_VALUE_AMOUNT, run_ts=None
) -> DataFrame:
    """Clean orders as they stood at a past load time: the bronze history cut
    at ``as_of_load`` (inclusive), then rebuilt exactly as ``silver_orders``.
    The cut is a plain filter on the load time, so it reaches the scan."""
    return silver_orders(bronze_as_of(bronze, as_of_load), as_of, high_value, run_ts)


def silver_orders_changes(bronze: DataFrame, from_load, to_load) -> DataFrame:
    """Clean orders that were added or got other values after ``from_load``, up to ``to_load``
    (inclusive), with the values before and after. Orders sent again with the same values are left
    out. What landed in between always wins over what was there, so only the orders that it names
    are looked up in the history."""
    values = ("customer_id", "product_id", "order_date", "total_amount", "status", "quantity")
    landed = F.col("_ingestion_timestamp")
    later = silver_orders(bronze_as_of(bronze, to_load).where(landed > as_timestamp_col(from_load))).select("order_id", *values)
    known = bronze_as_of(bronze, from_load).join(later.select("order_id"), "order_id", "left_semi")
    earlier = silver_orders(known).select("order_id", F.struct(*values).alias("previous"))
    is_new = F.col("previous").isNull()
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in sorted(values)])
    )
    return (
        later.join(earlier, "order_id", "left")
        .withColumn("changed_columns", F.when(~is_new, differing))
        .where(is_new | (F.size("changed_columns") > 0))
        .select("order_id", F.when(is_new, "insert").otherwise("update").alias("change"), *values, "previous", "changed_columns")
    )


def silver_orders_rejects(landed: DataFrame) -> DataFrame:
    """Every landed order row that fails a check, repeats and superseded
    versions included, with the first reason that applies:
    'missing_required', 'bad_date' or 'bad_amount'."""
    missing = None
    for c in ORDER_REQUIRED:
        term = F.col(c).isNull()
        missing = term if missing is None else missing | term
    reason = (
        F.when(missing, "missing_required")
        .when(parse_iso_date("order_date").isNull(), "bad_date")
        .when(parse_money("total_amount").isNull(), "bad_amount")
    )
    cols = [
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "total_amount",
        "status",
        "quantity",
        "source_file",
        "landed_at",
    ]
    return landed.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
