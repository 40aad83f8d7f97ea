"""Type-2 histories: one row per period during which a record's values held.

Versions are found per key and landing time first (one delivery per landing
time, chosen as silver chooses), so a key's window holds at most one row per
landing time however many rows were sent. Consecutive deliveries with equal
values (NULL equal to NULL) merge into one period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import below_tiers, normalize_code, parse_money
from salesmart.functions.tiers import PRICE_TIER_BOUNDS, PRICE_TIER_LABELS
from salesmart.operators.dedup import latest_per_key, version_ordering
from salesmart.operators.silver import (
    CUSTOMER_REQUIRED,
    ORDER_REQUIRED,
    PRODUCT_REQUIRED,
    clean_customers,
    require_fields,
)


def periods(
    versions: DataFrame, key: str, attrs: Sequence[str], ts: str = "_ingestion_timestamp"
) -> DataFrame:
    """Collapse per-landing versions into periods: a new period starts when
    any attribute differs from the previous landing's (NULL-safe).
    Adds valid_from, valid_to (next period's start, NULL for the last) and
    is_current."""
    by_time = Window.partitionBy(key).orderBy(ts)
    same = None
    for a in attrs:
        term = F.col(a).eqNullSafe(F.lag(a).over(by_time))
        same = term if same is None else same & term
    starts = versions.withColumn("_first", F.row_number().over(by_time) == 1).withColumn(
        "_same", same
    ).where(F.col("_first") | ~F.col("_same"))
    nxt = F.lead(ts).over(by_time)
    return starts.select(
        key,
        *attrs,
        F.col(ts).alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _per_landing(df: DataFrame, key: str, payload_rest: Sequence[str]) -> DataFrame:
    ordering = version_ordering(payload_rest, load_order=("_source_file",))
    return latest_per_key(df, [key, "_ingestion_timestamp"], ordering)


CUSTOMER_ATTRS = ("email", "full_name", "phone", "country_code")


def customer_versions(bronze: DataFrame, default_country: str = "IN") -> DataFrame:
    """One normalised version per customer and landing time:
    (customer_id, email, full_name, phone, country_code, _ingestion_timestamp)."""
    valid = require_fields(bronze, CUSTOMER_REQUIRED)
    chosen = _per_landing(valid, "customer_id", CUSTOMER_ATTRS)
    return clean_customers(chosen, default_country).select(
        "customer_id", *CUSTOMER_ATTRS, "_ingestion_timestamp"
    )


def customer_history(bronze: DataFrame, default_country: str = "IN") -> DataFrame:
    """Periods of each customer's normalised contact details."""
    return periods(customer_versions(bronze, default_country), "customer_id", CUSTOMER_ATTRS)


def price_versions(bronze: DataFrame) -> DataFrame:
    """One parsed price per product and landing time: (product_id, price, _ingestion_timestamp)."""
    valid = require_fields(bronze, PRODUCT_REQUIRED)
    chosen = _per_landing(
        valid, "product_id", ("product_name", "category", "price", "attributes", "tags")
    )
    return chosen.select("product_id", parse_money("price").alias("price"), "_ingestion_timestamp")


def product_price_history(
    bronze: DataFrame,
    tiers: Sequence[float] = PRICE_TIER_BOUNDS,
    labels: Sequence[str] = PRICE_TIER_LABELS,
) -> DataFrame:
    """Periods of each product's list price, with its price tier."""
    return periods(price_versions(bronze), "product_id", ("price",)).select(
        "product_id",
        "price",
        below_tiers("price", tiers, labels).alias("price_tier"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def order_status_history(bronze: DataFrame) -> DataFrame:
    """Each order's status periods across deliveries, with the status before."""
    valid = require_fields(bronze, ORDER_REQUIRED)
    rest = ("customer_id", "product_id", "order_date", "total_amount", "status", "quantity")
    chosen = _per_landing(valid, "order_id", rest)
    statuses = chosen.select("order_id", normalize_code("status").alias("status"), "_ingestion_timestamp")
    p = periods(statuses, "order_id", ("status",))
    prev = F.lag("status").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return p.select(
        "order_id",
        "status",
        prev.alias("previous_status"),
        F.col("valid_from").alias("status_from"),
        F.col("valid_to").alias("status_to"),
    )
