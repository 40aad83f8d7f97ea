"""Gold marts: the star-schema lines and the three stored aggregates.

Each mart joins only the tables it needs. The silver tables are unique on
their keys, so a left join on a key never changes the number of lines, and a
join whose columns are unused can be left out without changing any result.
Customer and product attributes are joined after aggregating, on one row per
key, instead of being carried through the shuffle as grouping columns.

Joins are declared without hints. With adaptive execution Spark broadcasts a
side only when its measured size at run time is under the broadcast limit, and
splits a join partition that a hot key (a customer with a large share of the
orders, a best-selling product) makes much larger than the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (
    at_least_tiers,
    exact_sum,
    money_mean,
)
from salesmart.functions.tiers import CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS
from salesmart.session import as_timestamp_col

ORDER_FIELDS = ("order_id", "customer_id", "order_date", "total_amount", "status", "order_year", "order_month")
CUSTOMER_FIELDS = ("customer_id", "full_name", "email", "country_code")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price", "price_tier")

ENRICHED_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "customer_id",
    "order_date",
    "total_amount",
    "status",
    "order_year",
    "order_month",
    "full_name",
    "email",
    "country_code",
    "product_name",
    "category",
    "price",
    "price_tier",
)


def lines_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's fields (NULL when the order is unknown).
    The line owns product_id and quantity."""
    return items.select("order_id", "product_id", "quantity").join(
        orders.select(*ORDER_FIELDS), "order_id", "left"
    )


def enriched_order_lines(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """One wide row per clean order line, repeats included: the line, its
    order, the order's customer and the line's product, each NULL when there
    is no match. Orders without lines do not appear.

    Customers are attached to orders before the lines join them, so the line
    table, the largest, is shuffled by order only, never by customer; a
    customer with a large share of the orders skews the smaller order join."""
    orders_with_customers = orders.select(*ORDER_FIELDS).join(
        customers.select(*CUSTOMER_FIELDS), "customer_id", "left"
    )
    return (
        items.select("order_id", "product_id", "quantity")
        .join(orders_with_customers, "order_id", "left")
        .join(products.select(*PRODUCT_FIELDS), "product_id", "left")
        .select(*ENRICHED_COLUMNS)
    )


def _monthly(df: DataFrame, run_ts) -> DataFrame:
    return (
        df.groupBy("order_year", "order_month")
        .agg(
            exact_sum("total_amount").alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_mean("total_amount").alias("avg_order_value"),
            F.max("total_amount").alias("max_order_value"),
        )
        .withColumn("_gold_timestamp", as_timestamp_col(run_ts))
        .transform(sort_months)
    )


def sort_months(df: DataFrame) -> DataFrame:
    """Sort a table with one row per month by year then month, NULL first.
    Its size is bounded by the calendar, so one partition holds it; this
    avoids the sampling pass a range-partitioned sort would run."""
    return df.repartition(1).sortWithinPartitions(
        F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month")
    )


def monthly_revenue(
    items: DataFrame, orders: DataFrame, run_ts=None, grain: str = "line"
) -> DataFrame:
    """Monthly revenue. At ``grain='line'`` each line carries its order's
    amount, so an order with n lines counts n times and one without lines
    not at all, as the historical dashboards count; lines without an order
    or a valid date form the NULL month. ``grain='order'`` counts each order
    once and is the one to report."""
    if grain == "order":
        return monthly_revenue_order_grain(orders, run_ts)
    if grain != "line":
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    return _monthly(lines_with_orders(items, orders), run_ts)


def monthly_revenue_order_grain(orders: DataFrame, run_ts=None) -> DataFrame:
    """Monthly revenue with each order counted once, lines or not."""
    return _monthly(orders, run_ts)


def line_totals(items: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Per key of the lines: units (sum of non-NULL quantity, NULL if none)
    and distinct orders. Lines are reduced before they meet any product
    attribute, so a best-selling product is aggregated map-side and never
    enters a join as a hot key."""
    return items.groupBy(*keys).agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count_distinct("order_id").alias("order_count"),
    )


def priced(totals: DataFrame, products: DataFrame, attrs: Sequence[str] = ()) -> DataFrame:
    """Line totals per product with catalogue revenue: the price is one value
    per product, so the sum over lines of quantity x price is exactly price x
    units (NULL when either is)."""
    revenue = (F.col("units_sold").cast("decimal(18,0)") * F.col("price").cast("decimal(38,2)")).cast(
        "double"
    )
    cols = list(dict.fromkeys(["product_id", "price", *attrs]))
    return totals.join(products.select(*cols), "product_id", "left").withColumn(
        "product_revenue", revenue
    )


def top_products(items: DataFrame, products: DataFrame, k: int = 50, run_ts=None) -> DataFrame:
    """Products ranked globally by catalogue revenue, descending, NULL last;
    equal revenues share a rank and the next one skips. Keeps rank <= k, so
    ties at k may give more than k rows. The filter sits directly on the rank,
    so Spark cuts each partition to its top k before the single-task window."""
    sales = priced(line_totals(items), products, ("product_name", "category", "price_tier"))
    ranked = sales.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("product_revenue")))
    ).where(F.col("revenue_rank") <= k)
    return ranked.select(
        "product_id",
        "product_name",
        "category",
        "price_tier",
        "units_sold",
        "product_revenue",
        "order_count",
        "revenue_rank",
        as_timestamp_col(run_ts).alias("_gold_timestamp"),
    )


def _clv(
    per_order_rows: DataFrame,
    customers: DataFrame,
    segments: Sequence[float],
    labels: Sequence[str],
    run_ts,
) -> DataFrame:
    agg = per_order_rows.groupBy("customer_id").agg(
        F.round(F.sum(F.col("total_amount").cast("decimal(38,2)")), 2)
        .cast("double")
        .alias("lifetime_value"),
        F.count("order_id").alias("total_orders"),
        money_mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.join(customers.select(*CUSTOMER_FIELDS), "customer_id", "left").select(
        "customer_id",
        "full_name",
        "email",
        "country_code",
        "lifetime_value",
        "total_orders",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        at_least_tiers("lifetime_value", segments, labels).alias("clv_segment"),
        as_timestamp_col(run_ts).alias("_gold_timestamp"),
    )


def customer_clv(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    segments: Sequence[float] = CLV_SEGMENT_BOUNDS,
    labels: Sequence[str] = CLV_SEGMENT_LABELS,
    run_ts=None,
    grain: str = "line",
) -> DataFrame:
    """Customer lifetime value, historical rather than predicted. At
    ``grain='line'`` an order with n lines counts n times, lines without an
    order form the NULL customer and customers without lines are absent;
    ``grain='order'`` counts each order once, lines or not."""
    if grain == "order":
        return customer_clv_order_grain(orders, customers, segments, labels, run_ts)
    if grain != "line":
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    return _clv(lines_with_orders(items, orders), customers, segments, labels, run_ts)


def customer_clv_order_grain(
    orders: DataFrame,
    customers: DataFrame,
    segments: Sequence[float] = CLV_SEGMENT_BOUNDS,
    labels: Sequence[str] = CLV_SEGMENT_LABELS,
    run_ts=None,
) -> DataFrame:
    """Customer lifetime value with each order counted once, lines or not."""
    return _clv(orders, customers, segments, labels, run_ts)
