"""Revenue analyses over clean orders, each order counted once, and over the
order-grain monthly table. Calendar windows run on the monthly table, which
has one row per month, so their unpartitioned windows are small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import exact_sum, growth_pct, money_mean, money_sum_or_zero
from salesmart.functions.money import CENTS, ratio_to_cents
from salesmart.functions.parsing import parse_iso_date, parse_money, utc_date
from salesmart.operators.customers import dated
from salesmart.operators.dedup import latest_per_key, version_ordering
from salesmart.operators.silver import ORDER_REQUIRED, require_fields


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Revenue, orders, customers and high-value orders per order day."""
    return dated(orders).groupBy("order_date").agg(
        exact_sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.when(F.col("is_high_value"), 1)).alias("high_value_orders"),
        money_mean("total_amount").alias("avg_order_value"),
    )


def revenue_by_country_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order revenue, orders and customers per month and customer country;
    orders of unknown customers form the NULL country. Orders are first
    reduced to one row per customer and month, so a customer with a large
    share of the orders adds at most one row per month to the country join."""
    per_customer = dated(orders).groupBy("customer_id", "order_year", "order_month").agg(
        F.sum(F.col("total_amount").cast(CENTS)).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    joined = per_customer.join(
        customers.select("customer_id", "country_code"), "customer_id", "left"
    )
    return joined.groupBy("order_year", "order_month", "country_code").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
    )


def status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Orders and revenue per month and cleaned status, with each status's
    share of the month's orders."""
    grid = dated(orders).groupBy("order_year", "order_month", "status").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("total_amount").alias("revenue")
    )
    month_orders = F.sum("orders").over(Window.partitionBy("order_year", "order_month"))
    return grid.withColumn("order_share", F.col("orders") / month_orders)


def _dated_months(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("order_year").isNotNull()).withColumn(
        "_n", F.col("order_year").cast("int") * 12 + F.col("order_month").cast("int")
    )


def monthly_revenue_rolling_3m(monthly: DataFrame) -> DataFrame:
    """Trailing three-calendar-month revenue, orders and order value; a month
    with no row counts 0."""
    w = Window.orderBy("_n").rangeBetween(-2, 0)
    m = _dated_months(monthly)
    rolling_rev = F.coalesce(F.sum(F.col("total_revenue").cast(CENTS)).over(w), F.lit(0).cast(CENTS))
    return m.select(
        "order_year",
        "order_month",
        "total_revenue",
        rolling_rev.cast("double").alias("rolling_revenue"),
        F.coalesce(F.sum("total_orders").over(w), F.lit(0)).cast("long").alias("rolling_orders"),
    ).withColumn(
        "rolling_avg_order_value", ratio_to_cents("rolling_revenue", "rolling_orders")
    )


def revenue_running_total(monthly: DataFrame) -> DataFrame:
    """Cumulative revenue by month, all-time and within each year."""
    m = _dated_months(monthly)
    rev = F.coalesce(F.col("total_revenue").cast(CENTS), F.lit(0).cast(CENTS))
    upto = Window.orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy("order_year").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "order_year",
        "order_month",
        "total_revenue",
        F.sum(rev).over(upto).cast("double").alias("cumulative_revenue"),
        F.sum(rev).over(ytd).cast("double").alias("year_to_date_revenue"),
        "_n",
    ).orderBy("_n").drop("_n")


def year_over_year_revenue(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    m = _dated_months(monthly)
    prior = F.max("total_revenue").over(Window.orderBy("_n").rangeBetween(-12, -12))
    return m.select("order_year", "order_month", "total_revenue", prior.alias("prior_year_revenue")).withColumn(
        "yoy_growth_pct", growth_pct("total_revenue", "prior_year_revenue")
    )


def high_value_share_by_month(orders: DataFrame) -> DataFrame:
    """Per month: high-value orders and their share of orders and revenue."""
    hv = F.col("is_high_value")
    per = dated(orders).groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(hv, 1)).alias("high_value_orders"),
        money_sum_or_zero(F.when(hv, F.col("total_amount"))).alias("high_value_revenue"),
        money_sum_or_zero("total_amount").alias("_revenue"),
    )
    return per.select(
        "order_year",
        "order_month",
        "orders",
        "high_value_orders",
        "high_value_revenue",
        (F.col("high_value_orders") / F.col("orders")).alias("order_share"),
        F.when(F.col("_revenue") != 0, F.col("high_value_revenue") / F.col("_revenue")).alias(
            "revenue_share"
        ),
    )


def approx_monthly_unique_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month estimated with a HyperLogLog++ sketch
    (relative standard deviation ``rsd``), next to the exact order count.
    The sketch is merged across partitions instead of shuffling customer
    ids."""
    return dated(orders).groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


QUANTILE_ACCURACY = 10_000


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile order value per month from a
    mergeable quantile sketch; each value is an actual amount whose rank is
    within orders / ``accuracy`` of the exact one."""
    valid = dated(orders).where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select(
        "order_year",
        "order_month",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_clv_quantiles(clv: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles of customer lifetime value from a quantile sketch."""
    probs = [round(i / 10, 1) for i in range(1, 10)]
    values = clv.where(F.col("lifetime_value").isNotNull())
    agg = values.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("lifetime_value", probs, accuracy).alias("_q"),
    )
    return agg.select(
        "customers",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_q").alias("approx_value"))).alias("z"),
    ).select(
        F.col("z.quantile").alias("quantile"),
        "customers",
        F.col("z.approx_value").alias("approx_value"),
    )


def month_close_restatement(bronze: DataFrame) -> DataFrame:
    """Each month's order revenue as known when the month closed, at the first
    instant of the next one, and now. Every version of an order holds from its
    landing until the next one, so one pass finds the version in force at each
    close."""
    rest = ("customer_id", "product_id", "order_date", "total_amount", "status", "quantity")
    valid = require_fields(bronze, ORDER_REQUIRED)
    landed = latest_per_key(valid, ["order_id", "_ingestion_timestamp"], version_ordering(rest, load_order=("_source_file",)))
    until = F.lead("_ingestion_timestamp").over(Window.partitionBy("order_id").orderBy("_ingestion_timestamp"))
    versions = landed.select(
        parse_iso_date("order_date").alias("day"),
        parse_money("total_amount").alias("total_amount"),
        utc_date("_ingestion_timestamp").alias("since"),
        utc_date(until).alias("until"),
    ).where(F.col("day").isNotNull())
    next_month = F.add_months(F.trunc("day", "month"), 1)
    now = F.col("until").isNull()
    at_close = (F.col("since") < next_month) & (now | (F.col("until") >= next_month))
    months = versions.groupBy(
        F.date_format("day", "yyyy").alias("order_year"), F.date_format("day", "MM").alias("order_month")
    ).agg(
        exact_sum(F.when(at_close, F.col("total_amount"))).alias("closed_revenue"),
        F.count_if(at_close).alias("closed_orders"),
        exact_sum(F.when(now, F.col("total_amount"))).alias("final_revenue"),
        F.count_if(now).alias("final_orders"),
    ).where("closed_orders > 0 or final_orders > 0")
    final, closed = (F.coalesce(c, F.lit(0.0)) for c in ("final_revenue", "closed_revenue"))
    return months.withColumn("restated", (final.cast(CENTS) - closed.cast(CENTS)).cast("double")).withColumn(
        "restated_pct", growth_pct(final, "closed_revenue")
    )
