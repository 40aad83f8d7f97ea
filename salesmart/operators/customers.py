"""Customer analyses over clean orders and customers.

Per-customer work is always reduced before it is windowed: a window
partitioned by customer only sees one row per month or per order day of that
customer, so a customer with a large share of all orders does not become one
huge task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import at_least_tiers, money_sum_or_zero
from salesmart.functions.money import CENTS
from salesmart.functions.tiers import CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS
from salesmart.operators.ranking import value_positions, with_rank
from salesmart.session import as_date_col, storage_root


def dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order; for each later
    month, how many of the cohort ordered again."""
    active = dated(orders).select(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).distinct()
    per_customer = Window.partitionBy("customer_id")
    active = active.withColumn("cohort_month", F.min("month").over(per_customer)).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    grid = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm(orders: DataFrame, as_of=None, scores: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1..``scores``
    scores: 1 + floor(scores x (rank - 1) / customers), rank 1 being best
    (most recent, most orders, most money), ties sharing the lowest rank."""
    storage_root(orders.sparkSession)
    # Each rank reads the per-customer table again (a quantile pass and the
    # rank itself); checkpointing it keeps those passes off the order history.
    per = (
        dated(orders)
        .groupBy("customer_id")
        .agg(
            F.datediff(as_date_col(as_of), F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum_or_zero("total_amount").alias("monetary"),
        )
        .checkpoint()
    )
    n = per.agg(F.count(F.lit(1))).scalar()
    ranked = with_rank(per, "recency_days", "_r")
    ranked = with_rank(ranked, "frequency", "_f", descending=True)
    ranked = with_rank(ranked, "monetary", "_m", descending=True)

    def score(r):
        return (F.floor(F.lit(scores) * (F.col(r) - 1) / n) + 1).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def new_vs_returning_by_month(orders: DataFrame) -> DataFrame:
    """Each month's customers and revenue split into first-time buyers (the
    month of their first order) and returning ones."""
    per_month = dated(orders).groupBy("customer_id", "order_year", "order_month").agg(
        F.sum(F.col("total_amount").cast(CENTS)).alias("revenue")
    )
    first = F.min(F.concat("order_year", "order_month")).over(Window.partitionBy("customer_id"))
    flagged = per_month.withColumn(
        "is_new", F.concat("order_year", "order_month") == first
    )
    zero = F.lit(0).cast(CENTS)
    return flagged.groupBy("order_year", "order_month").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero)
        .cast("double")
        .alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero)
        .cast("double")
        .alias("returning_revenue"),
    )


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per customer over dated orders: last date, orders and value."""
    return dated(orders).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        money_sum_or_zero("total_amount").alias("lifetime_value"),
    )


def lapsed_customers(
    orders: DataFrame, customers: DataFrame, as_of=None, lapse_days: int = 180
) -> DataFrame:
    """Customers whose latest order is more than ``lapse_days`` before
    ``as_of``, with their email, order count and value."""
    stats = customer_order_stats(orders).withColumn(
        "days_since_last", F.datediff(as_date_col(as_of), F.col("last_order_date"))
    )
    return (
        stats.where(F.col("days_since_last") > lapse_days)
        .join(customers.select("customer_id", "email"), "customer_id", "left")
        .select("customer_id", "email", "last_order_date", "days_since_last", "orders", "lifetime_value")
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean customers that no clean order names (an anti join)."""
    buyers = orders.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "email", "full_name", "country_code"
    )


def country_customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer country: customers, buyers, their orders and revenue.
    Orders are reduced to one row per customer before the join."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("total_amount").cast(CENTS)).alias("revenue"),
    )
    joined = customers.select("customer_id", "country_code").join(per_customer, "customer_id", "left")
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast(CENTS)).cast("double").alias("revenue"),
    )


def top_customers(clv: DataFrame, n: int = 100) -> DataFrame:
    """Customers ranked by lifetime value, ties sharing a rank; rank <= n."""
    ranked = clv.where(F.col("lifetime_value").isNotNull()).withColumn(
        "customer_rank", F.rank().over(Window.orderBy(F.desc("lifetime_value")))
    )
    return ranked.where(F.col("customer_rank") <= n).select(
        "customer_id", "full_name", "country_code", "lifetime_value", "total_orders", "customer_rank"
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Days between a customer's consecutive dated orders: mean and largest
    gap, for customers with at least two dated orders. Orders are first
    reduced to order days, so each customer's window is bounded by the days
    in the calendar rather than by the number of orders."""
    days = dated(orders).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    gap = F.datediff(
        F.col("order_date"),
        F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")),
    )
    per = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"),
    )
    return per.where(F.col("orders") >= 2).select(
        "customer_id",
        "orders",
        (F.datediff("last", "first") / (F.col("orders") - 1)).alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def customer_revenue_concentration(clv: DataFrame, shares=(0.01, 0.10)) -> DataFrame:
    """Share of revenue brought by the top 1% and top 10% of customers
    (ceil of the share of customers), computed exactly from value
    positions, without a global sort of all customers."""
    storage_root(clv.sparkSession)
    values = clv.where(F.col("lifetime_value").isNotNull()).select("customer_id", "lifetime_value").checkpoint()
    totals = values.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("lifetime_value").cast(CENTS)).alias("total"),
    )
    pos = value_positions(values, "lifetime_value", descending=True)
    n = totals.select("customers").scalar()
    tops = []
    for share in shares:
        k = F.ceil(F.lit(share) * n)
        taken = F.least(F.greatest(k - F.col("before"), F.lit(0)), F.col("rows"))
        tops.append(
            F.sum(F.col("lifetime_value").cast(CENTS) * taken.cast("decimal(20,0)")).alias(
                f"top_{round(share * 100)}"
            )
        )
    total = F.col("total").cast("double")

    def share_col(top_sum):
        return F.when(total != 0, F.coalesce(top_sum, F.lit(0)).cast("double") / total)

    return totals.select(
        "customers",
        total.alias("total_revenue"),
        share_col(pos.agg(tops[0]).scalar()).alias("top_1pct_share"),
        share_col(pos.agg(tops[1]).scalar()).alias("top_10pct_share"),
    )


def customer_segment_migration(
    orders: DataFrame,
    segments=None,
    labels=None,
    absent: str = "NONE",
) -> DataFrame:
    """How customers move between value segments from one calendar year to
    the next. A customer's segment in a year comes from the year's order
    value (each dated order once, every status); a customer without orders
    in a year is ``absent``. One row per (from_year, to_year, from_segment,
    to_segment) with the number of customers, for every customer ordering in
    either year. Orders are reduced to one row per customer and year before
    the years are paired."""
    segments = segments or CLV_SEGMENT_BOUNDS
    labels = labels or CLV_SEGMENT_LABELS
    yearly = dated(orders).groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.sum(F.col("total_amount").cast(CENTS)).alias("value")
    ).withColumn("segment", at_least_tiers("value", segments, labels))
    this = yearly.select("customer_id", F.col("year").alias("from_year"), F.col("segment").alias("from_segment"))
    nxt = yearly.select(
        "customer_id", (F.col("year") - 1).alias("from_year"), F.col("segment").alias("to_segment")
    )
    span = yearly.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    paired = this.join(nxt, ["customer_id", "from_year"], "full").where(
        (F.col("from_year") >= lo) & (F.col("from_year") < hi)
    )
    return paired.groupBy(
        "from_year",
        (F.col("from_year") + 1).alias("to_year"),
        F.coalesce("from_segment", F.lit(absent)).alias("from_segment"),
        F.coalesce("to_segment", F.lit(absent)).alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def segment_migration_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How customers of each country move between value segments from one
    calendar year to the next, and the value gained or lost. A year without
    orders has no segment and the value 0."""
    yearly = dated(orders).groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.coalesce(F.sum(F.col("total_amount").cast(CENTS)), F.lit(0)).alias("value")
    ).withColumn("segment", at_least_tiers("value", CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS))
    span = yearly.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    # Each year's value stands at the start of one pair of years and at the end of another.
    pairs = yearly.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.col("year").alias("from_year"), F.col("segment").alias("a"), F.col("value").alias("x"), F.lit(None).cast("string").alias("b"), F.lit(None).cast(CENTS).alias("y")),
                F.struct((F.col("year") - 1).alias("from_year"), F.lit(None).cast("string").alias("a"), F.lit(None).cast(CENTS).alias("x"), F.col("segment").alias("b"), F.col("value").alias("y")),
            )
        ).alias("p"),
    ).select("customer_id", "p.*")
    moves = (
        pairs.where(F.col("from_year").between(span.select("lo").scalar(), span.select("hi").scalar() - 1))
        .groupBy("customer_id", "from_year")
        .agg(*(F.max(c).alias(c) for c in ("a", "b", "x", "y")))
    )
    sums = moves.join(customers.select("customer_id", "country_code"), "customer_id", "left").groupBy(
        "country_code", F.format_string("%04d", "from_year").alias("from_year"), F.col("a").alias("from_segment"), F.col("b").alias("to_segment")
    ).agg(
        F.count("*").alias("customers"),
        F.coalesce(F.sum("x"), F.lit(0).cast(CENTS)).alias("x"),
        F.coalesce(F.sum("y"), F.lit(0).cast(CENTS)).alias("y"),
    )
    return sums.select(
        "country_code", "from_year", "from_segment", "to_segment", "customers",
        F.col("x").cast("double").alias("from_value"),
        F.col("y").cast("double").alias("to_value"),
        (F.col("y") - F.col("x")).cast("double").alias("value_change"),
    )


def unified_customers(clusters: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One record per person, that is per cluster of linked customer ids: the
    contact details that landed last, and the orders of all the ids."""
    details = ("email", "full_name", "phone", "country_code")
    per_customer = orders.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.sum(F.col("total_amount").cast(CENTS)).alias("value")
    )
    newest = F.min(F.struct((-F.unix_micros("_ingestion_timestamp")).alias("age"), "customer_id", *details))
    people = clusters.join(customers, "customer_id").join(per_customer, "customer_id", "left").groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        newest.alias("newest"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_orders"),
        F.sum("value").alias("value"),
    )
    return people.select(
        "cluster_id", "customer_ids", *(f"newest.{c}" for c in details), "total_orders",
        F.col("value").cast("double").alias("lifetime_value"),
        at_least_tiers("value", CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS).alias("clv_segment"),
    )
