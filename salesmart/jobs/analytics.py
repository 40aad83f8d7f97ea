"""Jobs of the customer, product and revenue analyses."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.inputs import Inputs
from salesmart.operators import active_customers as ac
from salesmart.operators import customers as cu
from salesmart.operators import identity
from salesmart.operators import marts
from salesmart.operators import products as pr
from salesmart.operators import reconcile as rc
from salesmart.operators import revenue as rv
from salesmart.operators import repurchase
from salesmart.operators.history import product_price_history
from salesmart.session import new_run_dir


def _order_grain_clv(inp: Inputs) -> DataFrame:
    return marts.customer_clv_order_grain(
        inp.orders, inp.customers, run_ts=inp.run_ts
    )


def _order_grain_monthly(inp: Inputs) -> DataFrame:
    return marts.monthly_revenue_order_grain(inp.orders, run_ts=inp.run_ts)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month still ordering in later months."""
    return cu.customer_cohort_retention(Inputs(spark, root).orders)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    inp = Inputs(spark, root)
    return cu.customer_rfm(inp.orders, as_of=inp.as_of)


def new_vs_returning_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's customers and revenue, first-time versus returning."""
    return cu.new_vs_returning_by_month(Inputs(spark, root).orders)


def lapsed_customers(spark: SparkSession, root: str, lapse_days: int = 180) -> DataFrame:
    """Customers whose last order is older than the lapse window."""
    inp = Inputs(spark, root)
    return cu.lapsed_customers(inp.orders, inp.customers, as_of=inp.as_of, lapse_days=lapse_days)


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers with no clean order."""
    inp = Inputs(spark, root)
    return cu.customers_without_orders(inp.customers, inp.orders)


def country_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, buyers, orders and revenue per country."""
    inp = Inputs(spark, root)
    return cu.country_customer_summary(inp.customers, inp.orders)


def top_customers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Customers by order revenue, top n with ties."""
    return cu.top_customers(_order_grain_clv(Inputs(spark, root)), n)


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest gap between a customer's orders."""
    return cu.customer_order_gaps(Inputs(spark, root).orders)


def customer_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of the top 1% and 10% of customers."""
    return cu.customer_revenue_concentration(_order_grain_clv(Inputs(spark, root)))


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Clean products on no clean line."""
    inp = Inputs(spark, root)
    return pr.products_never_sold(inp.products, inp.items)


def product_pair_cooccurrence(spark: SparkSession, root: str, min_orders: int = 10) -> DataFrame:
    """Orders holding each frequent pair of products."""
    return pr.product_pair_cooccurrence(Inputs(spark, root).items, min_orders)


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, catalogue revenue and orders per product and month."""
    inp = Inputs(spark, root)
    return pr.product_monthly_sales(inp.items, inp.orders, inp.products)


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Product count, price range and tiers per category."""
    return pr.category_price_stats(Inputs(spark, root).products)


def product_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Product names used by several product ids."""
    return pr.product_name_collisions(Inputs(spark, root).products)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders by number of lines, with mean value and units."""
    inp = Inputs(spark, root)
    return pr.basket_size_distribution(inp.orders, inp.items)


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue revenue, units and orders per category and month."""
    inp = Inputs(spark, root)
    return pr.revenue_by_category_month(inp.items, inp.orders, inp.products)


def top_products_per_category(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Products by catalogue revenue within each category, top n."""
    inp = Inputs(spark, root)
    return pr.top_products_per_category(inp.items, inp.products, n)


def price_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, units, revenue and orders per price tier."""
    inp = Inputs(spark, root)
    return pr.price_tier_summary(inp.items, inp.products)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, customers and high-value orders per order day."""
    return rv.daily_revenue(Inputs(spark, root).orders)


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Order revenue, orders and customers per country and month."""
    inp = Inputs(spark, root)
    return rv.revenue_by_country_month(inp.orders, inp.customers)


def status_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and order share per status and month."""
    return rv.status_mix_by_month(Inputs(spark, root).orders)


def monthly_revenue_rolling_3m(spark: SparkSession, root: str) -> DataFrame:
    """Trailing three-month revenue and order value."""
    return rv.monthly_revenue_rolling_3m(_order_grain_monthly(Inputs(spark, root)))


def revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue, all-time and year to date."""
    return rv.revenue_running_total(_order_grain_monthly(Inputs(spark, root)))


def year_over_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    return rv.year_over_year_revenue(_order_grain_monthly(Inputs(spark, root)))


def high_value_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """High-value orders and their share of orders and revenue per month."""
    return rv.high_value_share_by_month(Inputs(spark, root).orders)


def approx_monthly_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying customers per month from a sketch."""
    return rv.approx_monthly_unique_customers(Inputs(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per month."""
    return rv.approx_order_value_quantiles(Inputs(spark, root).orders)


def approx_clv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of customer lifetime value."""
    return rv.approx_clv_quantiles(_order_grain_clv(Inputs(spark, root)))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders with no clean line."""
    inp = Inputs(spark, root)
    return rc.orders_without_lines(inp.orders, inp.items)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines whose order or product is missing."""
    inp = Inputs(spark, root)
    return rc.orphan_order_lines(inp.items, inp.orders, inp.products)


def order_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's total against its lines at catalogue price."""
    inp = Inputs(spark, root)
    return rc.order_line_reconciliation(inp.orders, inp.items, inp.products)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked through shared emails or phones."""
    return identity.customer_identity_clusters(Inputs(spark, root).customers)


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between value segments year to year."""
    return cu.customer_segment_migration(Inputs(spark, root).orders)


def returns_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of each product's units on returned or cancelled orders."""
    inp = Inputs(spark, root)
    return pr.returns_rate_by_product(inp.items, inp.orders)


def customer_segment_migration_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Moves between yearly value segments per country, with the value gained or lost."""
    inp = Inputs(spark, root)
    return cu.segment_migration_by_country(inp.orders, inp.customers)


def unified_customers(spark: SparkSession, root: str) -> DataFrame:
    """One record per person over all their customer ids."""
    inp = Inputs(spark, root)
    return cu.unified_customers(identity.customer_identity_clusters(inp.customers), inp.customers, inp.orders)


def product_revenue_at_sale_price(spark: SparkSession, root: str) -> DataFrame:
    """Product revenue at the prices of the order days and at today's."""
    inp = Inputs(spark, root)
    return pr.product_revenue_at_sale_price(inp.items, inp.orders, product_price_history(inp.bronze("products")))


def repeat_purchase_interval_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Median days between repeat purchases per category."""
    inp = Inputs(spark, root)
    return pr.repeat_purchase_interval_by_category(inp.orders, inp.items, inp.products)


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as known at each month's close, and as restated since."""
    return rv.month_close_restatement(Inputs(spark, root).bronze("orders"))


def repurchase_scores(spark: SparkSession, root: str, as_of: str = "2024-10-01", horizon_days: int = repurchase.HORIZON_DAYS) -> DataFrame:
    """How likely each customer was, on a past day, to buy again soon, and whether they did."""
    return repurchase.repurchase_scores(Inputs(spark, root).orders, as_of, horizon_days)


def active_customers_by_span(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Different customers in the last 3, 6 and 12 months of every month, from summaries stored in
    ``dest``, a new folder unless given."""
    dest = dest or new_run_dir(spark, "monthly-customers")
    return ac.active_customers_by_span(ac.store_summaries(Inputs(spark, root).orders, dest))
