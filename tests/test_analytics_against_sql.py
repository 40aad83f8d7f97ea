"""Analyses and feed reports against their DuckDB queries."""

import pytest

from salesmart.jobs import analytics as a
from salesmart.jobs import quality as q
from salesmart.operators import analytics_sql as s
from salesmart.operators import quality_sql as qs
from tests.oracle import assert_same, duck

CASES = {
    "customer_cohort_retention": (a.customer_cohort_retention, s.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_rfm": (a.customer_rfm, s.CUSTOMER_RFM_SQL),
    "new_vs_returning_by_month": (a.new_vs_returning_by_month, s.NEW_VS_RETURNING_BY_MONTH_SQL),
    "lapsed_customers": (a.lapsed_customers, s.LAPSED_CUSTOMERS_SQL),
    "customers_without_orders": (a.customers_without_orders, s.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "country_customer_summary": (a.country_customer_summary, s.COUNTRY_CUSTOMER_SUMMARY_SQL),
    "top_customers": (a.top_customers, s.TOP_CUSTOMERS_SQL),
    "customer_order_gaps": (a.customer_order_gaps, s.CUSTOMER_ORDER_GAPS_SQL),
    "customer_revenue_concentration": (
        a.customer_revenue_concentration,
        s.CUSTOMER_REVENUE_CONCENTRATION_SQL,
    ),
    "products_never_sold": (a.products_never_sold, s.PRODUCTS_NEVER_SOLD_SQL),
    "product_pair_cooccurrence": (a.product_pair_cooccurrence, s.PRODUCT_PAIR_COOCCURRENCE_SQL),
    "product_monthly_sales": (a.product_monthly_sales, s.PRODUCT_MONTHLY_SALES_SQL),
    "category_price_stats": (a.category_price_stats, s.CATEGORY_PRICE_STATS_SQL),
    "product_name_collisions": (a.product_name_collisions, s.PRODUCT_NAME_COLLISIONS_SQL),
    "basket_size_distribution": (a.basket_size_distribution, s.BASKET_SIZE_DISTRIBUTION_SQL),
    "revenue_by_category_month": (a.revenue_by_category_month, s.REVENUE_BY_CATEGORY_MONTH_SQL),
    "top_products_per_category": (a.top_products_per_category, s.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "price_tier_summary": (a.price_tier_summary, s.PRICE_TIER_SUMMARY_SQL),
    "daily_revenue": (a.daily_revenue, s.DAILY_REVENUE_SQL),
    "revenue_by_country_month": (a.revenue_by_country_month, s.REVENUE_BY_COUNTRY_MONTH_SQL),
    "status_mix_by_month": (a.status_mix_by_month, s.STATUS_MIX_BY_MONTH_SQL),
    "monthly_revenue_rolling_3m": (a.monthly_revenue_rolling_3m, s.MONTHLY_REVENUE_ROLLING_3M_SQL),
    "revenue_running_total": (a.revenue_running_total, s.REVENUE_RUNNING_TOTAL_SQL),
    "year_over_year_revenue": (a.year_over_year_revenue, s.YEAR_OVER_YEAR_REVENUE_SQL),
    "high_value_share_by_month": (a.high_value_share_by_month, s.HIGH_VALUE_SHARE_BY_MONTH_SQL),
    "orders_without_lines": (a.orders_without_lines, s.ORDERS_WITHOUT_LINES_SQL),
    "orphan_order_lines": (a.orphan_order_lines, s.ORPHAN_ORDER_LINES_SQL),
    "order_line_reconciliation": (a.order_line_reconciliation, s.ORDER_LINE_RECONCILIATION_SQL),
    "bronze_file_manifest": (q.bronze_file_manifest, qs.BRONZE_FILE_MANIFEST_SQL),
    "bronze_duplicate_report": (q.bronze_duplicate_report, qs.BRONZE_DUPLICATE_REPORT_SQL),
    "late_arrival_profile": (q.late_arrival_profile, qs.LATE_ARRIVAL_PROFILE_SQL),
    "feed_quality_summary": (q.feed_quality_summary, qs.FEED_QUALITY_SUMMARY_SQL),
    "customer_segment_migration": (a.customer_segment_migration, s.CUSTOMER_SEGMENT_MIGRATION_SQL),
    "returns_rate_by_product": (a.returns_rate_by_product, s.RETURNS_RATE_BY_PRODUCT_SQL),
    "customer_segment_migration_by_country": (a.customer_segment_migration_by_country, s.CUSTOMER_SEGMENT_MIGRATION_BY_COUNTRY_SQL),
    "product_revenue_at_sale_price": (a.product_revenue_at_sale_price, s.PRODUCT_REVENUE_AT_SALE_PRICE_SQL),
    "repeat_purchase_interval_by_category": (a.repeat_purchase_interval_by_category, s.REPEAT_PURCHASE_INTERVAL_BY_CATEGORY_SQL),
    "month_close_restatement": (a.month_close_restatement, s.MONTH_CLOSE_RESTATEMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)
