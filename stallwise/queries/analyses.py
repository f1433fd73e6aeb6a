"""Run the analyses in `stallwise.reports` on a folder of tables, with default settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallwise.reports import (
    audits,
    customers,
    dashboards,
    delivery,
    estimates,
    freight,
    payments,
    products,
    regions,
    sales,
    sellers,
)
from stallwise.sources.marketplace import Marketplace


def _make_folder_query(
    report: Callable[..., DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(Marketplace.from_folder(spark, data_dir))

    query.__name__ = query.__qualname__ = report.__name__
    query.__doc__ = report.__doc__
    return query


overview_kpis = _make_folder_query(sales.overview_kpis)
order_status_breakdown = _make_folder_query(sales.order_status_breakdown)
monthly_revenue = _make_folder_query(sales.monthly_revenue)
weekday_pattern = _make_folder_query(sales.weekday_pattern)
hourly_distribution = _make_folder_query(sales.hourly_distribution)
running_revenue = _make_folder_query(sales.running_revenue)
revenue_moving_average = _make_folder_query(sales.revenue_moving_average)
revenue_mom_growth = _make_folder_query(sales.revenue_mom_growth)
daily_revenue_surges = _make_folder_query(sales.daily_revenue_surges)
revenue_growth_drivers = _make_folder_query(sales.revenue_growth_drivers)

customers_by_state = _make_folder_query(regions.customers_by_state)
customers_by_state_all = _make_folder_query(regions.customers_by_state_all)
clv_by_state = _make_folder_query(regions.clv_by_state)
state_concentration = _make_folder_query(regions.state_concentration)
peak_hours_by_state = _make_folder_query(regions.peak_hours_by_state)
top_cities_per_state = _make_folder_query(regions.top_cities_per_state)

repeat_purchase = _make_folder_query(customers.repeat_purchase)
repurchase_intervals = _make_folder_query(customers.repurchase_intervals)
cohort_retention = _make_folder_query(customers.cohort_retention)
cohort_lifetime_value = _make_folder_query(customers.cohort_lifetime_value)
new_and_returning_revenue = _make_folder_query(customers.new_and_returning_revenue)
repeat_rate_by_first_delivery = _make_folder_query(
    customers.repeat_rate_by_first_delivery
)
customer_rfm_scores = _make_folder_query(customers.customer_rfm_scores)
customer_segment_migration = _make_folder_query(customers.customer_segment_migration)

top_sellers = _make_folder_query(sellers.top_sellers)
seller_segments = _make_folder_query(sellers.seller_segments)
seller_rank_by_state = _make_folder_query(sellers.seller_rank_by_state)
seller_share_by_state = _make_folder_query(sellers.seller_share_by_state)
top_sellers_per_state = _make_folder_query(sellers.top_sellers_per_state)
seller_monthly_growth = _make_folder_query(sellers.seller_monthly_growth)
seller_scorecard = _make_folder_query(sellers.seller_scorecard)

delivery_stats = _make_folder_query(delivery.delivery_stats)
delivery_percentiles = _make_folder_query(delivery.delivery_percentiles)
late_by_state = _make_folder_query(delivery.late_by_state)
monthly_delivery = _make_folder_query(delivery.monthly_delivery)
fulfilment_stage_times = _make_folder_query(delivery.fulfilment_stage_times)
delivery_promise_by_state = _make_folder_query(delivery.delivery_promise_by_state)
daily_open_orders = _make_folder_query(delivery.daily_open_orders)

payment_methods = _make_folder_query(payments.payment_methods)
payment_method_share = _make_folder_query(payments.payment_method_share)
card_installments = _make_folder_query(payments.card_installments)
installment_schedule = _make_folder_query(payments.installment_schedule)
high_value_orders = _make_folder_query(payments.high_value_orders)
high_value_orders_interpolated = _make_folder_query(
    payments.high_value_orders_interpolated
)

freight_share = _make_folder_query(freight.freight_share)
freight_ratio = _make_folder_query(freight.freight_ratio)
freight_quartiles = _make_folder_query(freight.freight_quartiles)
free_shipping_impact = _make_folder_query(freight.free_shipping_impact)
free_shipping_thresholds = _make_folder_query(freight.free_shipping_thresholds)

basket_size = _make_folder_query(products.basket_size)
product_revenue_pareto = _make_folder_query(products.product_revenue_pareto)
frequently_bought_together = _make_folder_query(products.frequently_bought_together)
frequent_bundles = _make_folder_query(products.frequent_bundles)
product_families = _make_folder_query(products.product_families)
product_centrality = _make_folder_query(products.product_centrality)

monthly_kpi_by_order = _make_folder_query(dashboards.monthly_kpi_by_order)
revenue_by_month_and_state = _make_folder_query(dashboards.revenue_by_month_and_state)

duplicate_key_audit = _make_folder_query(audits.duplicate_key_audit)
relationship_audit = _make_folder_query(audits.relationship_audit)
order_timeline_audit = _make_folder_query(audits.order_timeline_audit)
payment_reconciliation = _make_folder_query(audits.payment_reconciliation)

approx_rolling_customers = _make_folder_query(estimates.approx_rolling_customers)
approx_delivery_percentiles = _make_folder_query(estimates.approx_delivery_percentiles)
approx_order_value_thresholds = _make_folder_query(
    estimates.approx_order_value_thresholds
)
approx_best_selling_products = _make_folder_query(
    estimates.approx_best_selling_products
)


def monthly_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard view `vw_monthly_kpi` and select from it."""
    return dashboards.register_view(
        Marketplace.from_folder(spark, data_dir), "vw_monthly_kpi"
    )


def customer_segments_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the dashboard view `vw_customer_segments` and select from it."""
    return dashboards.register_view(
        Marketplace.from_folder(spark, data_dir), "vw_customer_segments"
    )
