"""Publish the standard set of reports and dashboard views in one run."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.plans.concurrency import run_concurrently
from stallwise.reports import (
    customers,
    dashboards,
    delivery,
    freight,
    payments,
    regions,
    sales,
    sellers,
)
from stallwise.reports.base import JoinedMarketplace
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.scratch import cached
from stallwise.sources.tables import BatchTable

Report = Callable[[Marketplace], DataFrame]

# Each is published under the name of its function.
STANDARD_REPORTS: tuple[Report, ...] = (
    payments.high_value_orders,
    payments.payment_methods,
    payments.card_installments,
    sales.overview_kpis,
    sales.order_status_breakdown,
    sales.weekday_pattern,
    sales.hourly_distribution,
    sales.monthly_revenue,
    sales.running_revenue,
    sales.revenue_moving_average,
    sales.revenue_mom_growth,
    sellers.top_sellers,
    sellers.seller_segments,
    sellers.seller_rank_by_state,
    regions.customers_by_state,
    regions.clv_by_state,
    customers.repeat_purchase,
    freight.freight_ratio,
    delivery.late_by_state,
    delivery.monthly_delivery,
    delivery.delivery_stats,
)


def _report_table(spark: SparkSession, output_dir: str, name: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/reports/{name}")


def publish_reports(
    market: Marketplace, output_dir: str, database: str | None = None
) -> DataFrame:
    """Write a new edition of every standard report, define the views, and count the rows of each.

    An edition replaces the one before only once it is complete, so a stopped run can be repeated.
    With a catalog `database`, the reports can also be selected there by name, from any session.
    Orders are joined once for all; the session's views go on reading that scratch table.
    """
    spark = market.orders.sparkSession
    market = JoinedMarketplace(market)

    def run(report: Report) -> tuple[str, DataFrame]:
        table = _report_table(spark, output_dir, report.__name__)
        written = table.publish(report(market))
        if database:
            table.register_latest(f"{database}.{report.__name__}")
        return report.__name__, written

    # Six reports start from these two summaries, and Spark finds them in the cache by their plans.
    with cached(sales.monthly_totals(market)), cached(sellers.seller_totals(market)):
        results = dict(run_concurrently(spark, run, STANDARD_REPORTS))
    for view, report in dashboards.VIEWS.items():
        results[f"{report.__name__}_view"] = dashboards.register_view(market, view)

    counts = (
        rows.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, rows in results.items()
    )
    return reduce(DataFrame.unionByName, counts)


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The latest complete edition of a published report."""
    return _report_table(spark, output_dir, name).latest()
