"""Run the jobs in `stallwise.streaming` until all available data in a folder is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import (
    EXTRACT_LINES,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
)
from stallwise.sources.scratch import resolve_output_folder
from stallwise.streaming.base import read_stream
from stallwise.streaming.loading import StreamingOrderItems
from stallwise.streaming.orders import (
    StreamingLateAlerts,
    StreamingOrderStatus,
    StreamingPaymentMatching,
)
from stallwise.streaming.sales import (
    StreamingCustomerSegments,
    StreamingHourlyOrders,
    StreamingMonthlyKpi,
)


def stream_load_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and deduplicate order item extracts as they arrive."""
    table = StreamingOrderItems(spark, resolve_output_folder(spark, output_dir))
    return table.catch_up(read_stream(spark, data_dir, EXTRACT_LINES))


def stream_monthly_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly delivered order counts, revenue and freight as order items arrive."""
    static_tables = Marketplace.from_folder(spark, data_dir)
    table = StreamingMonthlyKpi(
        spark, resolve_output_folder(spark, output_dir), static_tables
    )
    return table.catch_up(read_stream(spark, data_dir, ITEMS))


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming orders per hourly window and state."""
    static_tables = Marketplace.from_folder(spark, data_dir)
    table = StreamingHourlyOrders(
        spark, resolve_output_folder(spark, output_dir), static_tables
    )
    return table.catch_up(read_stream(spark, data_dir, ORDERS))


def stream_customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's order count, spend and segment as orders arrive."""
    static_tables = Marketplace.from_folder(spark, data_dir)
    table = StreamingCustomerSegments(
        spark, resolve_output_folder(spark, output_dir), static_tables
    )
    return table.catch_up(read_stream(spark, data_dir, ORDERS))


def stream_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the order status breakdown as order updates arrive."""
    table = StreamingOrderStatus(spark, resolve_output_folder(spark, output_dir))
    return table.catch_up(read_stream(spark, data_dir, ORDER_UPDATES))


def stream_late_delivery_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of orders that were delivered late or are overdue."""
    table = StreamingLateAlerts(spark, resolve_output_folder(spark, output_dir))
    return table.catch_up(read_stream(spark, data_dir, ORDER_UPDATES))


def stream_payment_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming payments to orders, regardless of which arrives first."""
    table = StreamingPaymentMatching(spark, resolve_output_folder(spark, output_dir))
    orders, payments = (
        read_stream(spark, data_dir, spec) for spec in (ORDERS, PAYMENTS)
    )
    return table.catch_up(orders, payments)
