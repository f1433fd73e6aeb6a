"""Aggregate tables and views for dashboards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero, ratio, total
from stallwise.functions.orders import delivery_seconds, is_late, purchase_month
from stallwise.functions.segments import CUSTOMER_TIERS, Tier, assign_segment
from stallwise.functions.times import seconds_to_days, rounded_days
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_STATE,
    customer_payments,
    delivered_sales,
    mean_price,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace


def monthly_kpi(market: Marketplace) -> DataFrame:
    """Compute monthly order, `customer_id`, revenue, freight and delivery KPIs for delivered orders.

    Averages and `late_orders` are weighted by line item, so a three-item order counts three times.
    """
    line_count = F.col("lines")
    duration = delivery_seconds()
    lines_with_duration = F.sum(F.when(duration.isNotNull(), line_count))
    return (
        delivered_sales(market)
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            total("price_sum").alias("gross_revenue"),
            total("freight_sum").alias("total_freight"),
            mean_price().alias("avg_order_value"),
            rounded_days(F.sum(duration * line_count), lines_with_duration).alias(
                "avg_delivery_days"
            ),
            or_zero(F.sum(F.when(is_late(), line_count))).alias("late_orders"),
        )
    )


def monthly_kpi_by_order(market: Marketplace) -> DataFrame:
    """Compute unrounded monthly KPIs, counting each delivered order and unique customer once."""
    duration = delivery_seconds()
    return (
        join_customers(delivered_sales(market), market, "left")
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_people"),
            total("price_sum").alias("gross_revenue"),
            ratio(F.sum("price_sum"), F.count("*")).alias("revenue_per_order"),
            seconds_to_days(ratio(F.sum(duration), F.count(duration))).alias(
                "avg_delivery_days"
            ),
            F.count_if(is_late()).alias("late_orders"),
        )
    )


def revenue_by_month_and_state(market: Marketplace) -> DataFrame:
    """Build a month-by-state cube of delivered orders, unique customers, revenue and freight.

    `grain` identifies each row's grouping set, since month and state can also be null in the data.
    """
    sales = join_customers(delivered_sales(market), market, "left").select(
        "*", purchase_month()
    )
    grain = F.get(
        F.lit(["month_state", "month", "state", "total"]), F.grouping_id().cast("int")
    )
    sales_cube = sales.cube("month", CUSTOMER_STATE).agg(
        grain.alias("grain"),
        F.count("*").alias("total_orders"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        total("price_sum").alias("total_revenue"),
        total("freight_sum").alias("total_freight"),
    )
    # A cube over empty input has no rows, but dashboards always expect a grand total row.
    empty_total = sales.sparkSession.sql("SELECT 'total' AS grain")
    return (
        sales_cube.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "month", CUSTOMER_STATE)
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("total_orders", "unique_customers")
            ),
            *(total(name).alias(name) for name in ("total_revenue", "total_freight")),
        )
    )


def customer_totals(market: Marketplace) -> DataFrame:
    """Return order count, spend and last purchase by customer and state for delivered, paid orders."""
    return (
        customer_payments(market)
        .groupBy(CUSTOMER_UNIQUE_ID, CUSTOMER_STATE)
        .agg(
            F.sum("orders").alias("total_orders"),
            total("total_payment").alias("total_spent"),
            F.max("last").alias("last_purchase"),
        )
    )


def customer_segments(
    market: Marketplace, tiers: tuple[Tier, ...] = CUSTOMER_TIERS
) -> DataFrame:
    """Add a segment to `customer_totals`; a customer in multiple states has one row per state."""
    segment = assign_segment("total_orders", "total_spent", tiers)
    return customer_totals(market).withColumn("customer_segment", segment)


VIEWS: dict[str, Callable[[Marketplace], DataFrame]] = {
    "vw_monthly_kpi": monthly_kpi,
    "vw_customer_segments": customer_segments,
}


def register_view(market: Marketplace, view_name: str) -> DataFrame:
    """Create or replace one of `VIEWS` as a temporary view and return it as a DataFrame."""
    df = VIEWS[view_name](market)
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def summarize_views(spark: SparkSession, database: str) -> DataFrame:
    """Summarize row counts, orders and amounts in a database's two views, by month and by segment."""

    def summarize_view(view_name: str, label_col: str, amount_col: str) -> DataFrame:
        return (
            spark.table(f"{database}.{view_name}")
            .groupBy(
                F.lit(view_name).alias("view_name"), F.col(label_col).alias("label")
            )
            .agg(
                F.count("*").alias("view_rows"),
                F.sum("total_orders").alias("total_orders"),
                total(amount_col).alias("total_amount"),
            )
        )

    monthly_summary = summarize_view("vw_monthly_kpi", "month", "gross_revenue")
    return monthly_summary.union(
        summarize_view("vw_customer_segments", "customer_segment", "total_spent")
    )
