"""Reports on delivery times, late delivery rates and the open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import ratio, rounded_percent
from stallwise.functions.orders import (
    delivery_seconds,
    is_unfulfilled,
    is_delivered,
    is_late,
    purchase_month,
)
from stallwise.functions.times import seconds_to_days, rounded_days, seconds_between
from stallwise.operators.percentiles import continuous_position, exact_percentiles
from stallwise.reports.base import (
    CUSTOMER_STATE,
    customer_orders,
    filter_dated_orders,
    delivered_orders,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)

# Fulfilment stages, mapped to their start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}
_MEDIAN_AND_P90 = {
    "median": continuous_position("0.5"),
    "p90": continuous_position("0.9"),
}


def deliveries(market: Marketplace) -> DataFrame:
    """Return delivered orders with a delivery timestamp; `wait` is purchase-to-delivery seconds."""
    return _with_delivery_time(market.orders)


def _with_delivery_time(orders: DataFrame) -> DataFrame:
    delivered = orders.filter(is_delivered() & F.col(DELIVERED_AT).isNotNull())
    return delivered.withColumn("wait", delivery_seconds())


def _avg_delivery_days() -> Column:
    return rounded_days(F.sum("wait"), F.count("wait")).alias("avg_delivery_days")


def _late_delivery_pct() -> Column:
    return rounded_percent(F.count_if(is_late()), F.count("*"))


def _late_delivery_metrics() -> list[Column]:
    return [
        F.count_if(is_late()).alias("late_deliveries"),
        F.count("*").alias("total_delivered"),
        _late_delivery_pct().alias("late_delivery_pct"),
    ]


def delivery_stats(market: Marketplace) -> DataFrame:
    """Return one row with the mean, minimum and maximum delivery time and the late delivery rate."""
    return filter_dated_orders(deliveries(market)).agg(
        _avg_delivery_days(),
        rounded_days(F.min("wait")).alias("min_delivery_days"),
        rounded_days(F.max("wait")).alias("max_delivery_days"),
        *_late_delivery_metrics(),
    )


def delivery_percentiles(market: Marketplace) -> DataFrame:
    """Return `delivery_stats` with the exact median and 90th percentile instead of min and max."""
    orders = filter_dated_orders(deliveries(market))
    percentiles = (
        exact_percentiles(orders, "wait", _MEDIAN_AND_P90)
        .select(F.struct("median", "p90"))
        .scalar()
    )
    return (
        orders.agg(
            _avg_delivery_days(), F.struct(*_late_delivery_metrics()).alias("lateness")
        )
        .withColumn("marks", percentiles)
        .select(
            "avg_delivery_days",
            rounded_days(F.col("marks.median")).alias("median_delivery_days"),
            rounded_days(F.col("marks.p90")).alias("p90_delivery_days"),
            "lateness.*",
        )
    )


def late_by_state(market: Marketplace, top: int = 10) -> DataFrame:
    """Return the states with the highest late delivery rate.

    Orders with no promised delivery date are neither late nor on time, but count toward the total.
    """
    return (
        _with_delivery_time(customer_orders(market))
        .groupBy(CUSTOMER_STATE)
        .agg(
            F.count("*").alias("total_deliveries"),
            F.count_if(~is_late()).alias("on_time"),
            F.count_if(is_late()).alias("late"),
            _late_delivery_pct().alias("late_pct"),
            _avg_delivery_days(),
        )
        .orderBy(F.desc("late_pct"), CUSTOMER_STATE)
        .limit(top)
    )


def monthly_delivery(market: Marketplace) -> DataFrame:
    """Compute the mean delivery time and late delivery rate per purchase month."""
    return (
        deliveries(market)
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("total_orders"),
            _avg_delivery_days(),
            _late_delivery_pct().alias("late_pct"),
        )
        .orderBy("month")
    )


def fulfilment_stage_times(market: Marketplace) -> DataFrame:
    """Compute the mean, exact median and p90 duration in days for each of `STAGES`, by state.

    Stages with a missing timestamp or a negative duration are excluded.
    """
    durations = (
        join_customers(delivered_orders(market), market, "left")
        .withColumns(
            {
                stage: seconds_between(*timestamp_cols)
                for stage, timestamp_cols in STAGES.items()
            }
        )
        .unpivot(CUSTOMER_STATE, list(STAGES), "stage", "seconds")
        .filter(F.col("seconds") >= 0)
    )
    return exact_percentiles(
        durations, "seconds", _MEDIAN_AND_P90, by=[CUSTOMER_STATE, "stage"]
    ).select(
        CUSTOMER_STATE,
        "stage",
        F.col("value_count").alias("total_orders"),
        seconds_to_days(ratio(F.col("value_sum"), F.col("value_count"))).alias(
            "avg_days"
        ),
        seconds_to_days(F.col("median")).alias("median_days"),
        seconds_to_days(F.col("p90")).alias("p90_days"),
    )


def delivery_promise_by_state(market: Marketplace, on_time_pct: int = 95) -> DataFrame:
    """Find the minimum lead time in whole days that meets the `on_time_pct` target in each state.

    Also reports the mean lead time actually promised and the actual on-time rate. Only these two
    metrics exclude deliveries with no promised date.
    """
    promised_seconds = seconds_between(PURCHASED_AT, PROMISED_AT)
    histogram = (
        join_customers(filter_dated_orders(deliveries(market)), market, "left")
        .groupBy(CUSTOMER_STATE, F.ceil(seconds_to_days(F.col("wait"))).alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~is_late()).alias("kept"),
            F.sum(promised_seconds).alias("promised"),
            F.count(promised_seconds).alias("promises"),
        )
    )
    state_window = Window.partitionBy(CUSTOMER_STATE)
    order_count = F.sum("orders")
    meets_target = (
        order_count.over(state_window.orderBy("days")) * 100
        >= order_count.over(state_window) * on_time_pct
    )
    return (
        histogram.withColumn("safe_days", F.when(meets_target, F.col("days")))
        .groupBy(CUSTOMER_STATE)
        .agg(
            order_count.alias("total_deliveries"),
            rounded_days(F.sum("promised"), F.sum("promises")).alias(
                "avg_promised_days"
            ),
            rounded_percent(F.sum("kept"), F.sum("promises")).alias("on_time_pct"),
            F.min("safe_days").alias("days_to_promise"),
        )
    )


def daily_open_orders(market: Marketplace) -> DataFrame:
    """Compute each state's end-of-day order backlog for every day with a purchase or delivery.

    Unfulfilled orders and orders with a delivery timestamp before their purchase are excluded.
    """
    has_valid_timeline = F.col(DELIVERED_AT).isNull() | (
        F.col(DELIVERED_AT) >= F.col(PURCHASED_AT)
    )
    orders = filter_dated_orders(market.orders).filter(
        ~is_unfulfilled() & has_valid_timeline
    )
    events = (
        join_customers(orders, market, "left")
        .unpivot(CUSTOMER_STATE, [PURCHASED_AT, DELIVERED_AT], "move", "time")
        .filter(F.col("time").isNotNull())
    )
    daily_counts = events.groupBy(
        CUSTOMER_STATE, F.to_date("time").alias("backlog_date")
    ).agg(
        F.count_if(F.col("move") == PURCHASED_AT).alias("opened_orders"),
        F.count_if(F.col("move") == DELIVERED_AT).alias("closed_orders"),
    )
    net_change = F.col("opened_orders") - F.col("closed_orders")
    cumulative_window = Window.partitionBy(CUSTOMER_STATE).orderBy("backlog_date")
    return daily_counts.withColumn(
        "open_orders", F.sum(net_change).over(cumulative_window)
    )
