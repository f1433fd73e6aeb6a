"""Order reports by customer state and city. States are not normalized; null is its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import percent, rounded_percent, rounded_ratio, total
from stallwise.functions.orders import is_delivered, purchase_month
from stallwise.functions.text import normalize_name
from stallwise.functions.times import weekday_number
from stallwise.operators.ranking import top_per_group
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_STATE,
    customer_payments,
    customer_sales,
    filter_dated_orders,
    delivered_orders,
    grand_total,
    mean_payment,
    orders_per_customer,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import MONEY_TOTAL, PURCHASED_AT


def _sales_by_state(sales: DataFrame) -> DataFrame:
    return sales.groupBy(CUSTOMER_STATE).agg(
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        F.count("*").alias("total_orders"),
        total("price_sum").alias("total_revenue"),
    )


def customers_by_state(market: Marketplace, top: int = 10) -> DataFrame:
    """Return the top states by delivered orders, with unique customer counts and revenue.

    The share's denominator is all delivered orders, including those with no items or customer.
    """
    delivered_count = delivered_orders(market).agg(F.count("*")).scalar()
    return (
        _sales_by_state(customer_sales(market).filter(is_delivered()))
        .withColumn(
            "pct_of_orders", rounded_percent(F.col("total_orders"), delivered_count)
        )
        .orderBy(F.desc("total_orders"), CUSTOMER_STATE)
        .limit(top)
    )


def customers_by_state_all(market: Marketplace, top: int = 10) -> DataFrame:
    """Return the top states by orders of any status. Shares sum to 100 across all states."""
    share = rounded_percent(F.col("total_orders"), grand_total("total_orders"))
    return (
        _sales_by_state(customer_sales(market))
        .withColumn("pct_of_orders", share)
        .orderBy(F.desc("total_orders"), CUSTOMER_STATE)
        .limit(top)
    )


def clv_by_state(market: Marketplace, top: int = 10) -> DataFrame:
    """Return the top states by customer lifetime value, based on payments for delivered orders.

    `avg_order_value` is the mean per payment, not per order.
    """
    clv = rounded_ratio(F.col("total_revenue"), F.col("unique_customers"))
    return (
        customer_payments(market)
        .groupBy(CUSTOMER_STATE)
        .agg(
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
            total("total_payment").alias("total_revenue"),
            mean_payment().alias("avg_order_value"),
        )
        .withColumn("clv_per_customer", clv.cast(MONEY_TOTAL))
        .orderBy(F.desc("clv_per_customer"), CUSTOMER_STATE)
        .limit(top)
    )


def state_concentration(market: Marketplace) -> DataFrame:
    """Rank states by order count within each month, with their share and cumulative share."""
    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(F.desc("total_orders"), CUSTOMER_STATE)
    order_count = F.col("total_orders")
    return (
        join_customers(filter_dated_orders(market.orders), market, "left")
        .groupBy(purchase_month(), CUSTOMER_STATE)
        .agg(F.count("*").alias("total_orders"))
        .select(
            "*",
            F.row_number().over(rank_window).alias("state_position"),
            percent(order_count, F.sum(order_count).over(month_window)).alias(
                "share_pct"
            ),
            percent(
                F.sum(order_count).over(rank_window),
                F.sum(order_count).over(month_window),
            ).alias("cumulative_pct"),
        )
    )


def peak_hours_by_state(
    market: Marketplace, daytime: range = range(10, 21)
) -> DataFrame:
    """Return the peak hour and the share of orders in `daytime` hours per state and weekday."""
    weekday = weekday_number(PURCHASED_AT).cast("string").alias("dow_num")
    hourly_counts = (
        join_customers(filter_dated_orders(market.orders), market, "left")
        .groupBy(CUSTOMER_STATE, weekday, F.hour(PURCHASED_AT).alias("hour"))
        .agg(F.count("*").alias("orders"))
    )
    hour, order_count = F.col("hour"), F.col("orders")
    daytime_orders = F.sum(F.when(hour.isin(*daytime), order_count).otherwise(0))
    return hourly_counts.groupBy(CUSTOMER_STATE, "dow_num").agg(
        F.sum(order_count).alias("total_orders"),
        F.min_by(hour, F.struct(-order_count, hour)).alias("peak_hour"),
        F.max(order_count).alias("peak_orders"),
        percent(daytime_orders, F.sum(order_count)).alias("daytime_pct"),
    )


def top_cities_per_state(market: Marketplace, top: int = 10) -> DataFrame:
    """Return each state's top cities by delivered orders, ignoring case, accents and padding."""
    cities = (
        orders_per_customer(delivered_orders(market), market)
        .groupBy(CUSTOMER_STATE, normalize_name("customer_city").alias("city"))
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        )
    )
    # Rank missing city names last and filter them out afterwards. An earlier filter would be pushed
    # down below the aggregation and normalize every name a second time.
    has_name = F.col("city") != ""
    top_cities = top_per_group(
        cities, [CUSTOMER_STATE], [has_name.desc(), F.desc("total_orders"), "city"], top
    )
    return top_cities.filter(has_name).withColumnRenamed("position", "city_position")
