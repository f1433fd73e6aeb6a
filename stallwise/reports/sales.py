"""Sales reports: overall KPIs, order distributions and revenue trends."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import (
    mean_amount,
    or_zero,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
    sum_or_zero,
)
from stallwise.functions.orders import purchase_month
from stallwise.functions.times import weekday_number
from stallwise.reports.base import (
    filter_dated_orders,
    delivered_lines,
    delivered_sales,
    grand_total,
    mean_price,
    delivered_items,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import MONEY_TOTAL, PURCHASED_AT
from stallwise.sources.scratch import materialize

# English day names, indexed by `weekday_number`.
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def overview_kpis(market: Marketplace) -> DataFrame:
    """Return one row of distinct counts, revenue and freight for all delivered line items.

    Multiple distinct counts in one aggregation would expand every row once per count. To avoid
    that, order counts, customer ID counts and amounts come from order-level totals, and only seller
    and product IDs are deduplicated from the line items.
    """
    sum_cols = ("price_sum", "price_count", "freight_sum", "freight_count")
    customer_totals = (
        delivered_sales(market)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    exploded_ids = F.posexplode(F.array("seller_id", "product_id")).alias("role", "id")
    distinct_ids = delivered_items(market).select(exploded_ids).dropna().distinct()
    return customer_totals.unionByName(distinct_ids, allowMissingColumns=True).agg(
        or_zero(F.sum("orders")).alias("total_orders"),
        F.count("customer_id").alias("total_customers"),
        F.count_if(F.col("role") == 0).alias("total_sellers"),
        F.count_if(F.col("role") == 1).alias("total_products"),
        total("price_sum").alias("total_revenue"),
        total("freight_sum").alias("total_freight"),
        mean_price().alias("avg_product_price"),
        mean_amount(F.sum("freight_sum"), F.sum("freight_count")).alias(
            "avg_freight_value"
        ),
    )


def with_status_shares(counts: DataFrame) -> DataFrame:
    """Add each `order_status`'s share of the total `order_count` and sort by count, descending."""
    share = rounded_percent(F.col("order_count"), grand_total("order_count"))
    return counts.withColumn("pct_of_total", share).orderBy(
        F.desc("order_count"), "order_status"
    )


def order_status_breakdown(market: Marketplace) -> DataFrame:
    """Return the count and share of orders per raw status, including misspellings and null."""
    counts = market.orders.groupBy("order_status").agg(
        F.count("*").alias("order_count")
    )
    return with_status_shares(counts)


def weekday_pattern(market: Marketplace) -> DataFrame:
    """Return the count and share of orders placed on each weekday, starting with Sunday ('0')."""
    counts = market.orders.groupBy(
        weekday_number(PURCHASED_AT).alias("weekday")
    ).count()
    return counts.select(
        F.get(F.lit(DAY_NAMES), "weekday").alias("day_of_week"),
        F.col("weekday").cast("string").alias("dow_num"),
        F.col("count").alias("total_orders"),
        rounded_percent(F.col("count"), grand_total("count")).alias("pct"),
    ).orderBy("dow_num")


def hourly_distribution(market: Marketplace) -> DataFrame:
    """Count the orders placed in each hour of the day, '00' to '23'."""
    counts = market.orders.groupBy(F.hour(PURCHASED_AT).alias("hour")).count()
    return counts.select(
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour_of_day"),
        F.col("count").alias("total_orders"),
    ).orderBy("hour_of_day")


def monthly_totals(market: Marketplace) -> DataFrame:
    """Aggregate delivered sales by purchase month.

    The result is small enough for unpartitioned windows.
    """
    return (
        delivered_sales(market)
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("total_orders"),
            total("price_sum").alias("monthly_revenue"),
            mean_price().alias("avg_order_value"),
        )
    )


def monthly_revenue(market: Marketplace) -> DataFrame:
    """Return delivered orders and revenue per purchase month; undated orders have a null month.

    `avg_order_value` is the mean line item price. See `dashboards.monthly_kpi_by_order` for the
    mean per order.
    """
    return monthly_totals(market).orderBy("month")


def running_revenue(market: Marketplace) -> DataFrame:
    """Return delivered revenue per month with its running total."""
    running_total = F.sum("monthly_revenue").over(Window.orderBy("month"))
    return (
        monthly_totals(market)
        .select(
            "month", "monthly_revenue", running_total.alias("running_total_revenue")
        )
        .orderBy("month")
    )


def revenue_moving_average(market: Marketplace, months: int = 3) -> DataFrame:
    """Compute the moving average of revenue over the last `months` months that had sales."""
    trailing_window = Window.orderBy("month").rowsBetween(1 - months, Window.currentRow)
    revenue = F.col("monthly_revenue")
    moving_avg = rounded_ratio(
        F.sum(revenue).over(trailing_window), F.count(revenue).over(trailing_window)
    )
    return (
        monthly_totals(market)
        .select(
            "month",
            "monthly_revenue",
            moving_avg.cast(MONEY_TOTAL).alias(f"moving_avg_{months}m"),
        )
        .orderBy("month")
    )


def revenue_mom_growth(market: Marketplace) -> DataFrame:
    """Compute month-over-month revenue growth relative to the previous month that had sales."""
    revenue = F.col("monthly_revenue")
    prev_revenue = F.col("prev_revenue")
    return (
        monthly_totals(market)
        .select("month", revenue)
        .withColumn("prev_revenue", F.lag(revenue).over(Window.orderBy("month")))
        .withColumn(
            "mom_growth_pct", rounded_percent(revenue - prev_revenue, prev_revenue)
        )
        .orderBy("month")
    )


def daily_revenue_surges(
    market: Marketplace, baseline_days: int = 28, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Return daily revenue, flagging days that reach `factor` times a positive baseline.

    The baseline is the mean daily revenue over the preceding `baseline_days` days. Days without
    sales have no output row but count as zero in the baseline.
    """
    daily_revenue = (
        filter_dated_orders(delivered_sales(market))
        .groupBy(F.to_date(PURCHASED_AT).alias("purchase_date"))
        .agg(sum_or_zero("price_sum").alias("revenue"))
    )
    baseline_window = Window.orderBy(F.unix_date("purchase_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline_total = or_zero(F.sum("revenue").over(baseline_window))
    numerator, denominator = factor.as_integer_ratio()
    meets_threshold = (
        F.col("revenue") * baseline_days * denominator >= baseline_total * numerator
    )
    return daily_revenue.select(
        "*",
        ratio(baseline_total, F.lit(baseline_days)).alias("baseline_revenue"),
        ((baseline_total > 0) & meets_threshold).alias("is_surge"),
    ).orderBy("purchase_date")


def revenue_growth_drivers(market: Marketplace) -> DataFrame:
    """Decompose monthly changes in delivered revenue by volume, price and products gained or lost.

    Each month is compared with the previous month that had sales. For a product sold in both, the
    volume effect is the change in units times the earlier mean price, and the remainder is the
    price effect.
    """
    product_sales = materialize(
        filter_dated_orders(delivered_lines(market))
        .filter(F.col("price").isNotNull())
        .groupBy(purchase_month(), "product_id")
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    # Each month appears in at most two pairs, so this table is small enough to broadcast.
    month_pairs = (
        product_sales.select(F.col("month").alias("to_month"))
        .distinct()
        .withColumn("prev_month", F.lag("to_month").over(Window.orderBy("to_month")))
        .dropna()
        .withColumn("month", F.explode(F.array("prev_month", "to_month")))
    )
    is_current_month = F.col("month") == F.col("to_month")
    paired_sales = product_sales.join(F.broadcast(month_pairs), "month")
    grouped_sales = paired_sales.groupBy("to_month", "prev_month", "product_id")
    pivoted_sales = grouped_sales.agg(
        *(
            F.max(F.when(condition, F.col(metric))).alias(f"{prefix}_{metric}")
            for prefix, condition in (
                ("old", ~is_current_month),
                ("new", is_current_month),
            )
            for metric in ("units", "revenue")
        )
    )
    old_revenue = F.col("old_revenue")
    new_revenue = F.col("new_revenue")
    old_units = F.col("old_units")
    volume_effect = rounded_ratio(
        (F.col("new_units") - old_units) * old_revenue, old_units
    )
    return (
        pivoted_sales.groupBy(F.col("to_month").alias("month"), "prev_month")
        .agg(
            total(or_zero(new_revenue) - or_zero(old_revenue)).alias("revenue_change"),
            sum_or_zero(volume_effect).alias("volume_effect"),
            sum_or_zero(new_revenue - old_revenue - volume_effect).alias(
                "price_effect"
            ),
            sum_or_zero(F.when(old_revenue.isNull(), new_revenue)).alias(
                "gained_revenue"
            ),
            sum_or_zero(F.when(new_revenue.isNull(), old_revenue)).alias(
                "lost_revenue"
            ),
        )
        .orderBy("month")
    )
