"""Customer retention and lifetime value reports. Customers are identified by `customer_unique_id`."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import percent, ratio, rounded_percent, sum_or_zero
from stallwise.functions.orders import is_late
from stallwise.functions.segments import CUSTOMER_TIERS, Tier, assign_segment
from stallwise.functions.times import (
    days_between,
    is_before,
    month_label,
    month_start,
    calendar_months_between,
)
from stallwise.operators.percentiles import Position, exact_percentiles
from stallwise.operators.ranking import WindowStrategy, apply_over_groups
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_STATE,
    customer_order_counts,
    delivered_orders,
    grand_total,
    payment_totals,
    identified_customer_orders,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import DELIVERED_AT, PURCHASED_AT
from stallwise.sources.scratch import materialize


def repeat_purchase(market: Marketplace) -> DataFrame:
    """Return the distribution of customers by order count, across all order statuses.

    Orders with a null `customer_unique_id` form one group, counted only in the percentage denominator.
    """
    partial_counts = customer_order_counts(market)
    order_counts = partial_counts.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.sum("orders").alias("order_count")
    )
    histogram = order_counts.groupBy("order_count").agg(
        F.count(CUSTOMER_UNIQUE_ID).alias("num_customers"), F.count("*").alias("groups")
    )
    customer_pct = rounded_percent(F.col("num_customers"), grand_total("groups"))
    return (
        histogram.withColumn("pct_of_customers", customer_pct)
        .drop("groups")
        .orderBy("order_count")
    )


def repurchase_intervals(market: Marketplace) -> DataFrame:
    """Number each customer's orders and add the next order's ID and the days until it."""
    sort_cols = [PURCHASED_AT, "order_id"]

    def compute_intervals(
        orders: DataFrame, window_strategy: WindowStrategy
    ) -> DataFrame:
        return window_strategy(
            orders, sort_cols, by=[CUSTOMER_UNIQUE_ID], following=sort_cols
        ).select(
            "order_id",
            CUSTOMER_UNIQUE_ID,
            F.col("position").alias("order_no"),
            F.col("following.order_id").alias("next_order_id"),
            days_between(PURCHASED_AT, f"following.{PURCHASED_AT}").alias(
                "days_to_next"
            ),
        )

    order_history = materialize(
        identified_customer_orders(market.orders, market).select(
            CUSTOMER_UNIQUE_ID, *sort_cols
        )
    )
    return apply_over_groups(order_history, CUSTOMER_UNIQUE_ID, compute_intervals)


def _delivered_orders_with_payments(market: Marketplace) -> DataFrame:
    """Return delivered orders of identified customers; `total_payment` is null for unpaid orders."""
    orders = delivered_orders(market).join(
        payment_totals(market.payments), "order_id", "left"
    )
    return identified_customer_orders(orders, market)


def _monthly_customer_activity(orders: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate orders by customer and month, adding the customer's first-purchase cohort."""
    activity = orders.groupBy(
        CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("month")
    ).agg(F.count("*").alias("orders"), *agg_exprs)
    # Each customer has at most one row per month, which limits skew in this window.
    cohorts = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    )
    return cohorts.withColumn(
        "month_number", calendar_months_between("cohort_month", "month")
    )


def _aggregate_by_cohort_month(activity: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by cohort and month number. Cohort size comes from month 0, when all are active."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_number")
    return (
        activity.groupBy("cohort_month", "month_number")
        .agg(F.count("*").alias("active_customers"), *agg_exprs)
        .withColumn(
            "cohort_size", F.first_value("active_customers").over(cohort_window)
        )
    )


def cohort_retention(market: Marketplace, months: int = 5) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, up to month number `months`."""
    activity = _monthly_customer_activity(
        identified_customer_orders(market.orders, market)
    )
    retention_pct = rounded_percent(F.col("active_customers"), F.col("cohort_size"))
    return (
        _aggregate_by_cohort_month(activity.filter(F.col("month_number") <= months))
        .withColumn("retention_rate_pct", retention_pct)
        .orderBy("cohort_month", "month_number")
    )


def cohort_lifetime_value(market: Marketplace) -> DataFrame:
    """Compute cumulative payments per customer by cohort and month number, for delivered orders."""
    activity = _monthly_customer_activity(
        _delivered_orders_with_payments(market), F.sum("total_payment").alias("paid")
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_number")
    )
    return _aggregate_by_cohort_month(
        activity, sum_or_zero("paid").alias("revenue")
    ).select(
        "cohort_month",
        "month_number",
        "cohort_size",
        "revenue",
        cumulative_revenue.alias("cumulative_revenue"),
        ratio(cumulative_revenue, F.col("cohort_size")).alias("value_per_customer"),
    )


def new_and_returning_revenue(market: Marketplace) -> DataFrame:
    """Split monthly customer counts and revenue between new and returning customers.

    Shows whether growth comes from acquisition or retention. Only delivered orders are included.
    """
    activity = _monthly_customer_activity(
        _delivered_orders_with_payments(market), F.sum("total_payment").alias("paid")
    )
    is_returning = F.col("month_number") > 0
    amount_paid = F.col("paid")
    returning_revenue = sum_or_zero(F.when(is_returning, amount_paid))
    return activity.groupBy(month_label("month").alias("month")).agg(
        F.count_if(~is_returning).alias("new_customers"),
        F.count_if(is_returning).alias("returning_customers"),
        sum_or_zero(F.when(~is_returning, amount_paid)).alias("new_revenue"),
        returning_revenue.alias("returning_revenue"),
        rounded_percent(returning_revenue, F.sum(amount_paid)).alias("returning_pct"),
    )


def repeat_rate_by_first_delivery(market: Marketplace) -> DataFrame:
    """Compute the repeat rate by first-purchase cohort and whether the first order was late.

    Measures the cost of late delivery. Only delivered orders count as first or repeat orders. A
    repeat order must be placed after the first delivery, since an earlier one cannot have been
    influenced by it. Customers whose first order has no delivery timestamp are therefore excluded,
    and `first_was_late` is null if that order has no estimated delivery date.
    """
    order_struct = F.struct(
        PURCHASED_AT, "order_id", DELIVERED_AT, is_late().alias("first_was_late")
    )
    customers = (
        identified_customer_orders(delivered_orders(market), market)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(order_struct).alias("first"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        .select("first.*", "last_purchase")
        .filter(F.col(DELIVERED_AT).isNotNull())
        .withColumn(
            "came_back", F.col("last_purchase") > F.greatest(DELIVERED_AT, PURCHASED_AT)
        )
    )
    return customers.groupBy(
        month_start(PURCHASED_AT).alias("cohort_month"), "first_was_late"
    ).agg(
        F.count("*").alias("total_customers"),
        F.count_if("came_back").alias("repeat_customers"),
        rounded_percent(F.count_if("came_back"), F.count("*")).alias("repeat_pct"),
    )


def customer_segment_migration(
    market: Marketplace,
    from_day: date = date(2024, 3, 1),
    to_day: date = date(2025, 3, 1),
    tiers: tuple[Tier, ...] = CUSTOMER_TIERS,
) -> DataFrame:
    """Count customer segment transitions between `from_day` and `to_day`.

    Customers are keyed by unique ID and state, as in the dashboard. Their segment on a date is based
    on the delivered, paid orders placed before it, and is 'New' if there are none.
    """
    if from_day > to_day:
        raise ValueError("from_day cannot be after to_day.")
    is_baseline = is_before(PURCHASED_AT, from_day)
    amount_paid = F.col("total_payment")
    orders = delivered_orders(market).filter(is_before(PURCHASED_AT, to_day))
    customers = (
        join_customers(orders.join(payment_totals(market.payments), "order_id"), market)
        .groupBy(CUSTOMER_UNIQUE_ID, CUSTOMER_STATE)
        .agg(
            F.count_if(is_baseline).alias("early_orders"),
            sum_or_zero(F.when(is_baseline, amount_paid)).alias("early_spend"),
            F.count("*").alias("orders"),
            sum_or_zero(amount_paid).alias("spend"),
        )
    )
    baseline_segment = assign_segment("early_orders", "early_spend", tiers)
    transitions = customers.groupBy(
        F.when(F.col("early_orders") > 0, baseline_segment)
        .otherwise("New")
        .alias("from_segment"),
        assign_segment("orders", "spend", tiers).alias("to_segment"),
    ).agg(F.count("*").alias("num_customers"))
    segment_total = F.sum("num_customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "pct_of_from_segment", percent(F.col("num_customers"), segment_total)
    )


def compute_rfm(market: Marketplace) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer from delivered orders.

    Recency is the number of days from the customer's last purchase to the latest by any customer.
    """
    customers = materialize(
        _delivered_orders_with_payments(market)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.max(F.to_date(PURCHASED_AT)).alias("last_day"),
            F.count("*").alias("total_orders"),
            sum_or_zero("total_payment").alias("total_spent"),
        )
    )
    recency = F.datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        CUSTOMER_UNIQUE_ID, recency.alias("recency_days"), "total_orders", "total_spent"
    )


def customer_rfm_scores(market: Marketplace) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score increases by one for each quintile boundary that the value strictly exceeds. Only the
    four boundaries are needed, which avoids a global ranking.
    """
    rfm = compute_rfm(market)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "spend_score": F.col("total_spent"),
    }

    def quintile_position(quintile: int) -> Position:
        return lambda count: F.ceil(count * F.lit(Decimal(quintile) / 5)) - 1

    positions = {
        f"end_{quintile}": quintile_position(quintile) for quintile in range(1, 5)
    }
    metric_values = rfm.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    # Safe to collect: one row for each of the three scores.
    boundary_rows = (
        exact_percentiles(metric_values, "merit", positions, by=["score"])
        .select("score", *positions)
        .collect()
    )
    boundaries = {name: values for name, *values in boundary_rows}

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > boundary).cast("int")
                for boundary in boundaries.get(name, ())
            ),
            F.lit(1),
        )

    return rfm.withColumns({name: compute_score(name) for name in metrics})
