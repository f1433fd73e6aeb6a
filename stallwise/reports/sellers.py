"""Seller reports: revenue rankings, segments, growth and service metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import (
    or_zero,
    percent,
    rounded_percent,
    total,
    sum_or_zero,
)
from stallwise.functions.orders import is_delivered, is_late
from stallwise.functions.segments import SELLER_TIERS, Tier, assign_segment
from stallwise.functions.times import month_label, month_start
from stallwise.operators.ranking import in_order, top_per_group
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_STATE,
    customer_orders,
    filter_dated_orders,
    delivered_lines,
    line_totals,
    mean_price,
    delivered_item_totals,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PURCHASED_AT, SHIPPED_AT
from stallwise.sources.scratch import materialize

# The three states with the most customers.
MAIN_STATES = ("SP", "RJ", "MG")


def _drop_null_sellers(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("seller_id").isNotNull())


def seller_totals(market: Marketplace) -> DataFrame:
    """Aggregate delivered sales by seller. Line items with a null seller form their own group."""
    return (
        delivered_item_totals(market, "seller_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("numbered_lines").alias("total_items_sold"),
            total("price_sum").alias("total_revenue"),
            mean_price().alias("avg_item_price"),
            total("freight_sum").alias("total_freight_charged"),
        )
    )


def top_sellers(market: Marketplace, top: int = 10) -> DataFrame:
    """Return the sellers with the highest delivered revenue."""
    return (
        seller_totals(market).orderBy(F.desc("total_revenue"), "seller_id").limit(top)
    )


def seller_segments(
    market: Marketplace, tiers: tuple[Tier, ...] = SELLER_TIERS
) -> DataFrame:
    """Segment sellers by delivered orders and revenue, highest revenue first."""
    return (
        seller_totals(market)
        .select(
            "seller_id",
            "total_orders",
            "total_revenue",
            F.col("avg_item_price").alias("avg_price"),
            assign_segment("total_orders", "total_revenue", tiers).alias(
                "seller_segment"
            ),
        )
        .orderBy(F.desc("total_revenue"), "seller_id")
    )


def _revenue_by_state(
    market: Marketplace, states: Sequence[str] | None = None
) -> DataFrame:
    """Sum delivered revenue by customer state and seller for `states` (default: all non-null)."""
    state_filter = (
        F.col(CUSTOMER_STATE).isNotNull()
        if states is None
        else F.col(CUSTOMER_STATE).isin(*states)
    )
    orders = customer_orders(market).filter(is_delivered() & state_filter)
    line_items = market.items.join(orders, "order_id")
    return line_items.groupBy(CUSTOMER_STATE, "seller_id").agg(
        total("price").alias("revenue")
    )


def _top_ranked_sellers(seller_revenue: DataFrame, rows: int) -> DataFrame:
    """Return the first `rows` rows ordered by state and revenue rank.

    Limiting before ranking is safe: every seller that outranks a retained row is also retained.
    """
    top_rows = seller_revenue.orderBy(
        CUSTOMER_STATE, F.desc("revenue"), "seller_id"
    ).limit(rows)
    rank = F.rank().over(Window.partitionBy(CUSTOMER_STATE).orderBy(F.desc("revenue")))
    return top_rows.withColumn("state_rank", rank.cast("bigint"))


def seller_rank_by_state(
    market: Marketplace, states: Sequence[str] = MAIN_STATES, rows: int = 30
) -> DataFrame:
    """Rank sellers within each of `states` and return the first `rows` rows by state and rank.

    The limit is global, so all rows may come from one state. Use `top_sellers_per_state` for a
    per-state limit.
    """
    ranked = _top_ranked_sellers(_revenue_by_state(market, states), rows)
    return ranked.orderBy(CUSTOMER_STATE, "state_rank", "seller_id")


def seller_share_by_state(
    market: Marketplace, states: Sequence[str] = MAIN_STATES, rows: int = 30
) -> DataFrame:
    """Return `seller_rank_by_state` with each seller's share of the state's total revenue."""
    seller_revenue = materialize(_revenue_by_state(market, states))
    state_totals = seller_revenue.groupBy(CUSTOMER_STATE).agg(
        F.sum("revenue").alias("state_revenue")
    )
    share = rounded_percent(F.col("revenue"), F.col("state_revenue"))
    return (
        _top_ranked_sellers(seller_revenue, rows)
        .join(
            F.broadcast(state_totals), CUSTOMER_STATE
        )  # Safe to broadcast: one row per state.
        .withColumn("state_revenue_share_pct", share)
        .drop("state_revenue")
        .orderBy(CUSTOMER_STATE, "state_rank", "seller_id")
    )


def top_sellers_per_state(market: Marketplace, top: int = 10) -> DataFrame:
    """Return sellers in each state's `top` dense revenue ranks, with the gap to the next rank.

    Ranks distinct revenues instead of sellers, so a large tie cannot skew a single task.
    """
    sellers = _drop_null_sellers(_revenue_by_state(market)).withColumn(
        "revenue", or_zero("revenue")
    )
    distinct_revenues = sellers.select(CUSTOMER_STATE, "revenue").distinct()
    next_revenue = F.lead("revenue").over(
        Window.partitionBy(CUSTOMER_STATE).orderBy("position")
    )
    top_revenues = (
        top_per_group(distinct_revenues, [CUSTOMER_STATE], [F.desc("revenue")], top + 1)
        .withColumn("lead_over_next", F.col("revenue") - next_revenue)
        .filter(F.col("position") <= top)
    )
    return sellers.join(top_revenues, [CUSTOMER_STATE, "revenue"]).select(
        CUSTOMER_STATE,
        "seller_id",
        "revenue",
        F.col("position").alias("revenue_rank"),
        "lead_over_next",
    )


def seller_monthly_growth(market: Marketplace) -> DataFrame:
    """Return delivered revenue per seller and month, with growth, running total and rank."""
    monthly_revenue = materialize(
        _drop_null_sellers(filter_dated_orders(delivered_lines(market)))
        .groupBy("seller_id", month_start(PURCHASED_AT).alias("first_day"))
        .agg(sum_or_zero("price").alias("revenue"))
    )
    tie_counts = monthly_revenue.groupBy("first_day", "revenue").agg(
        F.count("*").alias("tied")
    )
    ranks = in_order(
        tie_counts, [F.desc("revenue")], by=["first_day"], running={"reached": "tied"}
    )

    revenue = F.col("revenue")
    seller_window = Window.partitionBy("seller_id").orderBy("first_day")
    sold_last_month = F.lag("first_day").over(seller_window) == F.add_months(
        "first_day", -1
    )
    trend = monthly_revenue.select(
        "*",
        or_zero(F.when(sold_last_month, F.lag(revenue).over(seller_window))).alias(
            "prev_revenue"
        ),
        F.sum(revenue).over(seller_window).alias("running_revenue"),
    )
    return trend.join(ranks, ["first_day", "revenue"]).select(
        "seller_id",
        month_label("first_day").alias("month"),
        revenue,
        "prev_revenue",
        percent(revenue - F.col("prev_revenue"), F.col("prev_revenue")).alias(
            "growth_pct"
        ),
        "running_revenue",
        (F.col("reached") - F.col("tied") + 1).alias("month_rank"),
    )


def seller_scorecard(market: Marketplace) -> DataFrame:
    """Compute service metrics per seller over orders of any status.

    An order with multiple sellers counts once for each.
    """
    orders = line_totals(_drop_null_sellers(market.items), "seller_id").join(
        market.orders, "order_id"
    )
    metrics = {
        "total_orders": F.count("*"),
        "canceled_orders": F.count_if(F.col("order_status") == "canceled"),
        "delivered_orders": F.count_if(is_delivered()),
        "delivered_revenue": sum_or_zero(F.when(is_delivered(), F.col("price_sum"))),
        "missed_shipping_orders": F.count_if(
            F.col(SHIPPED_AT) > F.col("first_shipping_limit")
        ),
        "late_orders": F.count_if(is_delivered() & is_late()),
    }
    buyer_metrics = (
        join_customers(orders, market, "left")
        .groupBy("seller_id", CUSTOMER_UNIQUE_ID)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    is_repeat_buyer = F.col(CUSTOMER_UNIQUE_ID).isNotNull() & (
        F.col("total_orders") >= 2
    )
    return buyer_metrics.groupBy("seller_id").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.count_if(is_repeat_buyer).alias("repeat_buyers"),
    )
