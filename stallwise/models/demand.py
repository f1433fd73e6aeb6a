"""Forecast weekly orders per state, accounting for known sale days.

Most states have too few orders to estimate their own trend or sale lift, so the forecast is
top-down: the market's recent trend is multiplied by the historical sale lift, then allocated by
each state's share of orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero, ratio
from stallwise.models.runs import TrainingRun
from stallwise.reports.base import (
    CUSTOMER_STATE,
    filter_dated_orders,
    grand_total,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PURCHASED_AT
from stallwise.sources.scratch import materialize

# A sale affects its own week and the next. Lift is relative to the non-sale weeks on either side.
_SALE_OFFSETS = (0, 1)
_WEEKS_AROUND_SALE = 6

# Lookback window for the trend, and the half-life of an order's weight in its state's share.
_RECENT_WEEKS = 26

# The baseline forecast is the mean of this many trailing weeks.
_BASELINE_WEEKS = 8


def _forecast_market_orders(
    history: DataFrame, sale_weeks: Sequence[int], horizon: int
) -> Column:
    """Return an array of market-wide order forecasts for weeks 0 to `horizon` - 1.

    Historical weeks with no orders are treated as outages and excluded.
    """
    week, orders = F.col("week"), F.col("orders")
    sale_offsets = {
        sale_week + offset: offset
        for offset in reversed(_SALE_OFFSETS)
        for sale_week in sale_weeks
    }
    non_sale_orders = F.when(~week.isin(list(sale_offsets)), orders)
    recent_orders = F.when(week >= -_RECENT_WEEKS, non_sale_orders)

    def estimate_lift(offset: int) -> Column:
        lifts = [
            ratio(
                F.max(F.when(week == sale_week + offset, orders)),
                F.avg(
                    F.when(
                        F.abs(week - sale_week) <= _WEEKS_AROUND_SALE, non_sale_orders
                    )
                ),
            )
            for sale_week in sale_weeks
        ]
        non_null_count = sum(lift.isNotNull().cast("int") for lift in lifts)
        return F.coalesce(ratio(sum(map(or_zero, lifts)), non_null_count), F.lit(1.0))

    def forecast_week(step: int) -> Column:
        trend = (
            F.regr_intercept(recent_orders, week)
            + F.regr_slope(recent_orders, week) * step
        )
        level = F.greatest(F.coalesce(trend, F.avg(recent_orders)), F.lit(0.0))
        return (
            level * estimate_lift(sale_offsets[step]) if step in sale_offsets else level
        )

    weekly_totals = history.groupBy(week).agg(F.sum(orders).alias("orders"))
    return weekly_totals.agg(F.array(*map(forecast_week, range(horizon)))).scalar()


def demand_forecast(
    market: Marketplace,
    run: TrainingRun,
    start: date,
    sale_days: Sequence[date],
    horizon: int = 8,
) -> DataFrame:
    """Forecast weekly orders per state for `horizon` weeks from `start`, using earlier orders.

    `sale_days` lists past and upcoming sales. Orders from `start` onwards are used only for
    `actual_orders` and the error metrics.
    """
    week, orders = F.col("week"), F.col("orders")
    days_from_start = F.datediff(F.to_date(PURCHASED_AT), F.lit(start))
    weekly_orders = materialize(
        join_customers(filter_dated_orders(market.orders), market)
        .filter(F.col(CUSTOMER_STATE).isNotNull())
        .groupBy(CUSTOMER_STATE, F.floor(days_from_start / 7).alias("week"))
        .agg(F.count("*").alias("orders"))
    )
    history = weekly_orders.filter(week < 0)
    market_forecast = _forecast_market_orders(
        history, [(day - start).days // 7 for day in sale_days], horizon
    )
    trailing_orders = or_zero(F.sum(F.when(week >= -_BASELINE_WEEKS, orders)))
    state_stats = history.groupBy(CUSTOMER_STATE).agg(
        F.sum(orders * F.pow(2.0, week / _RECENT_WEEKS)).alias("presence"),
        (trailing_orders / _BASELINE_WEEKS).alias("baseline"),
    )
    state_forecasts = (
        state_stats.withColumn(
            "share", or_zero(ratio(F.col("presence"), grand_total("presence")))
        )
        .withColumn("outlook", market_forecast)
        .select("*", F.posexplode("outlook").alias("week", "market_orders"))
        .join(weekly_orders, [CUSTOMER_STATE, "week"], "left")
        .select(
            CUSTOMER_STATE,
            F.date_add(F.lit(start), week * 7).alias("week_start"),
            or_zero(orders).alias("actual_orders"),
            F.round(F.col("share") * F.col("market_orders"), 4).alias(
                "forecast_orders"
            ),
            "baseline",
        )
    )
    forecast = run.save("forecast", state_forecasts)

    actual = F.col("actual_orders")
    metrics = forecast.agg(
        F.sum(actual).alias("held_out_orders"),
        F.sum(F.abs(actual - F.col("forecast_orders"))).alias("absolute_error"),
        F.sum(F.abs(actual - F.col("baseline"))).alias("baseline_error"),
    )
    run.finish(metrics)
    return forecast.drop("baseline")
