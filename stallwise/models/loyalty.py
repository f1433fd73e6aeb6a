"""Predict repeat purchase propensity and future customer spend.

Both models train on point-in-time snapshots: features are computed as of one forecast horizon
before the cutoff, and labels come from the customer's orders during that horizon.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero
from stallwise.functions.times import is_before
from stallwise.models.linear import LinearModel, evaluate_probabilities
from stallwise.models.runs import TrainingRun
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    filter_dated_orders,
    delivered_orders,
    payment_totals,
    identified_customer_orders,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PURCHASED_AT
from stallwise.sources.scratch import materialize

_RATE_FEATURES = ["came_back", "idle_years", "log_idle_days", "log_order_value"]
_PROPENSITY_FEATURES = [*_RATE_FEATURES, "log_orders"]
_FORECAST_COLUMNS = [
    CUSTOMER_UNIQUE_ID,
    *"forecast_from past_orders past_spend forecast_orders forecast_spend".split(),
]

# Smooth each customer's average order value with this many orders at the global mean.
_PRIOR_ORDERS = 3

# Customers whose ID hash is at or above this value (25%) are held out for evaluation.
_HOLDOUT_THRESHOLD = 2**62


def _build_customer_snapshots(
    orders: DataFrame, market: Marketplace, today: date, months: int
) -> DataFrame:
    """Build customer features as of `today` (`is_current`) and as of `months` earlier.

    Each snapshot is labelled with the order count and spend of the following `months`.
    """
    today = F.lit(today).cast("date")
    as_of = F.col("as_of")
    in_history = is_before(PURCHASED_AT, as_of)
    in_horizon = ~in_history & is_before(PURCHASED_AT, F.add_months(as_of, months))
    orders_with_payments = orders.join(
        payment_totals(market.payments), "order_id", "left"
    )
    snapshots = (
        identified_customer_orders(orders_with_payments, market)
        .withColumn("as_of", F.explode(F.array(F.add_months(today, -months), today)))
        .groupBy(CUSTOMER_UNIQUE_ID, as_of)
        .agg(
            F.max(F.when(in_history, F.to_date(PURCHASED_AT))).alias("last_day"),
            F.count_if(in_history).alias("past_orders"),
            or_zero(F.sum(F.when(in_history, F.col("total_payment")))).alias(
                "past_spend"
            ),
            F.count_if(in_horizon).alias("next_orders"),
            or_zero(F.sum(F.when(in_horizon, F.col("total_payment")))).alias(
                "next_spend"
            ),
        )
    )
    order_count = F.col("past_orders")
    recency_days = F.datediff(as_of, "last_day")
    avg_order_value = F.greatest(
        F.col("past_spend").cast("double") / order_count, F.lit(0.0)
    )
    return snapshots.filter(order_count > 0).withColumns(
        {
            "is_current": as_of == today,
            "log_orders": F.log(order_count),
            "came_back": (order_count > 1).cast("int"),
            "idle_years": recency_days / 365,
            "log_idle_days": F.log1p(recency_days),
            "log_order_value": F.log1p(avg_order_value),
        }
    )


def repeat_purchase_propensity(
    market: Marketplace, run: TrainingRun, cutoff: date, months: int = 3
) -> DataFrame:
    """Predict each existing customer's probability of ordering again within `months` of `cutoff`.

    Orders from `cutoff` onwards are used only for the `bought_again` evaluation label.
    """
    snapshots = materialize(
        _build_customer_snapshots(market.orders, market, cutoff, months)
    )
    label = F.col("next_orders") > 0
    train_df = snapshots.filter(~F.col("is_current"))
    model = LinearModel.fit(train_df, "binomial", _PROPENSITY_FEATURES, label)
    run.save("weights", model.to_table(run.spark))

    scored = snapshots.filter("is_current").select(
        CUSTOMER_UNIQUE_ID,
        "past_orders",
        label.alias("bought_again"),
        model.prediction().alias("repeat_probability"),
    )
    predictions = run.save("predictions", scored)
    run.finish(
        evaluate_probabilities(predictions, "bought_again", "repeat_probability")
    )
    return predictions


def score_repeat_purchase(
    market: Marketplace, run: TrainingRun, today: date
) -> DataFrame:
    """Score each customer as of `today` using a saved `repeat_purchase_propensity` run."""
    model = LinearModel.from_table(run.load("weights"))
    snapshots = _build_customer_snapshots(
        market.orders, market, today, months=1
    ).filter("is_current")
    return snapshots.select(
        CUSTOMER_UNIQUE_ID, model.prediction().alias("repeat_probability")
    )


def customer_value_forecast(
    market: Marketplace, run: TrainingRun, cutoff: date | None = None, months: int = 12
) -> DataFrame:
    """Forecast each customer's delivered orders and spend for the `months` from `cutoff`.

    `cutoff` defaults to the day after the last day with significant order volume, which makes it
    robust to outlier dates.

    A Poisson regression predicts future orders per past order, a rate that extrapolates to
    high-volume resellers. Each order is valued at the customer's average order value, shrunk
    towards the global mean. The model is evaluated by RMSE on held-out customers over the last
    `months`, against a baseline that predicts the mean. The forecast is null if the history is
    shorter than `months`.
    """
    orders = delivered_orders(market)
    snapshots = materialize(
        _build_customer_snapshots(
            orders, market, cutoff or _infer_cutoff_date(orders), months
        )
    )
    order_count = F.col("past_orders")
    is_current = F.col("is_current")
    is_holdout = F.xxhash64(CUSTOMER_UNIQUE_ID) >= _HOLDOUT_THRESHOLD

    train_df = snapshots.filter(~is_current & ~is_holdout)
    rate = F.col("next_orders") / order_count
    model = LinearModel.fit(
        train_df, "poisson", _RATE_FEATURES, rate, weight=order_count
    )
    run.save("weights", model.to_table(run.spark))
    is_trained = F.lit(not train_df.isEmpty())

    def compute_params(df: DataFrame) -> DataFrame:
        avg_order_value = F.try_divide(
            F.sum("past_spend").cast("double"), F.sum(order_count)
        )
        return df.agg(avg_order_value.alias("order_value"), is_trained.alias("trained"))

    params = run.save("basis", compute_params(snapshots.filter(is_current))).first()
    scored = _with_forecast(snapshots.filter(is_current), model, params).select(
        _FORECAST_COLUMNS
    )
    predictions = run.save("predictions", scored)

    actual = F.col("next_spend").cast("double")
    metrics = _with_forecast(
        snapshots.filter(~is_current & is_holdout),
        model,
        compute_params(train_df).first(),
    ).agg(
        F.count("*").alias("held_out_rows"),
        F.sum("forecast_spend").alias("forecast_spend"),
        F.sum(actual).alias("actual_spend"),
        F.sqrt(F.avg((F.col("forecast_spend") - actual) ** 2)).alias("rms_error"),
        F.stddev_pop(actual).alias("baseline_rms_error"),
    )
    run.finish(metrics)
    return predictions


def score_customer_value(
    market: Marketplace, run: TrainingRun, today: date | None = None
) -> DataFrame:
    """Forecast each customer's value from `today` over the horizon a saved run was trained for."""
    orders = delivered_orders(market)
    model = LinearModel.from_table(run.load("weights"))
    snapshots = _build_customer_snapshots(
        orders, market, today or _infer_cutoff_date(orders), 1
    ).filter("is_current")
    return _with_forecast(snapshots, model, run.load("basis").first()).select(
        _FORECAST_COLUMNS
    )


def _with_forecast(snapshots: DataFrame, model: LinearModel, params: Row) -> DataFrame:
    order_count = F.col("past_orders")
    spend = F.col("past_spend").cast("double")
    forecast_orders = F.when(F.lit(params.trained), model.prediction() * order_count)
    order_value = (spend + _PRIOR_ORDERS * (params.order_value or 0.0)) / (
        order_count + _PRIOR_ORDERS
    )
    return snapshots.withColumns(
        {
            "forecast_from": F.col("as_of"),
            "forecast_orders": forecast_orders,
            "forecast_spend": forecast_orders * F.greatest(order_value, F.lit(0.0)),
        }
    )


def _infer_cutoff_date(orders: DataFrame) -> date | None:
    """Return the day after the last date with at least two orders and 10% of median daily volume.

    If no date has two orders, fall back to the day after the median distinct order date.
    """
    daily_counts = (
        filter_dated_orders(orders)
        .groupBy(F.to_date(PURCHASED_AT).alias("day"))
        .count()
    )
    meets_threshold = F.col("count") >= F.greatest(
        F.lit(2), daily_counts.agg(F.median("count")).scalar() / 10
    )
    last_date = F.coalesce(F.max("busy_day"), F.percentile_approx("day", 0.5))
    flagged = daily_counts.withColumn("busy_day", F.when(meets_threshold, F.col("day")))
    return flagged.agg(F.date_add(last_date, 1)).first()[0]
