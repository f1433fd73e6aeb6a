"""Predict at purchase time how long a delivery will take, and whether it will be late.

Each delivery stage has its own factors: approval depends on the payment method, handling on the
seller, and transit on the state and the season. Each method, seller, state and calendar month is
target-encoded with its historical stage duration, and a regression combines these features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero
from stallwise.functions.orders import is_late
from stallwise.functions.times import seconds_to_days, days_between, is_before
from stallwise.models.linear import LinearModel, evaluate_probabilities
from stallwise.models.runs import TrainingRun
from stallwise.operators.joins import broadcast_if_small, estimate_broadcast_bytes
from stallwise.reports.base import CUSTOMER_STATE, filter_dated_orders, join_customers
from stallwise.reports.delivery import STAGES, deliveries
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PROMISED_AT, PURCHASED_AT
from stallwise.sources.scratch import materialize

# Maps each categorical factor known at purchase time to the delivery stage it affects.
_FACTOR_STAGES = {
    "seller": "handling",
    "method": "approval",
    "state": "transit",
    "season": "transit",
}

# Smooth each encoding with this many average orders, so one slow delivery can't dominate it.
_PRIOR_ORDERS = 3

_DAYS_FEATURES = [*(f"{factor}_time" for factor in _FACTOR_STAGES), "expected_time"]
_RISK_FEATURES = [*_DAYS_FEATURES, "promised_time"]


def _log_days(days: Column) -> Column:
    """Log-transform a duration to limit the effect of outliers; negative values become null."""
    return F.when(days >= 0, F.log1p(days))


def _log_stage_duration(factor: str) -> Column:
    return _log_days(days_between(*STAGES[_FACTOR_STAGES[factor]]))


def _first_value_per_order(
    df: DataFrame, sort_col: str, value_col: str, alias: str
) -> DataFrame:
    first_value = F.min(F.struct(sort_col, value_col))[value_col]
    return (
        df.dropna(subset=["order_id", value_col])
        .groupBy("order_id")
        .agg(first_value.alias(alias))
    )


def _with_factors(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Add a string column for each factor in `_FACTOR_STAGES`.

    The seller comes from the first order item and the method from the first payment.
    """
    sellers = _first_value_per_order(
        market.items, "order_item_id", "seller_id", "seller"
    )
    methods = _first_value_per_order(
        market.payments, "payment_sequential", "payment_type", "method"
    )
    return (
        join_customers(orders, market, "left")
        .join(sellers, "order_id", "left")
        .join(methods, "order_id", "left")
        .withColumns(
            {
                "state": F.col(CUSTOMER_STATE),
                "season": F.month(PURCHASED_AT).cast("string"),
            }
        )
        .select(*orders.drop("customer_id").columns, *_FACTOR_STAGES)
    )


def _fit_target_encodings(train_df: DataFrame) -> DataFrame:
    """Count `orders` and sum log stage durations (`time`) per factor (`cause`) and `level`."""
    factor_structs = (
        F.struct(
            F.lit(factor).alias("cause"),
            F.col(factor).alias("level"),
            _log_stage_duration(factor).alias("time"),
        )
        for factor in _FACTOR_STAGES
    )
    return (
        train_df.select(F.inline(F.array(*factor_structs)))
        .groupBy("cause", "level")
        .agg(F.count("time").alias("orders"), F.sum("time").alias("time"))
    )


def _with_features(
    orders: DataFrame, encodings: DataFrame, in_profiles: bool = False
) -> DataFrame:
    """Add smoothed target-encoded duration features.

    Set `in_profiles` if `encodings` was fitted on these orders, to use leave-one-out encoding.

    Lookup size is estimated per factor. Method, state and season have low cardinality and are
    broadcast, which avoids shuffling orders on a skewed join key.
    """
    mean = F.try_divide(F.sum("time"), F.sum("orders"))
    factor_stats = dict(
        encodings.groupBy("cause")
        .agg(F.struct(mean, estimate_broadcast_bytes("level")))
        .collect()
    )
    for factor in _FACTOR_STAGES:
        global_mean, size_bytes = factor_stats.get(factor, (None, 0))
        own_duration = _log_stage_duration(factor) if in_profiles else F.lit(None)
        smoothed_sum = (
            or_zero("time")
            - or_zero(own_duration)
            + _PRIOR_ORDERS * (global_mean or 0.0)
        )
        smoothed_count = (
            or_zero("orders") - own_duration.isNotNull().cast("int") + _PRIOR_ORDERS
        )
        lookup = encodings.filter(F.col("cause") == factor).select(
            F.col("level").alias(factor), "orders", "time"
        )
        orders = (
            orders.join(broadcast_if_small(lookup, size_bytes), factor, "left")
            .withColumn(f"{factor}_time", (smoothed_sum / smoothed_count).cast("float"))
            .drop("orders", "time")
        )
    expected_days = (
        F.expm1("method_time") + F.expm1("seller_time") + F.expm1("state_time")
    )
    return orders.withColumn("expected_time", F.log1p(expected_days))


def _with_promised_time(orders: DataFrame) -> DataFrame:
    log_promised_days = _log_days(days_between(PURCHASED_AT, PROMISED_AT))
    return orders.withColumn("promised_time", or_zero(log_promised_days))


def _train(
    train_df: DataFrame,
    run: TrainingRun,
    family: str,
    features: list[str],
    label: Column,
) -> None:
    encodings = run.save("profiles", _fit_target_encodings(train_df))
    examples = _with_features(train_df, encodings, in_profiles=True).filter(
        label.isNotNull()
    )
    run.save(
        "weights",
        LinearModel.fit(examples, family, features, label).to_table(run.spark),
    )


def _predict(orders: DataFrame, run: TrainingRun) -> DataFrame:
    model = LinearModel.from_table(run.load("weights"))
    features_df = _with_features(orders, run.load("profiles"))
    return features_df.select(*orders.columns, model.prediction().alias("prediction"))


def _predicted_days() -> Column:
    return F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days")


def late_delivery_risk(
    market: Marketplace, run: TrainingRun, cutoff: date
) -> DataFrame:
    """Train on deliveries purchased before `cutoff` and predict late probability for the rest."""
    eligible = _with_promised_time(
        filter_dated_orders(deliveries(market)).filter(F.col(PROMISED_AT).isNotNull())
    )
    orders = materialize(_with_factors(eligible, market))
    is_train = is_before(PURCHASED_AT, cutoff)
    _train(orders.filter(is_train), run, "binomial", _RISK_FEATURES, is_late())

    scored = _predict(orders.filter(~is_train), run).select(
        "order_id",
        is_late().alias("is_late"),
        F.col("prediction").alias("late_probability"),
    )
    predictions = run.save("predictions", scored)
    run.finish(evaluate_probabilities(predictions, "is_late", "late_probability"))
    return predictions


def score_late_risk(market: Marketplace, run: TrainingRun) -> DataFrame:
    """Score each dated order that has a promised date using a saved `late_delivery_risk` run."""
    eligible = _with_promised_time(
        filter_dated_orders(market.orders).filter(F.col(PROMISED_AT).isNotNull())
    )
    scored = _predict(_with_factors(eligible, market), run)
    return scored.select("order_id", F.col("prediction").alias("late_probability"))


def delivery_days_estimate(
    market: Marketplace, run: TrainingRun, cutoff: date
) -> DataFrame:
    """Train on deliveries purchased before `cutoff` and predict delivery days for the rest.

    The promised date is not a feature, as the estimate is meant to replace it. The model is
    evaluated by mean absolute error against a baseline that always predicts the training median.
    """
    labelled = filter_dated_orders(deliveries(market)).withColumn(
        "actual_days", seconds_to_days(F.col("wait"))
    )
    orders = materialize(_with_factors(labelled.drop(PROMISED_AT), market))
    is_train = is_before(PURCHASED_AT, cutoff)
    actual = F.col("actual_days")
    _train(orders.filter(is_train), run, "gaussian", _DAYS_FEATURES, _log_days(actual))

    scored = _predict(orders.filter(~is_train), run).select(
        "order_id", actual, _predicted_days()
    )
    predictions = run.save("predictions", scored)
    median = (
        orders.filter(is_train).agg(F.percentile_approx(actual, 0.5, 1000)).scalar()
    )
    metrics = predictions.withColumn("median", median).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("mean_error_days"),
        F.avg(F.abs(actual - F.col("median"))).alias("baseline_error_days"),
    )
    run.finish(metrics)
    return predictions


def score_delivery_days(market: Marketplace, run: TrainingRun) -> DataFrame:
    """The likely delivery days of every dated order, from a saved `delivery_days_estimate` run."""
    scored = _predict(_with_factors(filter_dated_orders(market.orders), market), run)
    return scored.select("order_id", _predicted_days())
