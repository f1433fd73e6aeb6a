"""Entry points for `stallwise.models`: each trains and saves a model, and returns its predictions.

Training runs are stored in `<output_dir>/models/<function name>`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallwise.models import clusters, delivery, demand, loyalty, recommendations
from stallwise.models.runs import TrainingRun
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.scratch import resolve_output_folder

# By default, models are trained on purchases before this date and evaluated on the rest.
CUTOFF = date(2024, 9, 1)

# Default start of the demand forecast (a Monday), and the Black Fridays before and after it.
FORECAST_START = date(2024, 11, 4)
SALE_DAYS = (date(2023, 11, 24), date(2024, 11, 29))


def _start_training_run(
    spark: SparkSession, output_dir: str | None, name: str
) -> TrainingRun:
    return TrainingRun.start(
        spark, f"{resolve_output_folder(spark, output_dir)}/models/{name}"
    )


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict, at purchase time, the probability that an order arrives after its promised date."""
    run = _start_training_run(spark, output_dir, "late_delivery_risk")
    return delivery.late_delivery_risk(
        Marketplace.from_folder(spark, data_dir), run, cutoff
    )


def delivery_days_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict, at purchase time, how many days a delivery will take."""
    run = _start_training_run(spark, output_dir, "delivery_days_estimate")
    return delivery.delivery_days_estimate(
        Marketplace.from_folder(spark, data_dir), run, cutoff
    )


def repeat_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that a customer orders again within three months."""
    run = _start_training_run(spark, output_dir, "repeat_purchase_propensity")
    return loyalty.repeat_purchase_propensity(
        Marketplace.from_folder(spark, data_dir), run, cutoff
    )


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast each customer's order count and spend over the next twelve months."""
    run = _start_training_run(spark, output_dir, "customer_value_forecast")
    return loyalty.customer_value_forecast(
        Marketplace.from_folder(spark, data_dir), run, cutoff
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    run = _start_training_run(spark, output_dir, "customer_clusters")
    return clusters.customer_clusters(Marketplace.from_folder(spark, data_dir), run)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Recommend five products to each customer that they haven't bought yet."""
    run = _start_training_run(spark, output_dir, "product_recommendations")
    market = Marketplace.from_folder(spark, data_dir)
    return recommendations.product_recommendations(market, run, cutoff)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_START,
    sale_days: Sequence[date] = SALE_DAYS,
) -> DataFrame:
    """Forecast weekly orders per state, eight weeks ahead."""
    run = _start_training_run(spark, output_dir, "demand_forecast")
    return demand.demand_forecast(
        Marketplace.from_folder(spark, data_dir), run, cutoff, sale_days
    )
