"""Models beat their baselines on held-out data, avoid data leakage, and can be reloaded."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.models import clusters, delivery, demand, loyalty
from stallwise.models.runs import TrainingRun
from stallwise.plans.concurrency import run_concurrently
from stallwise.queries import predictions
from stallwise.queries.plain_sql import read_sql
from stallwise.queries.predictions import CUTOFF, FORECAST_START, SALE_DAYS
from stallwise.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tests.support import add_rows, assert_rows, collect_sorted, sql_rows

DELIVERIES_SQL = f"""
    SELECT order_id,
           order_purchase_timestamp >= '{CUTOFF}' AS held_out,
           order_delivered_customer_date > order_estimated_delivery_date AS late,
           epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
    FROM market_orders
    WHERE order_status = 'delivered' AND days IS NOT NULL
"""


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Provide a function that trains a model once on the sample and returns (predictions, run)."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    cache = {}

    def train(name):
        if name not in cache:
            cache[name] = getattr(predictions, name)(spark, sample_dir, output_dir)
        return cache[name], TrainingRun.latest(spark, f"{output_dir}/models/{name}")

    return train


@pytest.fixture
def market(spark, sample_dir):
    return Marketplace.from_folder(spark, sample_dir)


@pytest.fixture
def new_run(spark, tmp_path):
    return TrainingRun.start(spark, str(tmp_path))


def with_orders(market, orders):
    return Marketplace(
        lambda spec: orders if spec.name == "market_orders" else market.table(spec)
    )


def delay_held_out(market, *columns):
    delay = F.make_dt_interval(days=(F.to_date(PURCHASED_AT) >= CUTOFF).cast("int") * 9)
    return with_orders(
        market, market.orders.withColumns({c: F.col(c) + delay for c in columns})
    )


def auc(labels, scores):
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_late_risk_meets_auc_threshold_and_is_calibrated(trained, sample_dir):
    result, run = trained("late_delivery_risk")
    label_sql = f"SELECT order_id, late FROM ({DELIVERIES_SQL}) WHERE held_out AND late IS NOT NULL"
    assert_rows(result.select("order_id", "is_late"), sql_rows(sample_dir, label_sql))
    _, labels, probabilities = zip(*result.collect())
    assert auc(labels, probabilities) >= 0.70
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)
    assert run.quality().first().auc == pytest.approx(
        auc(labels, probabilities), abs=0.001
    )


def test_late_risk_does_not_leak_post_purchase_data(trained, market, new_run):
    delayed = delay_held_out(market, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    rerun = delivery.late_delivery_risk(delayed, new_run, CUTOFF)
    result, _ = trained("late_delivery_risk")
    assert collect_sorted(rerun.drop("is_late")) == collect_sorted(
        result.drop("is_late")
    )


def test_delivery_estimate_beats_median_baseline(trained, sample_dir):
    result, run = trained("delivery_days_estimate")
    expected = sql_rows(
        sample_dir, f"SELECT order_id, days FROM ({DELIVERIES_SQL}) WHERE held_out"
    )
    assert_rows(result.select("order_id", "actual_days"), expected)
    train_median_sql = f"SELECT median(days) FROM ({DELIVERIES_SQL}) WHERE NOT held_out"
    [(median,)] = sql_rows(sample_dir, train_median_sql)
    _, actual, predicted = map(np.array, zip(*result.collect()))
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - median).mean()
    assert run.quality().first().mean_error_days == pytest.approx(
        np.abs(actual - predicted).mean()
    )


def test_delivery_estimate_does_not_leak_outcome_or_promised_date(
    trained, market, new_run
):
    delayed = delay_held_out(market, APPROVED_AT, SHIPPED_AT, DELIVERED_AT, PROMISED_AT)
    rerun = delivery.delivery_days_estimate(delayed, new_run, CUTOFF).drop(
        "actual_days"
    )
    assert collect_sorted(rerun) == collect_sorted(
        trained("delivery_days_estimate")[0].drop("actual_days")
    )


def test_repeat_propensity_meets_auc_threshold(trained, sample_dir):
    result, _ = trained("repeat_purchase_propensity")
    customers_sql = f"""
        SELECT customer_unique_id,
               count(*) FILTER (order_purchase_timestamp < '{CUTOFF}') AS past_orders,
               count(*) FILTER (order_purchase_timestamp < '2024-12-01') > past_orders
        FROM market_orders JOIN customers USING (customer_id)
        WHERE customer_unique_id IS NOT NULL
        GROUP BY customer_unique_id
        HAVING past_orders > 0
    """
    assert_rows(result.drop("repeat_probability"), sql_rows(sample_dir, customers_sql))
    _, _, labels, probabilities = zip(*result.collect())
    assert auc(labels, probabilities) >= 0.75


def test_repeat_propensity_does_not_leak_future_orders(trained, market, new_run):
    history = with_orders(market, market.orders.where(F.to_date(PURCHASED_AT) < CUTOFF))
    rerun = loyalty.repeat_purchase_propensity(history, new_run, CUTOFF).drop(
        "bought_again"
    )
    assert collect_sorted(rerun) == collect_sorted(
        trained("repeat_purchase_propensity")[0].drop("bought_again")
    )


@pytest.mark.parametrize(
    "name, score",
    [
        ("late_delivery_risk", delivery.score_late_risk),
        ("delivery_days_estimate", delivery.score_delivery_days),
        (
            "repeat_purchase_propensity",
            partial(loyalty.score_repeat_purchase, today=CUTOFF),
        ),
        ("customer_clusters", clusters.score_clusters),
        ("customer_value_forecast", loyalty.score_customer_value),
    ],
)
def test_saved_model_reproduces_predictions(trained, market, name, score):
    result, run = trained(name)
    scored = score(market, run)
    assert set(collect_sorted(result.select(scored.columns))) <= set(
        collect_sorted(scored)
    )


def test_value_forecast_is_accurate_on_held_out_months(spark, samples, new_run):
    # Use a six-month horizon: the sample is too short to both train on and hold out a full year.
    data_dir = f"{samples}/sf0.1"
    start = date(2024, 8, 1)
    market = Marketplace.from_folder(spark, data_dir)
    result = loyalty.customer_value_forecast(market, new_run, start, months=6).collect()
    future_spend_sql = f"""
        SELECT customer_unique_id, coalesce(sum(payment_value), 0)::DOUBLE
        FROM order_payments JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE order_status = 'delivered'
          AND order_purchase_timestamp BETWEEN '{start}' AND '2025-02-01'
        GROUP BY ALL
    """
    spend_by_customer = dict(sql_rows(data_dir, future_spend_sql))
    actual = np.array(
        [spend_by_customer.get(row.customer_unique_id, 0.0) for row in result]
    )
    forecast = np.array([row.forecast_spend for row in result])
    assert {row.forecast_from for row in result} == {start}
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert auc(actual > 0, forecast) >= 0.75
    assert np.sqrt(np.mean((forecast - actual) ** 2)) < 0.95 * actual.std()


def test_annual_value_forecast_is_accurate_on_held_out_customers(
    spark, samples, new_run
):
    loyalty.customer_value_forecast(
        Marketplace.from_folder(spark, f"{samples}/sf0.1"), new_run
    )
    metrics = new_run.quality().first()
    assert metrics.held_out_rows > 1000
    assert metrics.forecast_spend == pytest.approx(metrics.actual_spend, rel=0.15)
    assert metrics.rms_error < 0.9 * metrics.baseline_rms_error


def test_value_forecast_ignores_outlier_date(spark, trained, market, new_run, tmp_path):
    data_dir = add_rows(
        tmp_path / "in", market_orders=[("stray", None, "delivered", "2052-01-01")]
    )
    orders = market.orders.union(Marketplace.from_folder(spark, data_dir).orders)
    rerun = loyalty.customer_value_forecast(with_orders(market, orders), new_run)
    assert collect_sorted(rerun) == collect_sorted(
        trained("customer_value_forecast")[0]
    )


def test_clusters_are_compact_and_converged(trained, sample_dir):
    result, run = trained("customer_clusters")
    rfm_rows = sql_rows(sample_dir, read_sql("reports", "customer_rfm_scores"))
    assert_rows(result.drop("cluster_id"), [row[:4] for row in rfm_rows])

    rows = result.collect()
    points = np.array([(r[1], math.log(r[2]), math.log1p(max(r[3], 0))) for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_share = (
        sq_distances[np.arange(len(labels)), labels].sum() / (points**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert np.array(run.load("centres").first().centres) == pytest.approx(
        centroids, abs=0.002
    )
    assert unexplained_share <= 0.45
    assert run.quality().first().unexplained_share == pytest.approx(
        unexplained_share, rel=0.01
    )


def test_recommendations_match_brute_force_scoring(
    spark, data_dir, sample_dir, tmp_path
):
    purchases_sql = f"""
        SELECT customer_unique_id, order_id, product_id, order_purchase_timestamp < '{CUTOFF}'
        FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    """
    history = defaultdict(set)
    held_out = defaultdict(set)
    baskets = defaultdict(set)
    for customer, order, product, in_history in sql_rows(data_dir, purchases_sql):
        if None not in (customer, product, in_history):
            (history if in_history else held_out)[customer].add(product)
            if in_history:
                baskets[order].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    neighbors = defaultdict(list)
    for (source, target), count in pair_counts.items():
        if count >= 2:
            neighbors[source].append((-count / (buyer_counts[source] + 3), target))

    def get_top_five(customer, *candidate_lists):
        selected = []
        for product in (
            product for products in candidate_lists for product in products
        ):
            if product not in history[customer] and product not in selected:
                selected.append(product)
            if len(selected) == 5:
                break
        return selected

    expected = {}
    for customer, products in history.items():
        candidates = sorted(
            neighbor for product in products for neighbor in neighbors[product]
        )
        expected[customer] = get_top_five(
            customer, (target for _, target in candidates), popular
        )
    result = predictions.product_recommendations(spark, data_dir, str(tmp_path))
    assert_rows(
        result, [(c, *ranked) for c in expected for ranked in enumerate(expected[c], 1)]
    )

    if data_dir == sample_dir:
        evaluated = [c for c in history if held_out[c] - history[c]]
        hits = sum(not held_out[c].isdisjoint(expected[c]) for c in evaluated)
        baseline_hits = sum(
            not held_out[c].isdisjoint(get_top_five(c, popular)) for c in evaluated
        )
        assert hits >= 2 * baseline_hits
        run = TrainingRun.latest(spark, f"{tmp_path}/models/product_recommendations")
        expected_metrics = (
            len(evaluated),
            hits / len(evaluated),
            baseline_hits / len(evaluated),
        )
        assert_rows(run.quality().drop("run_id"), [expected_metrics])


def test_demand_forecast_beats_recent_mean_without_leakage(spark, samples, new_run):
    data_dir = f"{samples}/sf0.1"
    query = """
        SELECT customer_state, date_trunc('week', order_purchase_timestamp)::DATE, count(*)
        FROM market_orders JOIN customers USING (customer_id)
        WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        GROUP BY ALL
    """
    orders = Counter(
        {(state, week): count for state, week, count in sql_rows(data_dir, query)}
    )
    states = {state for state, week in orders if week < FORECAST_START}
    weeks = [FORECAST_START + timedelta(weeks=offset) for offset in range(-8, 8)]

    result = predictions.demand_forecast(spark, data_dir)
    actual = [
        (state, week, orders[state, week]) for state in states for week in weeks[8:]
    ]
    assert_rows(result.drop("forecast_orders"), actual)
    baseline = {
        state: np.mean([orders[state, week] for week in weeks[:8]]) for state in states
    }
    error = sum(
        abs(row.actual_orders - row.forecast_orders) for row in result.collect()
    )
    assert error <= 0.9 * sum(
        abs(count - baseline[state]) for state, _, count in actual
    )

    market = Marketplace.from_folder(spark, data_dir)
    history = with_orders(
        market, market.orders.where(F.to_date(PURCHASED_AT) < FORECAST_START)
    )
    rerun = demand.demand_forecast(history, new_run, FORECAST_START, SALE_DAYS)
    assert collect_sorted(rerun.drop("actual_orders")) == collect_sorted(
        result.drop("actual_orders")
    )


@pytest.fixture(params=["messy", "empty", "no past", "no recent past"])
def thin_dir(request, tmp_path):
    """Return a directory of tables with little or no training data."""
    if request.param in ("messy", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    day = "2024-12-01" if request.param == "no past" else "2020-01-01"
    orders = [
        (order_id, "c", "delivered", day, None, None, day, day) for order_id in "ab"
    ]
    customers = [("c", "person", None, None, "SP")]
    add_rows(tmp_path, order_items=[], order_payments=[])
    return add_rows(tmp_path, market_orders=orders, customers=customers)


def test_predictions_stay_in_range_on_sparse_data(spark, thin_dir, messy_dir):
    upper_bounds = {
        "late_delivery_risk": 1,
        "delivery_days_estimate": 1e4,
        "repeat_purchase_propensity": 1,
        "customer_clusters": 3,
        "demand_forecast": 1e4,
        "customer_value_forecast": 1e9,
    }

    def assert_in_range(name):
        for *_, prediction in getattr(predictions, name)(spark, thin_dir).collect():
            if name == "customer_value_forecast" and thin_dir != messy_dir:
                assert prediction is None, "a forecast without a year of history"
            else:
                assert 0 <= prediction <= upper_bounds[name], name

    run_concurrently(spark, assert_in_range, upper_bounds)
