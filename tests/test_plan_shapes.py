"""Properties of the physical plans that the jobs rely on when tables are large."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.models.delivery import score_delivery_days
from stallwise.models.recommendations import popular_candidates
from stallwise.models.runs import TrainingRun
from stallwise.operators.joins import build_prefilter
from stallwise.queries import predictions
from stallwise.reports import delivery, products, regions, sales, sellers
from stallwise.sources.schemas import CUSTOMERS, ITEMS, ORDERS
from tests.support import settings, track_shuffle_rows

pytestmark = pytest.mark.usefixtures("like_large_data")

# AQE skew thresholds, scaled down. Skewed partitions must split without forceOptimizeSkewedJoin.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_monthly_totals_use_pushdown_pruning_and_preaggregation(
    spark, messy_dir, plan_of
):
    plan = plan_of(sales.monthly_totals(Marketplace.from_folder(spark, messy_dir)))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,price:decimal(18,2)>" in plan
    assert len(re.findall(r"Arguments: hashpartitioning\(order_id", plan)) == 2
    assert plan.index("partial_sum(price#") < plan.index("Join type")


@pytest.mark.parametrize(
    "report", [regions.top_cities_per_state, sellers.top_sellers_per_state]
)
def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir, plan_of, report):
    plan = plan_of(report(Marketplace.from_folder(spark, messy_dir)))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) <= 1


@pytest.mark.parametrize(
    "report", [products.frequently_bought_together, sellers.seller_scorecard]
)
def test_no_cartesian_nested_loop_or_broadcast_joins(spark, messy_dir, plan_of, report):
    plan = plan_of(report(Marketplace.from_folder(spark, messy_dir)))
    assert not re.search("CartesianProduct|NestedLoop|BroadcastExchange", plan)


@pytest.mark.parametrize("max_bytes, left", [(1000, 3), (50, 100)])
def test_keys_are_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, max_bytes, left
):
    monkeypatch.setattr("stallwise.operators.joins._MAX_KEY_BYTES", max_bytes)
    df, keys_df = (spark.range(n).select(F.col("id").cast("string")) for n in (100, 3))
    filtered_df = df.transform(build_prefilter(keys_df, "id"))
    assert filtered_df.count() == left
    assert ("BroadcastExchange" in plan_of(filtered_df)) == (left == 3)


@pytest.mark.parametrize(
    "report",
    [sales.overview_kpis, regions.state_concentration, delivery.daily_open_orders],
)
def test_hot_key_triggers_skew_join_optimization(spark, plan_of, report):
    def make_df(spec, **columns):
        return spark.range(30_000, numPartitions=8).withColumns(columns).to(spec.schema)

    row_id = F.col("id").cast("string")
    skewed_id = F.when(F.col("id") % 3 == 0, "0").otherwise(row_id)
    purchased_at = F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(10**13))).cast(
        "timestamp_ntz"
    )
    order_cols = {
        "order_status": F.lit("delivered"),
        "order_purchase_timestamp": purchased_at,
    }
    market = Marketplace.from_frames(
        customers=make_df(
            CUSTOMERS, customer_id=row_id, customer_state=F.substring(row_id, 1, 1)
        ),
        market_orders=make_df(
            ORDERS, order_id=row_id, customer_id=skewed_id, **order_cols
        ),
        order_items=make_df(ITEMS, order_id=skewed_id, product_id=F.md5(row_id)),
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        result = report(market)
        result.collect()
        assert "skew=true" in plan_of(result)


def test_overview_distinct_counts_avoid_expand(spark, messy_dir, plan_of):
    assert "Expand" not in plan_of(
        sales.overview_kpis(Marketplace.from_folder(spark, messy_dir))
    )


def test_popular_candidates_shuffles_only_high_depth_customers(spark):
    depth = F.when(F.col("id") == 0, 1500).otherwise(6).cast("long")
    customers_df = (
        spark.range(20_000).select("id", depth).toDF("customer_unique_id", "depth")
    )
    popular_df = spark.range(1, 2001).select("id", "id").toDF("product_id", "position")
    with track_shuffle_rows(spark) as shuffle_rows:
        assert popular_candidates(customers_df, popular_df).count() == 19_999 * 6 + 1500
    assert shuffle_rows() < 3000


def test_orders_are_not_shuffled_on_low_cardinality_features(
    spark, messy_dir, tmp_path, plan_of
):
    predictions.delivery_days_estimate(spark, messy_dir, str(tmp_path))
    run = TrainingRun.latest(spark, f"{tmp_path}/models/delivery_days_estimate")
    plan = plan_of(score_delivery_days(Marketplace.from_folder(spark, messy_dir), run))
    assert not re.search(r"hashpartitioning\((method|state|season)", plan)
