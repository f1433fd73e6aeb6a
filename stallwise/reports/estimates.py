"""Approximate metrics from fixed-size sketches, for cases where exact results don't justify a sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.orders import purchase_month
from stallwise.functions.times import seconds_to_days
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_STATE,
    filter_dated_orders,
    delivered_orders,
    payment_totals,
    identified_customer_orders,
    join_customers,
)
from stallwise.reports.delivery import deliveries
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PURCHASED_AT

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

# Monthly sketch names, mapped to the ID column whose distinct values they count.
SKETCH_ID_COLUMNS = {
    "orders": "order_id",
    "people": CUSTOMER_UNIQUE_ID,
    "sellers": "seller_id",
    "products": "product_id",
}


def monthly_sketches(market: Marketplace) -> DataFrame:
    """Count delivered line items and build HLL sketches of `SKETCH_ID_COLUMNS` per purchase month."""
    orders = join_customers(
        filter_dated_orders(delivered_orders(market)), market, "left"
    )
    items = market.items.join(
        orders.select("order_id", CUSTOMER_UNIQUE_ID, purchase_month()), "order_id"
    )
    return items.groupBy("month").agg(
        F.count("*").alias("total_lines"),
        *(
            F.hll_sketch_agg(id_col, HLL_LG_CONFIG_K).alias(name)
            for name, id_col in SKETCH_ID_COLUMNS.items()
        ),
    )


def merge_sketches(sketches: DataFrame, periods: Column) -> DataFrame:
    """Merge `monthly_sketches` to estimate distinct counts per period without the source data.

    `periods` is the array of period names that a row's `month` belongs to, such as its year.
    """
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCH_ID_COLUMNS
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("total_lines").alias("total_lines"), *estimates)
    )


def approx_distinct_kpis(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers, sellers and products per month and overall ('all')."""
    return merge_sketches(sketches, F.array("month", F.lit("all")))


def approx_rolling_customers(
    market: Marketplace, spans: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Estimate distinct customers over rolling windows of `spans` days, for each day with orders."""
    daily_sketches = (
        identified_customer_orders(market.orders, market)
        .groupBy(F.to_date(PURCHASED_AT).alias("purchase_date"))
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg(CUSTOMER_UNIQUE_ID, HLL_LG_CONFIG_K).alias("people"),
        )
    )
    # Partition by date bucket for parallelism. Each bucket gets a copy of the previous one for lookback.
    epoch_day = F.unix_date("purchase_date")
    date_bucket = F.floor(epoch_day / max(spans))
    bucket_window = Window.partitionBy("stretch").orderBy(epoch_day)

    def estimate_rolling_customers(span: int) -> Column:
        merged_sketch = F.hll_union_agg("people").over(
            bucket_window.rangeBetween(1 - span, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return (
        daily_sketches.withColumn(
            "stretch", F.explode(F.array(date_bucket, date_bucket + 1))
        )
        .withColumns(
            {
                f"approx_people_{span}d": estimate_rolling_customers(span)
                for span in spans
            }
        )
        .filter(F.col("stretch") == date_bucket)
        .drop("stretch", "people")
    )


def approx_delivery_percentiles(
    market: Marketplace, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days by state and purchase year, within `rank_error`."""
    percentiles = F.percentile_approx(
        seconds_to_days(F.col("wait")), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        join_customers(filter_dated_orders(deliveries(market)), market, "left")
        .groupBy(CUSTOMER_STATE, F.year(PURCHASED_AT).alias("purchase_year"))
        .agg(
            F.count("*").alias("total_orders"),
            percentiles[0].alias("p50_days"),
            percentiles[1].alias("p90_days"),
            percentiles[2].alias("p99_days"),
        )
    )


def approx_order_value_thresholds(
    market: Marketplace, rank_error: float = 0.0004
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the amount paid per order, within `rank_error`."""
    order_totals = payment_totals(
        market.payments.dropna(subset=["order_id", "payment_value"])
    )
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    summary = order_totals.agg(
        F.count("*").alias("total_orders"),
        F.percentile_approx(
            "total_payment", probabilities, round(1 / rank_error)
        ).alias("marks"),
    )
    thresholds = summary.select(
        "total_orders", F.posexplode("marks").alias("index", "threshold")
    )
    return thresholds.select(
        (F.col("index") + 1).alias("percentile_no"), "total_orders", "threshold"
    )


def approx_best_selling_products(
    market: Marketplace, min_share: float = 0.002
) -> DataFrame:
    """Find products with roughly `min_share` or more of all line items, in one pass with no sort.

    The count error is less than `min_share / 4` of all line items, so every product that reaches
    `min_share` is returned, and none below `min_share / 2`.
    """
    # A frequent-items sketch tracking m items has a count error of at most 3.5 / m of all rows.
    max_items_tracked = math.ceil(3.5 / (min_share / 5))
    top_k = math.ceil(2 / min_share)
    top_products = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        market.items.filter(F.col("product_id").isNotNull())
        .agg(top_products.alias("leaders"), F.count("*").alias("total_lines"))
        .select(F.inline("leaders").alias("product_id", "approx_lines"), "total_lines")
        .filter(F.col("approx_lines") >= F.col("total_lines") * (0.75 * min_share))
    )
