"""Freight cost reports: freight-to-price ratios and free shipping scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import mean_amount, percent, rounded_percent, sum_or_zero
from stallwise.operators.ranking import in_order, flag_top_n, ntile_bucket
from stallwise.reports.base import (
    CUSTOMER_STATE,
    delivered_sales,
    mean_price,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace


def freight_share(market: Marketplace) -> DataFrame:
    """Return one row with mean freight as a percentage of mean price for delivered line items."""
    price_sum = F.sum("price_sum")
    price_count = F.sum("price_count")
    freight_sum = F.sum("freight_sum")
    freight_count = F.sum("freight_count")
    return delivered_sales(market).agg(
        mean_price().alias("avg_product_price"),
        mean_amount(freight_sum, freight_count).alias("avg_freight_value"),
        rounded_percent(freight_sum * price_count, price_sum * freight_count).alias(
            "freight_pct_of_price"
        ),
    )


def _freight_by_product(market: Marketplace, min_lines: int) -> DataFrame:
    """Average the per-line freight-to-price percentage of products with `min_lines`+ line items."""
    line_ratio = F.try_divide("freight_value", "price")
    return (
        market.items.groupBy("product_id")
        .agg(
            F.count("order_id").alias("times_ordered"),
            mean_amount(F.sum("price"), F.count("price")).alias("avg_price"),
            mean_amount(F.sum("freight_value"), F.count("freight_value")).alias(
                "avg_freight"
            ),
            F.round(F.sum(line_ratio) / F.count(line_ratio) * 100, 9).alias("ratio"),
        )
        .filter(F.col("times_ordered") >= min_lines)
        .withColumn("freight_to_price_pct", F.round("ratio", 2).cast("double"))
    )


def freight_ratio(market: Marketplace, min_lines: int = 5, top: int = 20) -> DataFrame:
    """Return the top products by freight-to-price ratio with at least `min_lines` line items.

    Includes orders of any status. Zero-priced line items are excluded from the ratio.
    """
    return (
        _freight_by_product(market, min_lines)
        .drop("ratio")
        .orderBy(F.desc("freight_to_price_pct"), "product_id")
        .limit(top)
    )


def freight_quartiles(
    market: Marketplace, min_lines: int = 5, top: int = 20
) -> DataFrame:
    """Assign a quartile to every product eligible for `freight_ratio` and flag the `top` highest.

    Quartile 1 has the lowest freight-to-price ratios.
    """
    sort_order = [F.asc_nulls_last("ratio"), "product_id"]
    products = in_order(_freight_by_product(market, min_lines), sort_order)
    quartile = ntile_bucket(F.col("position"), F.col("products"), 4)
    flag_col = f"in_top_{top}"
    return (
        flag_top_n(
            products, "product_id", [F.desc("freight_to_price_pct")], top, flag_col
        )
        .withColumn("products", products.agg(F.count("*")).scalar())
        .select(*products.columns, quartile.alias("freight_quartile"), flag_col)
        .drop("ratio", "position")
    )


def free_shipping_impact(market: Marketplace, threshold: int = 150) -> DataFrame:
    """Compute the cost per state of free shipping on delivered orders above `threshold`.

    The threshold applies to the order subtotal, excluding freight.
    """
    is_eligible = F.col("price_sum") > threshold
    waived_freight = sum_or_zero(F.when(is_eligible, F.col("freight_sum")))
    return (
        join_customers(delivered_sales(market), market, "left")
        .groupBy(CUSTOMER_STATE)
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_eligible).alias("eligible_orders"),
            sum_or_zero("freight_sum").alias("total_freight"),
            waived_freight.alias("waived_freight"),
            percent(waived_freight, F.sum("price_sum")).alias("waived_pct_of_revenue"),
        )
    )


def free_shipping_thresholds(
    market: Marketplace, thresholds: Sequence[int] = (50, 100, 150, 200, 300, 500)
) -> DataFrame:
    """Compare the cost of free shipping across candidate thresholds.

    `nearly_eligible_orders` counts orders at 80-100% of the threshold, where the customer might
    add items to qualify.
    """
    subtotal = F.col("price_sum")
    threshold = F.col("threshold")
    waived_freight = sum_or_zero(F.when(subtotal > threshold, F.col("freight_sum")))
    is_nearly_eligible = (subtotal <= threshold) & (subtotal * 5 >= threshold * 4)
    return (
        delivered_sales(market)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy(threshold)
        .agg(
            F.count_if(subtotal > threshold).alias("eligible_orders"),
            F.count_if(is_nearly_eligible).alias("nearly_eligible_orders"),
            waived_freight.alias("waived_freight"),
            rounded_percent(waived_freight, F.sum(subtotal)).alias(
                "waived_pct_of_revenue"
            ),
        )
        .orderBy(threshold)
    )
