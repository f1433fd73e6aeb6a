"""Payment reports: payment methods, installment schedules and high-value orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import rounded_percent, total
from stallwise.functions.times import month_label, month_start
from stallwise.operators.percentiles import (
    Position,
    discrete_position,
    continuous_position,
    exact_percentiles,
)
from stallwise.operators.ranking import SortOrder, flag_top_n
from stallwise.operators.sieves import flag_possible_matches, build_bloom_filter
from stallwise.reports.base import (
    CUSTOMER_STATE,
    filter_dated_orders,
    delivered_orders,
    grand_total,
    mean_payment,
    payment_totals,
    join_customers,
)
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import MONEY_TOTAL, PURCHASED_AT
from stallwise.sources.scratch import materialize

# Plans longer than ten years are assumed to be data errors and treated as a single installment.
MAX_INSTALLMENTS = 120


def _aggregate_by_payment_type(market: Marketplace) -> DataFrame:
    return (
        payment_totals(market.payments, "payment_type")
        .groupBy("payment_type")
        .agg(
            F.count("order_id").alias("total_orders"),
            total("total_payment").alias("total_value"),
            mean_payment().alias("avg_payment_value"),
        )
    )


def payment_methods(market: Marketplace) -> DataFrame:
    """Return the order count, value and share of orders for each payment method.

    An order paid with multiple methods counts toward each, so the shares can sum to over 100.
    """
    paid_order_count = market.payments.agg(F.count_distinct("order_id")).scalar()
    return (
        _aggregate_by_payment_type(market)
        .withColumn(
            "pct_of_orders", rounded_percent(F.col("total_orders"), paid_order_count)
        )
        .orderBy(F.desc("total_orders"), "payment_type")
    )


def payment_method_share(market: Marketplace) -> DataFrame:
    """Return `payment_methods` with the shares normalized to sum to 100."""
    share = rounded_percent(F.col("total_orders"), grand_total("total_orders"))
    return (
        _aggregate_by_payment_type(market)
        .withColumn("pct_of_orders", share)
        .orderBy(F.desc("total_orders"), "payment_type")
    )


def _card_payments(market: Marketplace) -> DataFrame:
    return market.payments.filter(F.col("payment_type") == "credit_card")


def card_installments(market: Marketplace) -> DataFrame:
    """Return the count, value and share of credit card payments by number of installments."""
    share = rounded_percent(F.col("num_transactions"), grand_total("num_transactions"))
    return (
        _card_payments(market)
        .groupBy("payment_installments")
        .agg(
            F.count("*").alias("num_transactions"),
            total("payment_value").alias("total_value"),
        )
        .withColumn("pct", share)
        .orderBy("payment_installments")
    )


def installment_schedule(market: Marketplace) -> DataFrame:
    """Return the credit card installments due each month for delivered orders.

    Payments are split into equal whole-cent installments, due monthly from the month after
    purchase, with the remainder added to the first. Payments are pre-aggregated by purchase month
    and installment count before being exploded into installments.
    """
    amount = F.col("payment_value")
    raw_installments = F.col("payment_installments")
    num_installments = F.when(
        raw_installments.between(1, MAX_INSTALLMENTS), raw_installments
    ).otherwise(1)
    plans = (
        _card_payments(market)
        .filter(amount.isNotNull())
        .join(filter_dated_orders(delivered_orders(market)), "order_id")
        .groupBy(
            month_start(PURCHASED_AT).alias("bought_in"),
            num_installments.alias("length"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.sum(amount).alias("amount"),
            F.sum(amount % (num_installments * Decimal("0.01"))).alias("odd_cents"),
        )
    )
    base_amount = (F.col("amount") - F.col("odd_cents")) / F.col("length")
    amount_due = base_amount + F.when(
        F.col("number") == 1, F.col("odd_cents")
    ).otherwise(0)
    return (
        plans.withColumn("number", F.explode(F.sequence(F.lit(1), "length")))
        .groupBy(
            month_label(F.add_months("bought_in", F.col("number"))).alias("due_month")
        )
        .agg(
            F.sum("payments").alias("installments_due"),
            total(amount_due).alias("amount_due"),
        )
        .orderBy("due_month")
    )


def _filter_top_decile(payments: DataFrame, p90_position: Position) -> DataFrame:
    """Return the order totals at or above `p90_value`, the total at `p90_position`."""
    order_totals = materialize(
        payment_totals(payments).select("order_id", "total_payment")
    )
    percentiles = exact_percentiles(
        order_totals, "total_payment", {"p90": p90_position}
    )
    threshold = F.lit(percentiles.first().p90).cast(percentiles.schema["p90"].dataType)
    # Round up explicitly, or Spark would round the threshold to the nearest cent when comparing.
    return order_totals.filter(
        F.col("total_payment") >= F.ceil(threshold, 2)
    ).withColumn("p90_value", threshold)


def _join_first_payments(order_totals: DataFrame, market: Marketplace) -> DataFrame:
    """Join order totals to their customer state, status and payments with sequence number 1."""
    order_hash = F.xxhash64("order_id")
    bloom_filter = build_bloom_filter(order_totals, order_hash)

    def apply_bloom_filter(df: DataFrame) -> DataFrame:
        return (
            flag_possible_matches(df, order_hash, bloom_filter, "given")
            .filter("given")
            .drop("given")
        )

    orders = join_customers(
        order_totals.join(apply_bloom_filter(market.orders), "order_id"), market
    )
    first_payments = apply_bloom_filter(
        market.payments.filter(F.col("payment_sequential") == 1)
    )
    return first_payments.join(orders, "order_id").select(
        "order_id",
        "total_payment",
        CUSTOMER_STATE,
        "order_status",
        "payment_type",
        "payment_installments",
        "p90_value",
    )


def _total_payment_sort_order() -> SortOrder:
    return [F.desc("total_payment"), "order_id", "payment_type", "payment_installments"]


def high_value_orders(market: Marketplace, top: int = 20) -> DataFrame:
    """Return the largest top-decile orders by amount paid, with state, status and first payment.

    There is one row per payment with sequence number 1, so orders without one are excluded.
    """
    top_decile = _join_first_payments(
        _filter_top_decile(market.payments, discrete_position("0.9")), market
    )
    top_decile = top_decile.withColumn(
        "p90_value", F.col("p90_value").cast(MONEY_TOTAL)
    )
    return top_decile.orderBy(*_total_payment_sort_order()).limit(top)


def high_value_orders_interpolated(market: Marketplace, top: int = 20) -> DataFrame:
    """Return orders at or above the interpolated 90th percentile, flagging the `top` rows."""
    order_totals = _filter_top_decile(
        market.payments.dropna(subset="payment_value"), continuous_position("0.9")
    )
    # Duplicate rows can straddle the top-N cutoff, so materialize a stable ID to distinguish them.
    top_decile = materialize(
        _join_first_payments(order_totals, market)
        .withColumn("p90_value", F.col("p90_value").cast("double"))
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    return flag_top_n(
        top_decile, "row_id", _total_payment_sort_order(), top, f"in_top_{top}"
    ).drop("row_id")
