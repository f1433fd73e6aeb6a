"""Allocate each delivered order's payment among its sellers, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero, total
from stallwise.functions.orders import purchase_month
from stallwise.reports.base import delivered_orders, payment_totals
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import MONEY_TOTAL
from stallwise.sources.scratch import staged
from stallwise.sources.tables import BatchTable


def write_settlement(market: Marketplace, output_dir: str) -> DataFrame:
    """Publish a new version of the allocations per order and seller, and the monthly statements.

    A seller's claim is the price plus freight of their items, if positive. The payment is allocated
    pro rata and truncated to whole cents, with the remainder going to the largest claimant. The
    payment for an order without claims is allocated to a null seller, so that totals reconcile.
    """
    spark = market.orders.sparkSession
    billed = F.sum(or_zero("price") + or_zero("freight_value"))
    claims = market.items.groupBy("order_id", "seller_id").agg(
        _to_cents(billed).alias("claim")
    )
    positive_claims = claims.filter(F.col("claim") > 0)
    with staged(positive_claims) as claims, staged(
        _order_payouts(market, claims)
    ) as orders:
        shares = BatchTable(spark, f"{output_dir}/seller_shares").publish(
            _allocate_payments(orders, claims)
        )
    statements = shares.groupBy("seller_id", "month").agg(
        F.count("*").alias("total_orders"),
        total("billed").alias("billed"),
        total("allocated").alias("allocated"),
    )
    return BatchTable(spark, f"{output_dir}/seller_statements").publish(statements)


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(24,0)")


def _order_payouts(market: Marketplace, claims: DataFrame) -> DataFrame:
    """Return the cents `paid`, total `claims` and largest claimant for each delivered order."""
    top_seller = F.min(F.struct(-F.col("claim"), "seller_id"))["seller_id"].alias(
        "leader"
    )
    claim_totals = claims.groupBy("order_id").agg(
        F.sum("claim").alias("claims"), top_seller
    )
    return (
        delivered_orders(market)
        .join(claim_totals, "order_id", "left")
        .join(payment_totals(market.payments), "order_id", "left")
        .withColumn("paid", _to_cents(or_zero("total_payment")))
        .select("order_id", purchase_month(), "claims", "leader", "paid")
    )


def _allocate_payments(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Credit the full payment to the largest claimant, then transfer each seller's share from it.

    This leaves them the rounding remainder without a window per order, which may have many sellers.
    """
    claim = F.col("claim")
    seller = F.col("seller_id")
    top_seller = F.col("leader")

    def make_entry(payee: Column, billed: Column, amount: Column) -> Column:
        cents = amount.cast("decimal(24,0)")
        return F.struct(
            payee.alias("seller_id"), billed.alias("billed"), cents.alias("allocated")
        )

    numerator = F.col("paid") * claim
    zero = _to_cents(F.lit(0))
    share = (numerator - numerator % F.col("claims")) / F.col("claims")
    transfer = F.array(
        make_entry(seller, claim, share), make_entry(top_seller, zero, -share)
    )
    payment = F.array(make_entry(top_seller, zero, F.col("paid")))
    sums = (
        (F.sum(name) / 100).cast(MONEY_TOTAL).alias(name)
        for name in ("billed", "allocated")
    )
    return (
        orders.join(claims, "order_id")
        .select("order_id", "month", F.inline(transfer))
        .unionByName(orders.select("order_id", "month", F.inline(payment)))
        .groupBy("order_id", "seller_id", "month")
        .agg(*sums)
    )
