"""Threshold-based customer and seller segmentation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.text import sql_literal


@dataclass(frozen=True)
class Tier:
    """A segment rule that matches when both minimums are met. A null amount meets no minimum."""

    label: str
    min_orders: int = 0
    min_amount: int | None = None


# Segment labels with their order count and amount thresholds, highest tier first.
CUSTOMER_TIERS = (
    Tier("VIP", min_orders=3, min_amount=500),
    Tier("Loyal", min_orders=2),
    Tier("Loyal", min_amount=200),
    Tier("Promising", min_amount=100),
    Tier("One-Time Buyer"),
)
SELLER_TIERS = (
    Tier("Top Seller", min_orders=100, min_amount=50000),
    Tier("Growing Seller", min_amount=10000),
    Tier("Growing Seller", min_orders=50),
    Tier("Active Seller", min_orders=10),
    Tier("New / Inactive Seller"),
)


def assign_segment(orders_col: str, amount_col: str, tiers: tuple[Tier, ...]) -> Column:
    """Return the label of the first tier whose thresholds `orders_col` and `amount_col` meet."""
    return F.expr(assign_segment_sql(orders_col, amount_col, tiers))


def assign_segment_sql(
    orders_col: str, amount_col: str, tiers: tuple[Tier, ...]
) -> str:
    """Build the SQL CASE expression for `assign_segment`, for use in persistent views."""

    def build_when_clause(tier: Tier) -> str:
        amount_sql = (
            "" if tier.min_amount is None else f" AND {amount_col} >= {tier.min_amount}"
        )
        return f"WHEN {orders_col} >= {tier.min_orders}{amount_sql} THEN {sql_literal(tier.label)}"

    return f"CASE {' '.join(map(build_when_clause, tiers))} END"
