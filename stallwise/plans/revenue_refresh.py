"""Incrementally refresh a stored monthly revenue table from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero, sum_or_zero
from stallwise.functions.orders import is_delivered, purchase_month
from stallwise.plans.order_changes import OrderStateTable
from stallwise.reports.base import line_totals
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.tables import UpsertTable


class RevenueLedger:
    """Delivered order counts and revenue per purchase month, maintained incrementally.

    A changed order is subtracted from its previous month and added to its current month, so a batch
    aggregates only its own orders' items and writes only the affected months. Batch n of the
    monthly table is determined solely by batch n of the order state table, so a restart can resume
    wherever the last run stopped.
    """

    def __init__(self, market: Marketplace, output_dir: str):
        spark = market.orders.sparkSession
        self.market = market
        self.book = OrderStateTable(spark, output_dir)
        self.months = UpsertTable(spark, f"{output_dir}/monthly_revenue", ["month"])

    def create(self) -> None:
        """Write the initial order state and monthly totals, unless they already exist."""
        self.book.create(self.market.orders)
        self._catch_up()

    def apply(self, updates: DataFrame) -> None:
        """Apply one batch of the change feed idempotently."""
        self.book.merge(updates)
        self._catch_up()

    def read(self) -> DataFrame:
        """Return months with current or initial sales, and their revenue change since creation."""
        has_sales = (F.col("total_orders") > 0) | (F.col("opening_orders") > 0)
        change = F.col("monthly_revenue") - or_zero("opening_revenue")
        return (
            self.months.read()
            .filter(has_sales)
            .select(
                "month",
                "total_orders",
                "monthly_revenue",
                change.alias("revenue_change"),
            )
        )

    def _catch_up(self) -> None:
        orders = self.book.table
        last_applied_batch = max(self.months.changes.batches(), default=-1)
        for batch_no in range(
            last_applied_batch + 1, max(orders.changes.batches()) + 1
        ):
            current = orders.changes.read([batch_no]).withColumn("sign", F.lit(1))
            if batch_no == 0:
                self.months.upsert(
                    _opening_balance(current, self.market.items), batch_no
                )
            else:
                previous = orders.lookup(current, as_of=batch_no - 1).withColumn(
                    "sign", F.lit(-1)
                )
                items = self.market.around(current).items
                self.months.add(
                    _monthly_deltas(current.unionByName(previous), items), batch_no
                )


def _monthly_deltas(signed_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly order count and revenue deltas; rows with a `sign` of -1 are subtracted."""
    return (
        signed_orders.filter(is_delivered())
        .join(line_totals(items), "order_id")
        .groupBy(purchase_month())
        .agg(
            F.sum("sign").alias("total_orders"),
            sum_or_zero(F.col("sign") * F.col("price_sum")).alias("monthly_revenue"),
        )
    )


def _opening_balance(signed_orders: DataFrame, items: DataFrame) -> DataFrame:
    opening = {
        "opening_orders": F.col("total_orders"),
        "opening_revenue": F.col("monthly_revenue"),
    }
    return _monthly_deltas(signed_orders, items).withColumns(opening)
