"""The order fact table: one denormalized row per order, partitioned by purchase month."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from stallwise.functions.money import total
from stallwise.functions.orders import is_late
from stallwise.functions.times import days_between, month_label
from stallwise.reports.base import payment_totals, join_customers
from stallwise.sources.files import escape_glob, glob_paths
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import (
    BIGINT,
    DELIVERED_AT,
    MONEY_TOTAL,
    PURCHASED_AT,
    TEXT,
    make_schema,
)
from stallwise.sources.tables import BatchTable

ORDER_FACTS_SCHEMA = make_schema(
    order_id=TEXT,
    order_status=TEXT,
    customer_unique_id=TEXT,
    customer_state=TEXT,
    purchase_month=TEXT,
    item_count=BIGINT,
    seller_count=BIGINT,
    item_revenue=MONEY_TOTAL,
    total_freight=MONEY_TOTAL,
    payment_count=BIGINT,
    total_payment=MONEY_TOTAL,
    delivery_days=DoubleType(),
    is_late=BooleanType(),
)


def order_facts(market: Marketplace) -> DataFrame:
    """Enrich every order with customer details, delivery metrics, and item and payment totals."""
    item_totals = market.items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        total("price").alias("item_revenue"),
        total("freight_value").alias("total_freight"),
    )
    return (
        join_customers(market.orders, market, "left")
        .join(item_totals, "order_id", "left")
        .join(payment_totals(market.payments), "order_id", "left")
        .fillna(0, ["item_count", "seller_count", "payment_count"])
        .withColumn("purchase_month", month_label(PURCHASED_AT))
        .withColumn("delivery_days", days_between(PURCHASED_AT, DELIVERED_AT))
        .withColumn("is_late", is_late())
        .select(ORDER_FACTS_SCHEMA.names)
    )


class OrderFactTable:
    """The latest full build, partitioned by month and overlaid with any months replaced since."""

    _UNDATED = "undated"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.path = f"{output_dir}/order_facts"
        self.builds = BatchTable(spark, f"{self.path}/builds", ORDER_FACTS_SCHEMA)

    def rebuild(self, market: Marketplace) -> None:
        """Replace all rows. Rebalancing avoids small files while still splitting large months."""
        facts = order_facts(market).hint("rebalance", "purchase_month")
        self.builds.write(facts, partition_by=["purchase_month"])

    def replace_month(self, market: Marketplace, month: str | None) -> None:
        """Replace only the rows of the given month (`yyyy-MM`, or None for undated orders)."""
        if month is not None and not re.fullmatch(r"\d{4}-\d{2}", month):
            raise ValueError(f"A month is written yyyy-MM, not {month!r}.")
        orders = market.orders.filter(month_label(PURCHASED_AT).eqNullSafe(month))
        self._replacement(month or self._UNDATED).write(
            order_facts(market.around(orders))
        )

    def read(self) -> DataFrame:
        """Return all rows. Filters on `purchase_month` benefit from partition pruning."""
        facts = self.builds.latest()
        for folder in glob_paths(
            self.spark, escape_glob(self._replacement("").path) + "*"
        ):
            name = folder.rpartition("/")[2]
            if self._replacement(name).batches():
                month = None if name == self._UNDATED else name
                is_replaced = F.col("purchase_month").eqNullSafe(month)
                facts = facts.filter(~is_replaced).unionByName(
                    self._replacement(name).latest()
                )
        return facts

    def _replacement(self, name: str) -> BatchTable:
        build = max(self.builds.batches(), default="none")
        return BatchTable(
            self.spark, f"{self.path}/after_build_{build}/{name}", ORDER_FACTS_SCHEMA
        )
