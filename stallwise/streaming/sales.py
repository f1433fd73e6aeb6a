"""Streaming sales metrics, computed from one stream and the static tables of a `Marketplace`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.money import total
from stallwise.functions.orders import is_delivered, purchase_month
from stallwise.functions.segments import CUSTOMER_TIERS, assign_segment
from stallwise.functions.times import hour_start
from stallwise.operators.joins import build_prefilter
from stallwise.reports.base import (
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_STATE,
    filter_dated_orders,
    delivered_orders,
    line_totals,
)
from stallwise.reports.dashboards import customer_totals
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PURCHASED_AT, TEXT, make_schema
from stallwise.sources.scratch import staged
from stallwise.sources.tables import UpsertTable
from stallwise.streaming.base import StreamingTable


class StreamingMonthlyKpi(StreamingTable):
    """Delivered orders, lines, revenue and freight per purchase month, from a stream of lines.

    An order's lines may span batches, so counted order ids are stored to avoid double counting.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, static_tables: Marketplace
    ):
        super().__init__(spark, output_dir)
        self.orders = delivered_orders(static_tables)
        self.counted = UpsertTable(
            spark,
            f"{output_dir}/counted_orders",
            ["order_id"],
            make_schema(order_id=TEXT),
        )
        self.table = UpsertTable(spark, f"{output_dir}/monthly_kpi", ["month"])

    def prepare(self, items: DataFrame) -> DataFrame:
        return items.filter(F.col("order_id").isNotNull())

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        prefilter = build_prefilter(batch_df, "order_id")
        counted_orders = self.counted.read(batch_no - 1, prefilter)
        sales = (
            line_totals(batch_df)
            .join(prefilter(self.orders), "order_id")
            .select("order_id", purchase_month(), "lines", "price_sum", "freight_sum")
            .join(counted_orders.withColumn("counted", F.lit(True)), "order_id", "left")
        )
        is_new = F.col("counted").isNull()
        with staged(sales) as sales:
            self.counted.upsert(sales.filter(is_new).select("order_id"), batch_no)
            increments = sales.groupBy("month").agg(
                F.count_if(is_new).alias("total_orders"),
                F.sum("lines").alias("total_lines"),
                total("price_sum").alias("gross_revenue"),
                total("freight_sum").alias("total_freight"),
            )
            self.table.add(increments, batch_no)

    def read(self) -> DataFrame:
        return self.table.read()


class StreamingHourlyOrders(StreamingTable):
    """Hourly order counts by customer state, from a stream of orders."""

    def __init__(
        self, spark: SparkSession, output_dir: str, static_tables: Marketplace
    ):
        super().__init__(spark, output_dir)
        self.customers = static_tables.customers
        self.table = UpsertTable(
            spark, f"{output_dir}/hourly_orders", ["hour_start", CUSTOMER_STATE]
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return filter_dated_orders(orders).select(
            "customer_id", hour_start(PURCHASED_AT).alias("hour_start")
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        order_counts = batch_df.groupBy("customer_id", "hour_start").count()
        customers = self.customers.transform(build_prefilter(batch_df, "customer_id"))
        increments = (
            order_counts.join(customers, "customer_id", "left")
            .groupBy("hour_start", CUSTOMER_STATE)
            .agg(F.sum("count").alias("total_orders"))
        )
        self.table.add(increments, batch_no)

    def read(self) -> DataFrame:
        return self.table.read()


class StreamingCustomerSegments(StreamingTable):
    """`dashboards.customer_segments` from an order stream; a batch upserts only its customers."""

    def __init__(
        self, spark: SparkSession, output_dir: str, static_tables: Marketplace
    ):
        super().__init__(spark, output_dir)
        self.fixed = static_tables
        self.table = UpsertTable(
            spark,
            f"{output_dir}/customer_segments",
            [CUSTOMER_UNIQUE_ID, CUSTOMER_STATE],
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return orders.filter(is_delivered())

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.add(
            customer_totals(self.fixed.around(batch_df)),
            batch_no,
            maxima=["last_purchase"],
        )

    def read(self) -> DataFrame:
        segment = assign_segment("total_orders", "total_spent", CUSTOMER_TIERS)
        return self.table.read().withColumn("customer_segment", segment)
