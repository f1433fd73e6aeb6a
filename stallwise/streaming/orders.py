"""Streaming tables that track order updates and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.money import total
from stallwise.functions.orders import is_unfulfilled
from stallwise.functions.times import days_between
from stallwise.operators.joins import build_prefilter
from stallwise.plans.order_changes import VERSION_COLUMNS, latest_updates
from stallwise.reports.sales import with_status_shares
from stallwise.sources.schemas import DELIVERED_AT, PROMISED_AT
from stallwise.sources.tables import UpsertTable
from stallwise.streaming.base import StreamingTable


def _upsert_state_changes(
    table: UpsertTable, batch_df: DataFrame, batch_no: int
) -> DataFrame:
    """Upsert a stateful plan's output and read it back. Replays still update the state store."""
    if table.changes.batches([batch_no]):
        batch_df.write.format("noop").mode("append").save()
    table.upsert(batch_df, batch_no)
    return table.changes.read([batch_no])


class StreamingOrderStatus(StreamingTable):
    """Order count and share by latest status, from a stream of order updates.

    Each order updated in a batch decrements the count of its previous status and increments that
    of its new status, so unchanged orders are not re-aggregated.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.statuses = UpsertTable(spark, f"{output_dir}/order_statuses", ["order_id"])
        self.counts = UpsertTable(
            spark, f"{output_dir}/status_breakdown", ["order_status"]
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        return latest_updates(
            updates.select("order_id", *VERSION_COLUMNS, "order_status")
        ).drop(*VERSION_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        updated = _upsert_state_changes(self.statuses, batch_df, batch_no)
        prior_snapshot = self.statuses.read(
            batch_no - 1, build_prefilter(updated, "order_id")
        )
        previous = prior_snapshot.join(updated, "order_id", "semi")
        deltas = updated.withColumn("step", F.lit(1)).unionByName(
            previous.withColumn("step", F.lit(-1))
        )
        increments = deltas.groupBy("order_status").agg(
            F.sum("step").alias("order_count")
        )
        self.counts.add(increments, batch_no)

    def read(self) -> DataFrame:
        return with_status_shares(self.counts.read().filter(F.col("order_count") > 0))


class StreamingLateAlerts(StreamingTable):
    """Orders that were 'delivered_late' or are 'overdue', from a stream of order updates.

    Each batch stores the deadlines of its updated orders and the clock, which is the maximum event
    time seen in the feed. Time-dependent values are computed at read time, so an order becomes
    overdue and its `days_late` increases without its row being rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(spark, f"{output_dir}/late_alerts", ["order_id"])
        self.clock = UpsertTable(spark, f"{output_dir}/alert_clock", ["feed"])

    def prepare(self, updates: DataFrame) -> DataFrame:
        due_at = F.when(~is_unfulfilled(), F.col(PROMISED_AT)).alias("due_at")
        return latest_updates(
            updates.select("order_id", *VERSION_COLUMNS, due_at, DELIVERED_AT)
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        updated = _upsert_state_changes(self.table, batch_df, batch_no)
        clock = updated.agg(
            F.lit("order_updates").alias("feed"), F.max("changed_at").alias("now")
        )
        self.clock.add(clock, batch_no, maxima=["now"])

    def read(self) -> DataFrame:
        last_batch_no = max(self.clock.changes.batches(), default=-1)
        max_event_time = self.clock.read(last_batch_no).agg(F.max("now")).scalar()
        alert_type = F.when(F.col(DELIVERED_AT).isNull(), "overdue").otherwise(
            "delivered_late"
        )
        return (
            self.table.read(last_batch_no)
            .withColumn("end", F.coalesce(DELIVERED_AT, max_event_time))
            .filter(F.col("end") > F.col("due_at"))
            .withColumns(
                {"alert": alert_type, "days_late": days_between("due_at", "end")}
            )
            .select("order_id", "alert", "days_late")
        )


class StreamingPaymentMatching(StreamingTable):
    """Classify order ids as 'matched', 'unpaid' or 'unknown_order' from order and payment streams.

    Both streams are unioned into one running aggregate per order id. Unlike a stream-stream join,
    this needs no watermark to emit unmatched rows, and keeps one state row per order regardless of
    the number of payments.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(spark, f"{output_dir}/payment_matching", ["order_id"])

    def prepare(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        is_order = F.col("is_order")
        order_events = orders.select(
            "order_id", "order_status", F.lit(True).alias("is_order")
        )
        payment_events = payments.select(
            "order_id", "payment_value", F.lit(False).alias("is_order")
        )
        events = order_events.unionByName(payment_events, allowMissingColumns=True)
        match_state = (
            F.when(F.count_if(is_order) == 0, "unknown_order")
            .when(F.count_if(~is_order) == 0, "unpaid")
            .otherwise("matched")
        )
        return (
            events.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(
                F.max("order_status").alias("order_status"),
                F.count_if(~is_order).alias("payment_count"),
                total("payment_value").alias("total_payment"),
                match_state.alias("match_state"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        _upsert_state_changes(self.table, batch_df, batch_no)

    def read(self) -> DataFrame:
        return self.table.read()
