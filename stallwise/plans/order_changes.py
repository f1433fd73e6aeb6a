"""Process the order change feed, whose updates can be late, duplicated or out of order.

Each update is a full snapshot of the order after a change. Updates are ordered by `changed_at`,
with `update_id` as the tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.ranking import WindowStrategy, apply_over_groups
from stallwise.sources.schemas import BIGINT, ORDER_UPDATES, ORDERS, TIME
from stallwise.sources.tables import UpsertTable

VERSION_COLUMNS = ("changed_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, with all columns. On a stream, this is held as state."""
    value_cols = [
        name for name in updates.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    latest = F.max(F.struct(*VERSION_COLUMNS, *value_cols)).alias("newest")
    return updates.groupBy("order_id").agg(latest).select("order_id", "newest.*")


def split_feed(updates: DataFrame, batches: int) -> list[DataFrame]:
    """Split a stored feed into at most `batches` ranges of `update_id`, in first-arrival order."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // batches + 1
    return [
        updates.filter(
            F.col("update_id").between(start, min(start + range_size - 1, max_id))
        )
        for start in range(min_id, max_id + 1, range_size)
    ]


class OrderStateTable:
    """The current state of every order, stored with the version of its last applied update."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = UpsertTable(spark, f"{output_dir}/orders", ["order_id"])

    def create(self, orders: DataFrame) -> None:
        """Initialize the table from `orders` unless it exists. Any update supersedes these rows."""
        no_version = {
            "changed_at": F.lit(None).cast(TIME),
            "update_id": F.lit(None).cast(BIGINT),
        }
        self.table.upsert(
            orders.withColumns(no_version).select(ORDER_UPDATES.columns), batch_no=0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert only updates newer than the stored version, so replays are idempotent."""
        version = F.struct(*VERSION_COLUMNS)
        stored_versions = (
            self.table.read()
            .filter(F.col("update_id").isNotNull())
            .select(
                F.col("order_id").alias("stored_id"), version.alias("stored_version")
            )
        )
        is_stale = [
            F.col("order_id") == F.col("stored_id"),
            version <= F.col("stored_version"),
        ]
        new_updates = latest_updates(updates).join(stored_versions, is_stale, "anti")
        self.table.upsert(new_updates.select(ORDER_UPDATES.columns))

    def read(self) -> DataFrame:
        """Return all orders with their `last_update_id`, which is null if never updated."""
        return self.table.read().select(
            *ORDERS.columns, F.col("update_id").alias("last_update_id")
        )


def status_history(updates: DataFrame) -> DataFrame:
    """Return each order's contiguous status periods (SCD Type 2); the last is open-ended."""
    return apply_over_groups(updates, "order_id", _build_status_periods)


def _build_status_periods(updates: DataFrame, walk: WindowStrategy) -> DataFrame:
    """Build periods that start at an order's first update and at each status change.

    A sentinel row follows the last update, so that every period ends where the next one starts.
    """
    change_cols = ["changed_at", "order_status"]
    deduplicated = updates.select("order_id", "update_id", *change_cols).distinct()
    ranked = walk(deduplicated, VERSION_COLUMNS, by=["order_id"], following=change_cols)

    position = F.col("position")
    is_last = F.col("following").isNull()
    status_changes = ~F.col("following.order_status").eqNullSafe(F.col("order_status"))
    start = F.struct(position.alias("first_update"), *change_cols)
    next_start = F.struct((position + 1).alias("first_update"), "following.*")
    bounds = F.array(
        F.when(position == 1, start), F.when(is_last | status_changes, next_start)
    )
    starts = ranked.select("order_id", F.inline(bounds)).filter(
        F.col("first_update").isNotNull()
    )

    periods = walk(
        starts,
        ["first_update"],
        by=["order_id"],
        following=["first_update", "changed_at"],
    )
    return periods.filter(~is_last).select(
        "order_id",
        position.cast("int").alias("period_no"),
        "order_status",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        (F.col("following.first_update") - F.col("first_update")).alias("update_count"),
    )
