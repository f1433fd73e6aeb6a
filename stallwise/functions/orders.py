"""Column expressions that define delivered, late and unfulfilled orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.times import month_label, seconds_between
from stallwise.sources.schemas import DELIVERED_AT, PROMISED_AT, PURCHASED_AT


def is_delivered() -> Column:
    """Return whether the status is exactly `delivered`, the only value that counts as a sale."""
    return F.col("order_status") == "delivered"


def is_unfulfilled() -> Column:
    """Return whether the order is canceled or unavailable; false if the status is null."""
    return F.coalesce(
        F.col("order_status").isin("canceled", "unavailable"), F.lit(False)
    )


def is_late() -> Column:
    """Return whether delivery was after the promised time; null if either timestamp is null."""
    return F.col(DELIVERED_AT) > F.col(PROMISED_AT)


def delivery_seconds() -> Column:
    """Return the time from purchase to delivery, in seconds."""
    return seconds_between(PURCHASED_AT, DELIVERED_AT)


def purchase_month() -> Column:
    """Return the purchase month in `yyyy-MM` format, aliased as `month`."""
    return month_label(PURCHASED_AT).alias("month")
