"""Distributed exact percentiles. Spark's `percentile` collects a group's values in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.operators.joins import join_null_safe
from stallwise.operators.ranking import assign_range_slices
from stallwise.sources.scratch import materialize

# Maps the number of values to the zero-based position of the target value.
Position = Callable[[Column], Column]


def continuous_position(fraction: str) -> Position:
    """Return the SQL PERCENTILE_CONT position. `fraction` is a string, like "0.9", to stay exact."""
    return lambda count: (count - 1) * F.lit(Decimal(fraction))


def discrete_position(fraction: str) -> Position:
    """Return the position preceded by `fraction` of all values, rounded down."""
    return lambda count: F.floor(count * F.lit(Decimal(fraction)))


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    positions: Mapping[str, Position],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the values at `positions` when sorted by `value_col`.

    Nulls sort first, and fractional positions are interpolated linearly. Each row also includes
    the group's `value_count` and `value_sum`. Without `by` there is always exactly one row.

    Values are first aggregated into a histogram, so a very frequent value takes a single row. The
    histogram is range-partitioned, and only slices containing a target position are searched.
    """
    value, frequency = F.col("value"), F.col("copies")
    histogram = df.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.count("*").alias("copies")
    )
    sliced_df = materialize(assign_range_slices(histogram, [*by, "value"]))

    group_window = Window.partitionBy(*by)
    slice_stats = (
        sliced_df.groupBy(*by, "_slice")
        .agg(F.sum(frequency).alias("held"), F.sum(value * frequency).alias("summed"))
        .withColumn(
            "before", F.sum("held").over(group_window.orderBy("_slice")) - F.col("held")
        )
        .withColumn("value_count", F.sum("held").over(group_window))
        .withColumn("value_sum", F.sum("summed").over(group_window))
        .withColumns(
            {
                name: position_fn(F.col("value_count"))
                for name, position_fn in positions.items()
            }
        )
    )
    offset = F.col("before")
    slice_size = F.col("held")
    in_range = [
        (F.col(name) > offset - 1) & (F.col(name) < offset + slice_size)
        for name in positions
    ]
    slice_window = Window.partitionBy(*by, "_slice").orderBy(value)
    candidates = join_null_safe(
        sliced_df, slice_stats.filter(reduce(Column.__or__, in_range)), [*by, "_slice"]
    )
    cumulative_df = candidates.withColumn(
        "reached", offset + F.sum(frequency).over(slice_window)
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when((F.col("reached") - index).between(1, frequency), value))

    def interpolate(position: Column) -> Column:
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        # A narrow decimal type keeps Spark from reducing the scale of the product.
        return low + F.max(position % 1).cast("decimal(6,6)") * (high - low)

    return cumulative_df.groupBy(*by).agg(
        F.coalesce(F.max("value_count"), F.lit(0)).alias("value_count"),
        F.max("value_sum").alias("value_sum"),
        *(interpolate(F.col(name)).alias(name) for name in positions),
    )
