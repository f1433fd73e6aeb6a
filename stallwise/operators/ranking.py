"""Row numbers, running totals and lead values for groups of any size.

A window function sends each group to one task, and an unpartitioned window sends the whole table.
That is fine for a summary by month or state, but not for all products or a reseller's orders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.operators.joins import join_null_safe, split_skewed_groups
from stallwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Either `in_window` or `in_order`.
WindowStrategy = Callable[..., DataFrame]

# Maximum group size that `apply_over_groups` processes in a single task.
_MAX_WINDOW_ROWS = 10_000


def assign_range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by `order` into roughly equal slices and add the partition id as `_slice`.

    There are at most `spark.sql.shuffle.partitions` slices, regardless of data size. Spark samples
    the data to pick the boundaries, so the result must be materialized before it is reused.
    """
    return rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def in_window(
    rows: DataFrame,
    order: SortOrder,
    by: Sequence[str],
    running: Mapping[str, str] | None = None,
    following: Sequence[str] = (),
) -> DataFrame:
    """Apply window functions to small groups of `by`, sorted by `order`, which must have no ties.

    Adds a one-based `position`; for each `name: column` in `running`, the running total of that
    non-null column, including the current row; and, if `following` names columns, a `following`
    struct with their values from the next row, null in a group's last row.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {
        name: F.sum(column).over(running_window)
        for name, column in (running or {}).items()
    }
    columns["position"] = F.row_number().over(window).cast("bigint")
    if following:
        columns["following"] = F.lead(F.struct(*following)).over(window)
    return rows.withColumns(columns)


def in_order(
    rows: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
    following: Sequence[str] = (),
) -> DataFrame:
    """Compute the `in_window` columns for groups of any size, or for the whole table without `by`.

    Rows are range-partitioned into roughly equal slices, so a large group can span several. Windows
    run within each slice, and one summary row per slice carries the results across boundaries.
    """
    sliced_df = assign_range_slices(rows, [*by, *order])
    windowed_df = materialize(
        in_window(sliced_df, order, ["_slice", *by], running, following)
    )

    cumulative_cols = ["position", *(running or {})]
    group_key = F.struct(*by) if by else F.lit(0)
    lead_values = F.struct(*following) if following else F.lit(0)
    continues_group = group_key == F.col("_before.group")
    adjusted_cols = {
        name: F.col(name)
        + F.when(continues_group, F.col(f"_before.{name}")).otherwise(0)
        for name in cumulative_cols
    }
    if following:
        next_slice_values = F.when(
            group_key == F.col("_after.group"), F.col("_after.peeked")
        )
        adjusted_cols["following"] = F.coalesce("following", next_slice_values)
    boundaries = F.broadcast(
        _slice_boundary_state(windowed_df, group_key, lead_values, cumulative_cols)
    )  # One row per slice.
    adjusted_df = windowed_df.join(boundaries, "_slice", "left").withColumns(
        adjusted_cols
    )
    return adjusted_df.drop("_slice", "_before", "_after")


def _slice_boundary_state(
    windowed_df: DataFrame,
    group_key: Column,
    lead_values: Column,
    cumulative_cols: Sequence[str],
) -> DataFrame:
    """For each slice, return the previous slice's last group and totals, and the next's first row."""
    sort_key = F.struct(group_key.alias("group"), "position")
    boundary_rows = windowed_df.groupBy("_slice").agg(
        F.min_by(
            F.struct(group_key.alias("group"), lead_values.alias("peeked")), sort_key
        ).alias("head"),
        F.max_by(F.struct(group_key.alias("group"), *cumulative_cols), sort_key).alias(
            "tail"
        ),
    )
    slice_window = Window.orderBy("_slice")
    shifted_df = boundary_rows.select(
        "_slice",
        F.lag("tail").over(slice_window).alias("tail"),
        F.lead("head").over(slice_window).alias("_after"),
    )
    group_window = Window.partitionBy("tail.group").orderBy("_slice")
    offsets = [
        F.sum(f"tail.{name}").over(group_window).alias(name) for name in cumulative_cols
    ]
    return shifted_df.select(
        "_slice", F.struct("tail.group", *offsets).alias("_before"), "_after"
    )


def apply_over_groups(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, WindowStrategy], DataFrame],
) -> DataFrame:
    """Apply `transform` to all groups of the non-null `key`, range-partitioning only large ones.

    `transform` is called with `in_window` for small groups and with `in_order` for the rest. When
    nearly all groups are small, this is several times cheaper than range-partitioning everything.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size"))
    large_groups = materialize(sizes.filter(F.col("size") > _MAX_WINDOW_ROWS))
    if large_groups.isEmpty():
        return transform(rows, in_window)
    unskewed_df, skewed_df = split_skewed_groups(rows, large_groups, key)
    return transform(unskewed_df, in_window).unionByName(
        transform(skewed_df.drop("size"), in_order)
    )


def ntile_bucket(position: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the SQL NTILE bucket of `position`. Buckets are nearly equal, with larger ones first."""
    base_size = F.call_function("div", row_count, F.lit(num_buckets))
    remainder = row_count % num_buckets
    upper_bounds = [
        base_size * bucket + F.least(remainder, F.lit(bucket))
        for bucket in range(1, num_buckets)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `position`.

    Spark also applies this limit before the shuffle (for `n` up to 1000), so a large group sends
    only `n` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def flag_top_n(
    rows: DataFrame, key: str, order: SortOrder, n: int, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for the top `n` rows by `order`, breaking ties on the unique `key`."""
    top_keys = (
        rows.orderBy(*order, key).limit(n).select(key, F.lit(True).alias(flag_col))
    )
    return join_null_safe(rows, F.broadcast(top_keys), [key], "left").fillna(
        {flag_col: False}
    )
