"""Skew-aware joins against a materialized lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of entries to broadcast: 32 MB at roughly `_ENTRY_BYTES` each.
MAX_BROADCAST_ENTRIES = 250_000
_ENTRY_BYTES = 128


def lookup_join(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_column: str,
    how: str = "left",
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df` on `key`, adding the matching entry as the struct `output_column`.

    `lookup_df` must be materialized and have a unique `key` column. Its rows are assumed to be
    narrow apart from `extra_bytes`. The table is broadcast if its estimated size is small enough.
    `how` is 'left' or 'inner'.

    If the join key may be skewed, `lookup_df` must have fixed-width rows and a `uses` column
    counting the rows that reference each key. For a large table, only the hot keys are then
    broadcast: those whose share of total uses is high enough that they must fit the broadcast
    limit. Rows with hot keys are never shuffled, and no other key is frequent enough to overload
    a task.
    """
    entry = F.struct("*").alias(output_column)
    join_condition = key == F.col(output_column)["key"]
    relative_size = F.lit(1) if extra_bytes is None else 1 + extra_bytes / _ENTRY_BYTES
    if (lookup_df.agg(F.sum(relative_size)).first()[0] or 0) <= MAX_BROADCAST_ENTRIES:
        return rows.join(F.broadcast(lookup_df.select(entry)), join_condition, how)
    if "uses" not in lookup_df.columns:
        return rows.join(lookup_df.select(entry), join_condition, how)
    total_uses = lookup_df.agg(F.sum("uses")).first()[0]
    hot_entries = lookup_df.filter(
        F.col("uses") > total_uses // (MAX_BROADCAST_ENTRIES + 1)
    )
    hot_lookup = F.broadcast(hot_entries.select(entry))
    cold_joined = rows.join(hot_lookup, join_condition, "anti").join(
        lookup_df.select(entry), join_condition, how
    )
    return cold_joined.union(rows.join(hot_lookup, join_condition))
