"""Null-safe joins and broadcast filters that avoid shuffling large tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast size limit, counting each key's bytes plus a per-row overhead.
_MAX_KEY_BYTES = 32 * 2**20
_ROW_BYTES = 32

# Maximum number of hot keys that `split_skewed_groups` broadcasts.
_GIANTS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `keys` with null-safe equality. Supports inner, left, semi and anti."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def estimate_broadcast_bytes(key: str) -> Column:
    """Return an aggregate estimating the broadcast size of narrow rows with string column `key`."""
    return F.coalesce(F.sum(F.octet_length(key) + _ROW_BYTES), F.lit(0))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes`, from `estimate_broadcast_bytes`, is within the limit."""
    return F.broadcast(df) if size_bytes <= _MAX_KEY_BYTES else df


def build_prefilter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a table for a join with `keys_df` on string column `key`.

    If the keys are small enough to broadcast, a semi join drops unmatched rows during the scan.
    Otherwise the table is returned unchanged, and the later join does the filtering.
    """
    if keys_df.agg(estimate_broadcast_bytes(key)).first()[0] > _MAX_KEY_BYTES:
        return lambda df: df
    broadcast_keys = F.broadcast(keys_df.select(key).dropna())
    return lambda df: df.join(broadcast_keys, key, "semi").select(df.columns)


def split_skewed_groups(
    df: DataFrame, large_groups: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows outside and inside `large_groups`, which has columns `key` and `size`.

    The hottest keys are broadcast and separated during the scan. No remaining group can hold a
    large enough share of the rows to overload a task if the rest has to be shuffled by key.
    """
    hot_keys = F.broadcast(large_groups.orderBy(F.desc("size"), key).limit(_GIANTS))
    remaining_df = df.join(hot_keys, key, "anti")
    skewed_df = df.join(hot_keys, key).unionByName(remaining_df.join(large_groups, key))
    return remaining_df.join(large_groups, key, "anti"), skewed_df
