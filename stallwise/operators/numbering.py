"""Integer surrogate keys for long string ids, to keep rows narrow across repeated shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.sources.scratch import materialize


class SurrogateKeyMap:
    """A materialized mapping from each non-null value of `key` in `rows` to a unique integer.

    Surrogate keys are not consecutive. With `ordered`, they preserve the values' sort order.
    """

    def __init__(self, rows: DataFrame, key: str, ordered: bool = False):
        natural_keys = rows.select(key).dropna().distinct()
        natural_keys = natural_keys.orderBy(key) if ordered else natural_keys
        self._key = key
        self._table = materialize(
            natural_keys.withColumn("_number", F.monotonically_increasing_id())
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys, dropping rows that have no mapping."""
        return self._swap(rows, self._table.toDF(self._key, "_other"))

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace surrogate keys with their natural keys."""
        return self._swap(rows, self._table.toDF("_other", self._key))

    def _swap(self, rows: DataFrame, mapping_df: DataFrame) -> DataFrame:
        mapped_df = rows.join(mapping_df, self._key).withColumn(
            self._key, F.col("_other")
        )
        return mapped_df.select(rows.columns)
