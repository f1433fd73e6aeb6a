"""Bloom filters that flag possible matches for a large key set during a scan, without a shuffle.

The filter is a bitmap of hashes with a bounded size, so it can always be broadcast. It has no false
negatives. The false positive rate grows with the number of keys, so an exact check must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows in a Bloom filter. Each is a 64-bit word; a full filter is about 32 MB when broadcast.
_WORDS = 2**19


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit `key_hash` of each row in `df`."""
    return df.groupBy(_word_index(key_hash).alias("_word")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("_bits")
    )


def flag_possible_matches(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, false only for rows whose hash is definitely not in the Bloom filter."""
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(key_hash)) != 0
    joined_df = df.join(
        F.broadcast(bloom_filter), _word_index(key_hash) == F.col("_word"), "left"
    )
    return joined_df.select(*df.columns, might_contain.alias(flag_col))


def _word_index(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
