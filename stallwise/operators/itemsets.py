"""Mine frequent itemsets up to a given size.

MLlib's FP-growth has no limit on itemset size and requires each basket to fit in one row. A few
large, similar baskets would cause a combinatorial explosion of itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.pairs import BLOCK_SIZE, Baskets
from stallwise.sources.scratch import materialize, staged


def frequent_itemsets(
    df: DataFrame, min_baskets: int, max_size: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` that occur in at least `min_baskets` baskets.

    `df` has non-null `basket` and `item` columns and may contain duplicates. Each output row holds
    the sorted `items` and their support count, `baskets`.

    Itemsets grow one item at a time, as in Apriori: two frequent itemsets in the same basket that
    differ only in their last item form a larger candidate. This reduces to frequent pair mining,
    so large baskets are handled safely at every itemset size.
    """
    if min_baskets < 2 or max_size < 2:
        raise ValueError("min_baskets and max_size have to be at least 2.")

    def find_frequent(occurrences: DataFrame) -> DataFrame:
        support_counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        return materialize(support_counts.filter(F.col("baskets") >= min_baskets))

    # Duplicate rows inflate single-item support, which is only used to prune rare items early.
    occurrences = df.select("basket", F.array("item").alias("items"))
    occurrences = occurrences.join(find_frequent(occurrences), "items", "semi")
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        prefix_key = F.struct("basket", F.slice("items", 1, size - 2).alias("start"))
        with staged(
            occurrences.select(prefix_key, "items").toDF("basket", "item")
        ) as prefix_baskets:
            pairs = Baskets(prefix_baskets, block_size).pair_sightings(min_baskets)
        candidate = F.concat("left", F.slice("right", -1, 1))
        occurrences = pairs.select("basket.basket", candidate.alias("items"))
        itemsets_by_size.append(find_frequent(occurrences))
        occurrences = occurrences.join(itemsets_by_size[-1], "items", "semi")
    return reduce(DataFrame.unionByName, itemsets_by_size)
