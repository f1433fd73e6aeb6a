"""Exact frequent item pair mining that avoids enumerating every pair in a large basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.joins import split_skewed_groups
from stallwise.operators.links import CooccurrenceGraph, ordered_pair
from stallwise.operators.ranking import top_per_group
from stallwise.sources.scratch import materialize_with_cleanup, materialize

# Baskets with more rows than this count as large, and are processed in blocks of about this size.
BLOCK_SIZE = 128


class Baskets:
    """Item sets built from non-null `basket` and `item` rows, which may contain duplicates.

    Rows are counted per basket first. Only baskets with at most `block_size` rows are collected
    into arrays; larger baskets keep one row per item.
    """

    def __init__(self, rows: DataFrame, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        is_large = F.col("size") > block_size
        sizes = rows.groupBy("basket").agg(F.count("*").alias("size"))
        # One row per large basket, and one row per distinct size of small basket.
        self._census = materialize(
            sizes.groupBy(
                F.when(is_large, F.col("basket")).alias("basket"), "size"
            ).count()
        )
        large_baskets = self._census.filter(is_large).drop("count")
        self._in_large = None
        if not large_baskets.isEmpty():
            rows, in_large = split_skewed_groups(rows, large_baskets, "basket")
            self._in_large = materialize(in_large.distinct())
        self._small = materialize(
            rows.groupBy("basket").agg(F.collect_set("item").alias("items"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self._census.agg(F.sum("count")).first()[0] or 0

    def members(self) -> DataFrame:
        """Return the distinct `basket` and `item` rows."""
        in_small = self._small.select("basket", F.explode("items").alias("item"))
        if self._in_large is None:
            return in_small
        return in_small.unionByName(self._in_large.drop("size"))

    def links(self) -> CooccurrenceGraph:
        """Build a compressed graph of the item pairs that co-occur in at least two baskets.

        Items in exactly the same large baskets form a group, and only one representative per group
        is paired within those baskets. Duplicate large baskets therefore add only linear cost.
        """
        edges = _count_pairs(self._small_sightings())
        if self._in_large is None:
            return CooccurrenceGraph(materialize(edges.filter(F.col("weight") >= 2)))

        groups = materialize_with_cleanup(_group_equivalent_items, self._in_large)
        representatives = groups.filter(F.col("item") == F.col("group"))
        # An item in no large basket is its own representative and has no large-basket co-occurrences.
        group_ids = F.coalesce("one", "left"), F.coalesce("two", "right")
        edges = materialize(
            edges.join(groups.drop("baskets").toDF("left", "one"), "left", "left")
            .join(groups.drop("baskets").toDF("right", "two"), "right", "left")
            .withColumns({"one": F.least(*group_ids), "two": F.greatest(*group_ids)})
        )
        in_large = materialize(self._in_large.join(representatives, "item", "semi"))
        small_basket_pairs = edges.filter(F.col("one") != F.col("two")).select(
            "one", "two"
        )
        cross_group_edges = _count_pairs(
            self._large_sightings(in_large, small_basket_pairs, 2)
        )
        group_edges = materialize(
            cross_group_edges.union(representatives.select("item", "group", "baskets"))
        )
        group_weight = F.coalesce("in_common", F.lit(0))
        totals = edges.join(
            group_edges.toDF("one", "two", "in_common"), ["one", "two"], "left"
        ).select(
            "left",
            "right",
            (F.col("weight") + group_weight).alias("weight"),
            F.when(group_weight >= 2, group_weight).otherwise(0).alias("implied"),
        )
        is_frequent = F.col("weight") >= 2
        return CooccurrenceGraph(
            materialize(totals.filter(is_frequent)),
            group_edges.filter(is_frequent),
            groups.drop("baskets"),
        )

    def pair_sightings(self, min_support: int = 2) -> DataFrame:
        """Return `basket`, `left`, `right` rows, complete for pairs that reach `min_support`."""
        cooccurrences = self._small_sightings()
        if self._in_large is None:
            return cooccurrences
        small_basket_pairs = cooccurrences.select("left", "right")
        return cooccurrences.unionByName(
            self._large_sightings(self._in_large, small_basket_pairs, min_support)
        )

    def _small_sightings(self) -> DataFrame:
        return (
            self._small.withColumn("left", F.explode("items"))
            .select("basket", "left", F.explode("items").alias("right"))
            .filter(F.col("left") < F.col("right"))
        )

    def _large_sightings(
        self, in_large: DataFrame, small_basket_pairs: DataFrame, min_support: int
    ) -> DataFrame:
        """Return large-basket co-occurrences, complete for pairs that reach `min_support`.

        Occurrences in `small_basket_pairs` count towards support too. Each item is pruned from its
        `min_support - 1` largest baskets before pairs are generated, as in prefix filtering for
        set-similarity joins. A frequent pair is still found in the smallest basket containing it,
        and lookups then recover its other co-occurrences.
        """
        largest_first = [F.desc("size"), F.desc("basket")]
        pruned = materialize(
            top_per_group(in_large, ["item"], largest_first, min_support - 1)
        )
        cooccurrences = _pairs_by_block(
            in_large.join(pruned, ["item", "basket"], "anti"), self._block_size
        )
        candidates = _count_pairs(
            cooccurrences.select("left", "right").union(small_basket_pairs)
        )
        return cooccurrences.unionByName(
            _missed_cooccurrences(candidates, pruned, in_large, min_support)
        )


def _count_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("left", "right").agg(F.count("*").alias("weight"))


def _group_equivalent_items(in_large: DataFrame) -> DataFrame:
    """Group items that appear in exactly the same baskets.

    Returns each `item`, the lowest equivalent item as its `group`, and its count of `baskets`. A
    basket set is fingerprinted by its size and 128 bits of order-independent hashes.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "basket")).alias(f"hash_{seed}")
        for seed in (0, 1)
    )
    fingerprints = materialize(
        in_large.groupBy("item").agg(F.count("*").alias("baskets"), *hashes)
    )
    fingerprint_cols = fingerprints.columns[1:]
    representatives = materialize(
        fingerprints.groupBy(fingerprint_cols).agg(F.min("item").alias("group"))
    )
    return fingerprints.join(representatives, fingerprint_cols).select(
        "item", "group", "baskets"
    )


def _pairs_by_block(members: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs by self-joining each basket in hash blocks, spreading it across tasks."""
    block_counts = members.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocked = members.join(materialize(block_counts), "basket")
    block_id = F.pmod(F.xxhash64("item"), "blocks")
    max_block_id = F.col("blocks") - 1
    lower = blocked.select(
        "basket", block_id, F.explode(F.sequence(block_id, max_block_id)), "item"
    )
    upper = blocked.select(
        "basket", F.explode(F.sequence(F.lit(0), block_id)), block_id, "item"
    )
    join_keys = ["basket", "low", "high"]
    return (
        lower.toDF(*join_keys, "one")
        .join(upper.toDF(*join_keys, "two"), join_keys)
        .filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("two")))
        .select("basket", *ordered_pair("one", "two"))
    )


def _missed_cooccurrences(
    candidates: DataFrame, pruned: DataFrame, in_large: DataFrame, min_support: int
) -> DataFrame:
    """Recover co-occurrences lost to prefix filtering, for pairs that could reach `min_support`.

    Only one item's pruned baskets need checking: those of the `host`, the item whose smallest
    pruned basket is the smaller of the two.
    """
    pruned_stats = pruned.groupBy("item").agg(
        F.struct(F.min(F.struct("size", "basket")).alias("smallest"), "item").alias(
            "side"
        ),
        F.count("*").alias("homes"),
    )
    pruned_stats = materialize(pruned_stats)
    min_side = F.least("left_side", "right_side")
    max_side = F.greatest("left_side", "right_side")
    return (
        candidates.join(pruned_stats.toDF("left", "left_side", "left_homes"), "left")
        .join(pruned_stats.toDF("right", "right_side", "right_homes"), "right")
        .filter(F.col("weight") + F.least("left_homes", "right_homes") >= min_support)
        .select(min_side["item"].alias("host"), max_side["item"].alias("item"))
        .join(pruned.select(F.col("item").alias("host"), "basket"), "host")
        .join(in_large, ["basket", "item"], "semi")
        .select("basket", *ordered_pair("host", "item"))
    )
