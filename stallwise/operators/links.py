"""Weighted item co-occurrence graph that stores each clique as one row instead of all its edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.operators.ranking import top_per_group

# Target number of edges per salt bucket for high-degree nodes.
_LINKS_PER_SALT = 100_000


@dataclass(frozen=True)
class CooccurrenceGraph:
    """A graph of items in which an edge's `weight` is the number of baskets containing both.

    `listed` holds the explicit edges: pairs `left` < `right` that share a small basket. The rest
    are implied by `blocks`, where `left` <= `right` are groups and every item of one is adjacent to
    every item of the other. `groups` maps each such `item` to its `group`. An explicit edge carries
    its total weight, of which `implied` is also counted in a block. Without large baskets, there
    are no blocks.
    """

    listed: DataFrame
    blocks: DataFrame | None = None
    groups: DataFrame | None = None

    def strongest(self, n: int) -> DataFrame:
        """Return each `node`'s top `n` `partner`s by descending `weight`, then id, with `position`.

        Items in a group share their implied neighbours, so only the group's top `n + 1` can rank
        in any member's top `n`.
        """
        order = [F.desc("weight"), "partner"]
        edges = symmetrize_edges(self.listed.drop("implied"))
        if self.blocks is not None:
            top_members = top_per_group(self.groups, ["group"], ["item"], n + 1)
            candidates = top_per_group(
                self._implied_partners(top_members), ["group"], order, n + 1
            )
            implied = candidates.join(
                self.groups.toDF("node", "group"), "group"
            ).select(edges.columns)
            edges = (
                edges.union(implied.filter(F.col("node") != F.col("partner")))
                .groupBy("node", "partner")
                .agg(F.max("weight").alias("weight"))
            )
        return top_per_group(edges, ["node"], order, n)

    def spanning(self) -> DataFrame:
        """Return `left`, `right` edges that preserve connectivity, using a star for each group."""
        edges = self.listed.select("left", "right")
        if self.blocks is None:
            return edges
        members = self.groups.join(self.blocks, F.col("group") == F.col("left"), "semi")
        all_edges = edges.union(self.blocks.drop("weight")).union(
            members.select("group", "item")
        )
        return all_edges.filter(F.col("left") != F.col("right"))

    def lists(self) -> tuple[DataFrame, DataFrame]:
        """Return the graph as adjacency lists, storing each shared list only once.

        Returns the entries (`list`, `partner`, `weight`) and a mapping from each `node` to its
        `list`s: its own and its group's. The group's list includes the node itself. If a neighbour
        appears in both lists, the larger weight applies.
        """
        explicit = symmetrize_edges(self.listed.drop("implied")).withColumn(
            "list", _adjacency_list_key("node", False)
        )
        entries = explicit.select("list", "partner", "weight")
        node_lists = explicit.select("node", "list")
        if self.blocks is None:
            return entries, node_lists.distinct()
        implied = self._implied_partners(self.groups)
        group_entries = implied.select(
            _adjacency_list_key("group", True), "partner", "weight"
        )
        group_lists = self.groups.select("item", _adjacency_list_key("group", True))
        return entries.union(group_entries), node_lists.distinct().union(group_lists)

    def partitioned(self, degrees: DataFrame) -> DataFrame:
        """Salt the explicit edges, then partition and sort them by the join keys of `spread`.

        Once cached, they need no further shuffle. `degrees` maps each `node` to its `degree`.
        """
        return (
            symmetrize_edges(self.listed)
            .join(degrees.select("node", "degree"), "node")
            .withColumn("salt", F.pmod(F.xxhash64("partner"), _salt_count()))
            .drop("degree")
            .repartition("node", "salt")
            .sortWithinPartitions("node", "salt")
        )

    def spread(
        self, node_values: DataFrame, partitioned_edges: DataFrame | None = None
    ) -> DataFrame:
        """Propagate values to neighbours, returning partial sums `plain` and `weighted` by `node`.

        `node_values` is a materialized table of `node` and `value`. In `weighted`, each neighbour's
        value is multiplied by the edge weight. Each block is traversed once, using group totals.
        With `partitioned_edges`, `node_values` must include the `degree` used to salt them.
        """
        value, weight = F.col("value"), F.col("weight")
        implied = F.lit(0) if self.blocks is None else F.col("implied")
        if partitioned_edges is None:
            explicit = symmetrize_edges(self.listed).join(node_values, "node")
        else:
            salted = node_values.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), _salt_count() - 1))
            )
            explicit = partitioned_edges.join(salted, ["node", "salt"])
        partial_sums = explicit.select(
            F.col("partner").alias("node"),
            (value * (implied == 0).cast("int")).alias("plain"),
            (value * (weight - implied)).alias("weighted"),
        )
        if self.blocks is None:
            return partial_sums
        members = self.groups.toDF("node", "group").join(node_values, "node")
        group_totals = members.groupBy(F.col("group").alias("partner")).agg(
            F.sum(value).alias("value")
        )
        neighbour_sums = (
            self._directed_blocks()
            .join(group_totals, "partner")
            .groupBy(F.col("node").alias("group"))
            .agg(
                F.sum(value).alias("plain"),
                F.sum(value * weight).alias("weighted"),
                F.max(weight).alias("own_weight"),
            )
        )
        # Any group with edges has a self-loop, which carries its maximum weight. Items have no
        # self-loops, so subtract each item's own contribution.
        adjusted_sums = F.col("plain") - value, F.col("weighted") - value * F.col(
            "own_weight"
        )
        return partial_sums.union(
            members.join(neighbour_sums, "group").select("node", *adjusted_sums)
        )

    def _directed_blocks(self) -> DataFrame:
        reversed_blocks = self.blocks.filter("left != right").select(
            "right", "left", "weight"
        )
        return self.blocks.union(reversed_blocks).toDF("node", "partner", "weight")

    def _implied_partners(self, members: DataFrame) -> DataFrame:
        """For each `group`, return the `members` of adjacent groups as `partner`, with `weight`."""
        blocks = self._directed_blocks().toDF("reader", "group", "weight")
        return blocks.join(members, "group").select(
            F.col("reader").alias("group"), F.col("item").alias("partner"), "weight"
        )


def ordered_pair(col_a: str, col_b: str) -> tuple[Column, Column]:
    """Return the lesser of two columns as `left` and the greater as `right`."""
    return F.least(col_a, col_b).alias("left"), F.greatest(col_a, col_b).alias("right")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, as `node` and `partner`."""
    directions = F.array(
        F.struct(F.col("left").alias("node"), F.col("right").alias("partner")),
        F.struct(F.col("right").alias("node"), F.col("left").alias("partner")),
    )
    return edges.select(F.inline(directions), *edges.drop("left", "right").columns)


def _salt_count() -> Column:
    return F.ceil(F.col("degree") / _LINKS_PER_SALT)


def _adjacency_list_key(owner_col: str, is_shared: bool) -> Column:
    return F.struct(F.col(owner_col).alias("owner"), F.lit(is_shared).alias("shared"))
