"""Test item pairs, bundles, product families and centrality against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.operators.graphs import connected_components, pagerank
from stallwise.operators.itemsets import frequent_itemsets
from stallwise.operators.links import CooccurrenceGraph
from stallwise.operators.pairs import Baskets
from stallwise.queries import analyses
from stallwise.reports import products
from stallwise.sources import scratch
from stallwise.sources.schemas import ITEMS
from tests.support import assert_rows, create_df, track_shuffle_rows, sql_rows


def reference_frequent_itemsets(baskets, size, min_count):
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in components.items()]


def solve_pagerank(weights):
    """Solve the PageRank linear system and return each node's degree, total weight and score."""
    index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for (left, right), weight in weights.items():
        adjacency[index[left], index[right]] = adjacency[index[right], index[left]] = (
            weight
        )
    system = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), 0.15)) / len(index)
    return dict(
        zip(index, zip((adjacency > 0).sum(axis=0), adjacency.sum(axis=0), scores))
    )


def assert_pagerank(df, weights):
    actual = {node: metrics for node, *metrics in df.collect()}
    expected = solve_pagerank(weights)
    assert actual.keys() == expected.keys()
    for node, (degree, weight, score) in expected.items():
        assert actual[node] == [degree, weight, pytest.approx(score, rel=0.005)]


def create_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket int, item int")


def make_mixed_baskets(seed):
    """Generate small baskets, overlapping large baskets, and two identical large baskets."""
    rng = random.Random(seed)
    baskets = [
        rng.sample(range(45), size)
        for size in [1, 2, 3, 4, 5] * 12 + [9, 9, 12, 20, 30]
    ]
    duplicates = [[*baskets[-3], *range(50, 57)]] * 2
    return [*baskets, *duplicates, [50, 56], [51, 0], [*range(53, 60), 1, 2], [58, 59]]


def strongest(weights, top_k):
    neighbors = defaultdict(list)
    for pair, weight in weights.items():
        for node, neighbor in (pair, pair[::-1]):
            neighbors[node].append((-weight, neighbor))
    return [
        (node, neighbor, -neg_weight, rank)
        for node, candidates in neighbors.items()
        for rank, (neg_weight, neighbor) in enumerate(sorted(candidates)[:top_k], 1)
    ]


def read_baskets(data_dir):
    baskets = defaultdict(set)
    for order, product in sql_rows(
        data_dir, "SELECT order_id, product_id FROM order_items"
    ):
        if order is not None and product is not None:
            baskets[order].add(product)
    return list(baskets.values())


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_cooccurrence_graph_matches_reference_for_any_block_size(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr("stallwise.operators.joins._GIANTS", 3)
    baskets = make_mixed_baskets(block_size)
    baskets_df = create_baskets_df(spark, baskets)
    actual = Baskets(baskets_df.union(baskets_df.filter("basket % 3 = 0")), block_size)
    assert actual.count() == len(baskets)
    assert_rows(actual.members(), baskets_df.collect())
    graph = actual.links()
    weights = reference_frequent_itemsets(baskets, 2, 2)
    for top_k in (2, 100):
        assert_rows(graph.strongest(top_k), strongest(weights, top_k))
    nodes = {node for pair in weights for node in pair}
    assert reference_components(
        nodes, graph.spanning().collect()
    ) == reference_components(nodes, weights)

    expected_sums = defaultdict(lambda: np.zeros(2, int))
    for node, neighbor, weight, _ in strongest(weights, 100):
        expected_sums[node] += neighbor, neighbor * weight
    values = create_df(
        spark, [(node, node) for node in range(60)], "node int, value int"
    )
    actual_sums = graph.spread(values).groupBy("node").sum("plain", "weighted")
    assert_rows(actual_sums, [(node, *sums) for node, sums in expected_sums.items()])

    list_entries, node_lists = graph.lists()
    grouped_edges = (
        node_lists.join(list_entries, "list")
        .filter("node != partner")
        .groupBy("node", "partner")
    )
    assert_rows(
        grouped_edges.max("weight"), [edge[:3] for edge in strongest(weights, 100)]
    )


def test_two_identical_large_baskets_scale_linearly(spark):
    size = 20_000
    product = F.format_string("p%05d", F.col("id") % size).alias("product_id")
    large_baskets = spark.range(2 * size).select(
        (F.col("id") < size).cast("string"), product
    )
    small_basket = create_df(
        spark, [("o", "p00007"), ("o", "p19999"), ("o", "other")], "a string, b string"
    )
    items = (
        large_baskets.union(small_basket)
        .toDF("order_id", "product_id")
        .to(ITEMS.schema)
    )
    market = Marketplace.from_frames(order_items=items)

    graph = Baskets(
        items.select("order_id", "product_id").toDF("basket", "item")
    ).links()
    assert (graph.listed.count(), graph.blocks.count(), graph.spanning().count()) == (
        1,
        1,
        size,
    )

    def expected_neighbors(node):
        top_neighbors = {7: [(19_999, 3)], 19_999: [(7, 3)]}.get(node, [])
        return (
            top_neighbors + [(neighbor, 2) for neighbor in range(6) if neighbor != node]
        )[:5]

    expected = [
        (f"p{node:05d}", f"p{neighbor:05d}", rank, weight)
        for node in range(size)
        for rank, (neighbor, weight) in enumerate(expected_neighbors(node), 1)
    ]
    assert_rows(
        products.frequently_bought_together(market).drop("confidence", "lift"), expected
    )
    families = (
        products.product_families(market).groupBy("family_id", "family_size").count()
    )
    assert_rows(families, [("other", 1, 1), ("p00000", size, size)])
    assert_rows(products.frequent_bundles(market), [("p00007,p19999", 2, 3, 1.0)])
    centrality = (
        products.product_centrality(market)
        .groupBy("partner_count", "link_weight")
        .count()
    )
    assert_rows(
        centrality, [(size - 1, 2 * size - 2, size - 2), (size - 1, 2 * size - 1, 2)]
    )


def test_prunes_pairs_that_cannot_reach_min_support(spark):
    # Every item is in three baskets: both large baskets and a single-item basket.
    basket_col = F.explode(F.array(F.lit(-1), F.lit(-2), "id")).alias("basket")
    baskets_df = spark.range(20_000).select(basket_col, F.col("id").alias("item"))
    assert Baskets(baskets_df).pair_sightings(3).count() == 0


def test_large_basket_is_not_expanded_into_all_pairs(spark):
    large_basket = spark.range(200_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    baskets_df = large_basket.unionByName(
        create_baskets_df(spark, [[1, 2, 3], [3, -4]])
    )
    expected = [
        (basket, *pair) for basket in (-1, 0) for pair in combinations([1, 2, 3], 2)
    ]
    assert_rows(Baskets(baskets_df).pair_sightings(), [*expected, (1, -4, 3)])


def test_frequent_itemsets_in_large_baskets(spark):
    baskets = make_mixed_baskets(5)
    actual = frequent_itemsets(
        create_baskets_df(spark, baskets), min_baskets=3, max_size=4, block_size=3
    )
    expected = {
        **reference_frequent_itemsets(baskets, 2, 3),
        **reference_frequent_itemsets(baskets, 3, 3),
        **reference_frequent_itemsets(baskets, 4, 3),
    }
    assert max(map(len, expected)) == 4
    assert_rows(actual, [(list(items), count) for items, count in expected.items()])


def test_connected_components_of_long_chain_star_and_pairs(spark):
    edges = [(node, node + 1) for node in range(700)]
    edges += [(1000 + leaf, 1500) for leaf in range(300)]
    edges += [(2000 + node, 2001 + node) for node in range(0, 40, 2)]
    actual = connected_components(create_df(spark, edges, "left int, right int"))
    assert_rows(
        actual, reference_components({node for edge in edges for node in edge}, edges)
    )


def test_pagerank_of_chain_and_skewed_star_keeps_at_most_three_scratch_tables(
    spark, tmp_path, monkeypatch
):
    table_counts = []

    def shared_folder_spy(_):
        table_counts.append(len(list(tmp_path.glob("*/scratch-*"))) + 1)
        return str(tmp_path)

    monkeypatch.setattr(scratch, "shared_folder", shared_folder_spy)
    monkeypatch.setattr("stallwise.operators.links._LINKS_PER_SALT", 7)
    weights = {(node, node + 1): 2 + node**2 for node in range(30)}
    weights |= {(100, 101 + leaf): 1000 if leaf == 0 else 2 for leaf in range(60)}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    graph = CooccurrenceGraph(
        create_df(spark, edges, "left int, right int, weight bigint")
    )
    assert_pagerank(pagerank(graph), weights)
    assert len(table_counts) > 5 and max(table_counts) == 3


def test_partitioned_edges_are_not_reshuffled(spark, like_large_data):
    edges = [(*pair, 2) for pair in combinations(range(100), 2)]
    graph = CooccurrenceGraph(
        create_df(spark, edges, "left int, right int, weight bigint")
    )
    nodes = create_df(
        spark,
        [(node, 99, 1) for node in range(100)],
        "node int, degree long, value int",
    )
    with scratch.cached(graph.partitioned(nodes)) as partitioned:
        partitioned.count()
        with track_shuffle_rows(spark) as get_shuffle_rows:
            assert graph.spread(nodes, partitioned).count() == 2 * len(edges)
    assert get_shuffle_rows() < 200


def reference_bundles(baskets, min_count):
    return [
        (",".join(bundle), size, count, count / len(baskets))
        for size in (2, 3, 4)
        for bundle, count in reference_frequent_itemsets(
            baskets, size, min_count
        ).items()
    ]


def test_frequent_bundles(spark, data_dir):
    assert_rows(
        analyses.frequent_bundles(spark, data_dir),
        reference_bundles(read_baskets(data_dir), 3),
    )


def test_frequent_bundles_respect_min_support(spark, sample_dir):
    market = Marketplace.from_folder(spark, sample_dir)
    baskets = read_baskets(sample_dir)
    actual = products.frequent_bundles(market, min_support=Decimal("0.002"))
    assert_rows(actual, reference_bundles(baskets, 0.002 * len(baskets)))


def test_product_families(spark, data_dir):
    baskets = read_baskets(data_dir)
    expected = reference_components(
        set().union(*baskets), reference_frequent_itemsets(baskets, 2, 2)
    )
    assert_rows(analyses.product_families(spark, data_dir), expected)


def test_product_centrality(spark, data_dir):
    weights = reference_frequent_itemsets(read_baskets(data_dir), 2, 2)
    assert_pagerank(analyses.product_centrality(spark, data_dir), weights)
