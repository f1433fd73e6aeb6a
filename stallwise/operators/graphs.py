"""Connected components and PageRank for undirected graphs.

Each iteration is materialized to scratch storage. This truncates lineage, lets a job recover from
executor loss, and makes both sides of each join a scan, so skewed partitions from high-degree nodes
can be split. Intermediate results are released once they are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stallwise.operators.links import CooccurrenceGraph, symmetrize_edges, ordered_pair
from stallwise.sources.scratch import cached, materialize, release, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (lowest node ID) and component `size`.

    `edges` has columns `left` and `right`. Edges are contracted until none remain. Each iteration
    shrinks the graph by a constant factor on average, so even a long chain takes a logarithmic
    number of iterations, each cheaper than the last.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("left", "right"))
    while not mappings or not edges.isEmpty():
        mappings.append(_assign_merge_groups(edges, seed=len(mappings)))
        edges, previous_edges = materialize(_contract_edges(edges, mappings[-1])), edges
        release(previous_edges)

    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        roots = mapping.join(roots.toDF("group", "root"), "group", "left").select(
            "node", F.coalesce("root", "group").alias("group")
        )
    roots = materialize(roots)
    release(edges, *mappings)
    components = roots.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return roots.join(materialize(components), "group").drop("group")


def _assign_merge_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `group` to its parent or grandparent, whichever has the lower hash.

    A node's parent is its minimum-hash neighbour. A new `seed` in each iteration randomises the
    ordering independently of the node IDs.
    """
    priority = F.struct(F.xxhash64(F.lit(seed), "partner").alias("draw"), "partner")
    with staged(
        symmetrize_edges(edges).groupBy("node").agg(F.min(priority).alias("pick"))
    ) as parents:
        ancestors = parents.join(
            parents.toDF("picked", "second"), F.col("pick.partner") == F.col("picked")
        )
        return materialize(
            ancestors.select(
                "node", F.least("pick", "second")["partner"].alias("group")
            )
        )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        edges.join(groups.toDF("left", "one"), "left")
        .join(groups.toDF("right", "two"), "right")
        .filter(F.col("one") != F.col("two"))
        .select(*ordered_pair("one", "two"))
        .distinct()
    )


def pagerank(
    graph: CooccurrenceGraph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each linked `node` with its `degree`, total `weight` and weighted PageRank `score`.

    Scores sum to 1, each with a relative error of at most `tolerance`. This bound holds once the
    maximum residual is no more than `tolerance` times the teleport term.

    The graph is undirected, so the transition matrix has real eigenvalues. This allows Chebyshev
    acceleration, which needs about a third as many iterations as plain power iteration.
    """
    ones = (
        symmetrize_edges(graph.spanning())
        .select("node", F.lit(1).alias("value"))
        .distinct()
    )
    with staged(ones) as ones:
        degree_aggs = F.sum("plain").alias("degree"), F.sum("weighted").alias(
            "strength"
        )
        nodes = materialize(graph.spread(ones).groupBy("node").agg(*degree_aggs))
    node_count, mean_strength = nodes.agg(F.count("*"), F.avg("strength")).first()
    # While iterating, scores are scaled to a mean of 1, so the teleport term is `1 - damping`.
    teleport = 1 - damping
    initial_score = teleport + damping * F.col("strength") / (mean_strength or 1.0)
    checkpoints, state = [], nodes.withColumns(
        {"score": initial_score, "previous": initial_score}
    )

    omega = 1.0
    iteration = 0
    max_residual = float("inf")
    with cached(graph.partitioned(nodes)) as partitioned:
        while max_residual > tolerance * teleport:
            score_per_weight = state.withColumn(
                "value", F.col("score") / F.col("strength")
            )
            contributions = graph.spread(score_per_weight, partitioned).select(
                "node", "weighted"
            )
            aggregated = (
                state.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in [*state.columns[1:], "weighted"]
                    )
                )
            )
            power_update = teleport + damping * F.col("weighted")
            accelerated_score = F.col("previous") + omega * (
                power_update - F.col("previous")
            )
            observation = Observation()
            state = materialize(
                aggregated.observe(
                    observation,
                    F.max(F.abs(power_update - F.col("score"))).alias("largest"),
                )
                .withColumns({"score": accelerated_score, "previous": F.col("score")})
                .drop("weighted")
            )
            release(*checkpoints)
            checkpoints = [state]
            max_residual = observation.get["largest"] or 0.0
            iteration += 1
            omega = 1 / (1 - damping**2 * omega / (2 if iteration == 1 else 4))
    release(nodes)

    # Use `previous`, because the final residual was measured on the last iteration's input scores.
    score = F.col("previous") / node_count
    return state.select(
        "node", "degree", F.col("strength").alias("weight"), score.alias("score")
    )
