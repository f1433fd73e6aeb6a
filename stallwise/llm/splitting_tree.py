"""Allocate per-source block quotas to shards, simulating a uniform shuffle using only counts.

Each tree node holds a range of shards and a range of blocks from each source. It assigns a
multivariate hypergeometric sample of those blocks to its left child and the remainder to its right
child. This satisfies every source quota and shard size exactly, without sorting any blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import let, integer_divide, named_struct, scan

# Number of tree levels to expand before repartitioning the nodes.
_LEVELS_PER_STAGE = 6


def allocate_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute each `source`'s `quota` of blocks across shards whose sizes differ by at most one.

    Returns `shard`, `source`, `first` and `count`: the shard gets `count` of the source's draws,
    starting at `first`. A source's ranges are disjoint and cover its quota. The root node is a
    single row with three numbers per source.
    """
    block_range = named_struct(
        source=F.col("source"), first=F.lit(0).cast("long"), count=F.col("quota")
    )
    nodes = quotas.filter(F.col("quota") > 0).agg(
        F.lit(0).alias("low"),
        F.lit(num_shards).alias("high"),
        F.sort_array(F.collect_list(block_range)).alias("piles"),
    )
    children = _split_node(seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.filter(F.size("piles") > 0).select(F.inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            num_partitions = min(
                2**level, quotas.sparkSession.sparkContext.defaultParallelism
            )
            nodes = nodes.repartition(num_partitions, "low")
    return nodes.select(F.col("low").alias("shard"), F.inline("piles"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in `population` occur in `draws` without replacement.

    Computes each outcome's log-probability from the previous one and uses the Gumbel-max trick to
    sample from the exact distribution. Outcomes with probability below 1e-21 by Hoeffding's bound
    are skipped, so the cost grows with the square root of the counts.
    """
    mean = successes * (draws / population)
    max_deviation = 5 * F.sqrt(F.least(successes, draws)) + 1
    lower = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = named_struct(
            score=acc["log_p"] - F.log(-F.log(uniform)), outcome=outcome
        )
        failures_left = population - successes - draws + outcome + 1
        pmf_ratio = (
            (successes - outcome) / (outcome + 1) * (draws - outcome) / failures_left
        )
        return named_struct(
            log_p=acc["log_p"] + F.log(pmf_ratio),
            best=F.greatest(acc["best"], candidate),
        )

    initial = named_struct(
        log_p=F.lit(0.0), best=named_struct(score=F.lit(float("-inf")), outcome=lower)
    )
    return F.aggregate(F.sequence(lower, upper), initial, update_argmax)["best"][
        "outcome"
    ]


def _split_node(seed: int) -> Column:
    """Split a node into two children. A single-shard node passes all blocks to its right child."""
    low, high, ranges = map(F.col, ("low", "high", "piles"))
    mid = F.shiftright(low + high, 1)
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        ranges, zero, lambda acc, block_range: acc + block_range["count"]
    )

    def sample_source(acc: Column, block_range: Column) -> Column:
        source_seed = F.xxhash64(F.lit(seed), low, high, block_range["source"])
        return let(
            sample_hypergeometric(
                acc["blocks"], block_range["count"], acc["wanted"], source_seed
            ),
            lambda sampled: named_struct(
                blocks=acc["blocks"] - block_range["count"],
                wanted=acc["wanted"] - sampled,
                got=sampled,
            ),
        )

    def build_children(drawn: Column) -> Column:
        def build_node(
            start: Column, end: Column, first: Column, count: Column
        ) -> Column:
            child_ranges = F.arrays_zip(
                ranges["source"].alias("source"),
                first.alias("first"),
                count.alias("count"),
            )
            return named_struct(
                low=start,
                high=end,
                piles=F.filter(child_ranges, lambda x: x["count"] > 0),
            )

        offsets = F.zip_with(
            ranges["first"], drawn, lambda first, sampled: first + sampled
        )
        rest = F.zip_with(
            ranges["count"], drawn, lambda count, sampled: count - sampled
        )
        return F.array(
            build_node(low, mid, ranges["first"], drawn),
            build_node(mid, high, offsets, rest),
        )

    initial = named_struct(
        blocks=total, wanted=integer_divide(total * (mid - low), high - low), got=zero
    )
    return let(scan(ranges, initial, sample_source)["got"], build_children)
