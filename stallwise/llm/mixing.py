"""Mix sources by target weight into shards that are each representative of the overall mix.

Each source reaches its target through a number of full passes plus one partial pass. Each pass is
hash-partitioned into blocks of roughly equal size, turning the target into an exact block quota.
The splitting tree allocates the quotas across shards. Each shard takes a disjoint range of the
permuted blocks and then randomizes the order of its rows locally.

A document's blocks are derived from its id and its source's summary, so text is shuffled only to
its destination shard. Single-partition stages process just one small summary row per source, and
only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.expressions import (
    has_word,
    indices,
    integer_divide,
    named_struct,
    unique_column_name,
    split_on_whitespace,
)
from stallwise.llm.lookups import lookup_join
from stallwise.llm.splitting_tree import allocate_quotas
from stallwise.operators.ranking import in_order
from stallwise.sources.scratch import materialize

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 2**61 - 1

# A source's partial pass stops after this many documents exceed its remaining word budget.
_MAX_SKIPPED_DOCS = 3


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources sorted by name, nulls last. `total_words` is split among the
    sources and defaults to the input word count. No source is used more than `max_passes` times;
    any shortfall is redistributed to the others. There is one shard per `shard_words` of output,
    with a minimum of `min_shards`, and each has about `shard_blocks` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_words: int | None = None
    max_passes: int = 3
    shard_words: int = 2**25
    shard_blocks: int = 256
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or (self.total_words or 0) < 0:
            raise ValueError(
                "Give at least one weight, and no negative weight or total."
            )
        if (
            min(self.max_passes, self.shard_words, self.shard_blocks, self.min_shards)
            < 1
        ):
            raise ValueError(
                "Passes, shards and their words and blocks have to be at least 1."
            )


@dataclass(frozen=True)
class MixPlan:
    """The document selection and shard assignments for a mix.

    `documents` has `doc_id`, `source`, `size`, `source_size` and `target` for every document.
    `placements` has `doc_id`, `source`, `repeat` (zero-based) and `shard` for every occurrence of a
    document in the mix.
    """

    documents: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken` (words sampled, including repeats) and `shards` added."""
        doc_key = F.struct("source", "doc_id").alias("doc")
        shards_by_doc = self.placements.groupBy(doc_key).agg(
            F.sort_array(F.collect_list("shard")).alias("used")
        )
        shards = F.coalesce("used", F.array())
        return (
            self.documents.select("*", doc_key)
            .join(shards_by_doc, "doc", "left")
            .withColumns({"taken": F.col("size") * F.size(shards), "shards": shards})
            .drop("doc", "used")
        )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix in which each source is within half a document of its target.

    Sizes are word counts. The plan depends only on the rows and the config, not on partitioning.
    Null and empty texts have size 0 and are never assigned to a shard. Null is a valid source and
    id. Rows with the same source and id count as one document with their combined size. Documents
    are never truncated. Other columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes = _compute_doc_sizes(docs, id_column, text_column, source_column)
    layout = _MixLayout(doc_sizes, config)
    documents = lookup_join(doc_sizes, F.col("key"), layout.sources, "own")
    return MixPlan(
        documents.select("doc_id", "source", "size", "own.source_size", "own.target"),
        layout.place(
            doc_sizes.filter(F.col("size") > 0).select("doc_id", "source"),
            "doc_id",
            "source",
        ),
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows selected by `plan_mix`, once per occurrence, partitioned by shard.

    Rows are in pseudorandom order within each shard. Adds `shard` and `repeat`, overwriting any
    existing columns with those names.
    """
    layout = _MixLayout(
        _compute_doc_sizes(docs, id_column, text_column, source_column), config
    )
    return (
        layout.place(
            docs.filter(has_word(F.col(text_column))), id_column, source_column
        )
        .repartition("shard")
        .sortWithinPartitions(
            "shard", F.xxhash64(F.lit(config.seed), "shard", id_column, "repeat")
        )
    )


class _MixLayout:
    """Materialized lookup tables for shard assignment: source summaries and each block's shard."""

    def __init__(self, doc_sizes: DataFrame, config: MixConfig):
        self.seed = config.seed
        targets = materialize(_compute_source_targets(doc_sizes, config))
        total_words = max(round(targets.agg(F.sum("target")).first()[0] or 0), 1)
        num_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))
        block_words = math.ceil(total_words / (num_shards * config.shard_blocks))

        def count_blocks(size_column: str) -> Column:
            return integer_divide(F.col(size_column) + block_words - 1, block_words)

        quota = F.col("passes") * count_blocks("source_size") + count_blocks("rest")
        sources = self._with_last_pass(targets, doc_sizes)
        self.sources = materialize(
            sources.withColumns({"blocks": count_blocks("source_size"), "quota": quota})
        )
        self.blocks = materialize(self._drawn_blocks(num_shards))

    def place(self, docs: DataFrame, id_column: str, source_column: str) -> DataFrame:
        """Return one row per document occurrence, with its `shard` and `repeat`."""
        temp_columns = [
            unique_column_name(docs, name) for name in ("own", "turn", "block")
        ]
        source, pass_index, block = map(F.col, temp_columns)
        doc_hash = self._ticket(id_column)
        in_last_pass = _is_selected(doc_hash, source["misfits"]) | doc_hash.eqNullSafe(
            source["closer"]
        )
        occurrences = lookup_join(
            docs, F.xxhash64(source_column), self.sources, temp_columns[0]
        ).withColumn(
            temp_columns[1],
            F.explode(indices(source["passes"] + in_last_pass.cast("int"))),
        )
        first_block = pass_index * source["blocks"]
        blocks_in_pass = F.least(source["blocks"], source["quota"] - first_block)
        block_id = first_block + F.pmod(
            F.xxhash64(doc_hash, pass_index), blocks_in_pass
        )
        return (
            lookup_join(
                occurrences,
                named_struct(source=source["key"], block=block_id),
                self.blocks,
                temp_columns[2],
            )
            .withColumns({"shard": block["shard"], "repeat": pass_index})
            .drop(*temp_columns)
        )

    def _ticket(self, id_column: str) -> Column:
        return F.xxhash64(F.lit(self.seed), id_column)

    def _with_last_pass(self, sources: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        """Add the document hashes that define each source's final, partial pass.

        The pass selects documents in hash order, skipping those that exceed the remaining word
        budget (`misfits`), then adds the document that best fills the remaining gap (`closer`).
        """
        key, size, doc_hash, cutoff_offset = map(
            F.col, ("key", "size", "ticket", "reach")
        )
        hashed_docs = doc_sizes.filter(size > 0).select(
            key, size, self._ticket("doc_id").alias("ticket")
        )
        ordered_docs = in_order(hashed_docs, [doc_hash], ["key"], {"end": "size"})
        start_offset = F.col("end") - size
        empty_hashes = F.array().cast("array<long>")
        cutoffs = sources.withColumns({"reach": F.col("rest"), "misfits": empty_hashes})
        for _ in range(_MAX_SKIPPED_DOCS):
            exceeds_budget = F.col("cut.reach").between(start_offset, F.col("end") - 1)
            skipped_docs = lookup_join(ordered_docs, key, cutoffs, "cut").filter(
                exceeds_budget
            )
            cutoffs = materialize(
                cutoffs.join(skipped_docs, "key", "left").select(
                    *sources.columns,
                    (cutoff_offset - F.coalesce(start_offset, "source_size")).alias(
                        "gap"
                    ),
                    (cutoff_offset + F.coalesce(size, F.lit(0))).alias("reach"),
                    F.array_append("misfits", doc_hash).alias("misfits"),
                )
            )
        fit_error = F.abs(size - F.col("cut.gap"))
        best_fit_docs = (
            lookup_join(hashed_docs, key, cutoffs, "cut")
            .filter(
                ~_is_selected(doc_hash, F.col("cut.misfits"))
                & (fit_error < F.col("cut.gap"))
            )
            .groupBy(key)
            .agg(F.min_by(doc_hash, F.struct(fit_error, doc_hash)).alias("closer"))
        )
        return cutoffs.drop("gap", "reach").join(best_fit_docs, "key", "left")

    def _drawn_blocks(self, num_shards: int) -> DataFrame:
        """Map blocks to shards, giving each `shard` a disjoint range of a source's permuted blocks."""
        quotas = self.sources.select(F.col("key").alias("source"), "quota")
        ranges = materialize(allocate_quotas(quotas, num_shards, self.seed))
        draw_index = (F.col("first") + F.col("step")).cast("decimal(19,0)")
        block_id = F.pmod(
            draw_index * _STRIDE + F.xxhash64(F.lit(self.seed), "source"),
            F.col("own.quota"),
        )
        return (
            lookup_join(ranges, F.col("source"), self.sources, "own")
            .withColumn("step", F.explode(indices(F.col("count"))))
            .select(
                named_struct(source=F.col("source"), block=block_id.cast("long")).alias(
                    "key"
                ),
                "shard",
            )
        )


def _is_selected(doc_hash: Column, skipped_hashes: Column) -> Column:
    """Return whether a hash precedes the last skipped hash and was not itself skipped.

    A null in `skipped_hashes` marks the end of the source.
    """
    is_skipped = F.array_contains(skipped_hashes, doc_hash) | (
        doc_hash > F.element_at(skipped_hashes, -1)
    )
    return ~F.coalesce(is_skipped, F.lit(False))


def _compute_doc_sizes(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    return materialize(
        docs.groupBy(
            F.col(id_column).alias("doc_id"), F.col(source_column).alias("source")
        )
        .agg(F.sum(F.size(split_on_whitespace(text_column))).alias("size"))
        .withColumn("key", F.xxhash64("source"))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("source")
    if not isinstance(weights, Mapping):
        weight_index = (
            F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        ) % len(weights)
        return F.lit([float(weight) for weight in weights])[weight_index]
    weight = F.when(source.isNull(), float(weights.get(None, 0)))
    for name in weights.keys() - {None}:
        weight = weight.when(source == name, float(weights[name]))
    return weight.otherwise(0.0)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` and split it into full `passes` and remaining words (`rest`).

    Sources are sorted by how soon they are exhausted. For each source, assuming all earlier ones
    are exhausted gives a candidate rate of words per unit weight for the remaining sources. The
    actual rate is the maximum of these candidates.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    limit = F.col("limit")
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(F.try_divide(limit, weight), "key")
    preceding_window = exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    total_words = (
        F.sum(size).over(global_window)
        if config.total_words is None
        else config.total_words
    )
    remaining_words = total_words - F.coalesce(
        F.sum(limit).over(preceding_window), F.lit(0)
    )
    reverse_window = Window.orderBy(F.try_divide(limit, weight).desc(), F.desc("key"))
    rate = F.try_divide(remaining_words, F.sum(weight).over(reverse_window))
    rounded_target = F.round("target").cast("long")
    return (
        doc_sizes.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("uses"))
        .withColumn("weight", _source_weight(config.weights))
        .withColumn("limit", F.when(weight > 0, config.max_passes * size).otherwise(0))
        .withColumn("rate", rate)
        .withColumn(
            "target", F.least(limit, weight * F.max("rate").over(global_window))
        )
        .withColumn(
            "passes", integer_divide(rounded_target, F.greatest(size, F.lit(1)))
        )
        .withColumn("rest", rounded_target - F.col("passes") * size)
        .drop("source", "weight", "limit", "rate")
    )
