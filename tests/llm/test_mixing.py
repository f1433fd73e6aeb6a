"""Test source mixing: targets, exact quotas, the splitting tree's distribution and edge cases."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stallwise.llm import queries
from stallwise.llm.mixing import MixConfig, mix, plan_mix
from stallwise.llm.splitting_tree import sample_hypergeometric, allocate_quotas
from tests.llm.corpus import DOCS_SCHEMA, random_text, sample_rows, split_words
from tests.support import create_df, collect_sorted


def reference_targets(source_sizes: dict) -> dict:
    """Compute per-source targets with weights cycling 1, 2, 3, redistributing any capped excess."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        rate = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * rate > 3 * source_sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * rate for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * source_sizes[name]
            del uncapped_weights[name]


def assert_valid_mix(usage, docs):
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    assert {row.doc_id: row.size for row in usage} == {
        doc[0]: len(split_words(doc[1])) for doc in docs
    }
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    errors = {
        source: abs(sampled_words[source] - target)
        for source, target in targets.items()
    }
    assert all(
        error <= (max_doc_sizes[source] + 1) / 2 for source, error in errors.items()
    )
    return max(
        error / targets[source] for source, error in errors.items() if targets[source]
    )


def test_sample_mix_is_within_tolerance_of_targets(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert (
        assert_valid_mix(queries.source_mix(spark, sample_dir).collect(), docs) < 0.05
    )


def test_mix_caps_small_sources_and_is_deterministic(spark, either_plan):
    sources = ["big"] * 60 + [
        "b",
        "b",
        "Z",
        "\uffff",
        "\U00010000",
        None,
        None,
        None,
    ] * 2
    docs = [
        (doc_id, random_text(doc_id, 5 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(100, None, "void"), (101, "", "big"), (102, random_text(0, 3000), "big")]
    docs += [(None, "a b", "b")]
    config = MixConfig((1, 2, 3), shard_blocks=20, min_shards=5)
    usage_df = plan_mix(create_df(spark, docs, DOCS_SCHEMA), config).usage()
    assert_valid_mix(usage_df.collect(), docs)
    rerun_df = plan_mix(
        create_df(spark, docs[::-1], DOCS_SCHEMA).repartition(3), config
    ).usage()
    assert collect_sorted(rerun_df) == collect_sorted(usage_df)


def test_mix_preserves_columns_and_shuffles_rows_within_shards(spark):
    docs = [
        (doc_id, random_text(doc_id, 10), "abc"[doc_id % 3], "mine", "old")
        for doc_id in range(90)
    ]
    docs_df = create_df(
        spark, [*docs, docs[0]], f"{DOCS_SCHEMA}, placement string, shard string"
    )
    config = MixConfig(
        {"a": 62, "b": 15}, total_words=770, shard_blocks=10, min_shards=4
    )
    mixed = mix(docs_df, config).collect()

    assert Counter(row.source for row in mixed) == {"a": 62, "b": 15}
    assert sorted(row.repeat for row in mixed if row.doc_id == 0) == [0, 0, 1, 1]
    assert all(row[:4] == docs[row.doc_id][:4] for row in mixed)
    assert (
        sum(row.shard != next_row.shard for row, next_row in zip(mixed, mixed[1:])) == 3
    )
    first_shard_ids = [row.doc_id for row in mixed if row.shard == 0]
    assert first_shard_ids != sorted(first_shard_ids)


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_returns_no_rows(spark, docs):
    assert (
        mix(create_df(spark, docs, DOCS_SCHEMA), MixConfig((1,), min_shards=2)).count()
        == 0
    )


def test_allocate_quotas_assigns_each_draw_once_and_balances_shards(spark):
    quotas = {source: source % 7 for source in range(300)} | {1000: 5000}
    ranges = allocate_quotas(
        create_df(spark, quotas.items(), "source long, quota long"), 77, 1
    ).collect()
    draws, shard_sizes = defaultdict(list), Counter()
    for shard, source, start, count in ranges:
        draws[source] += range(start, start + count)
        shard_sizes[shard] += count
    assert all(
        sorted(draws[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(77))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_source_variance_across_shards_matches_uniform_shuffle(spark):
    quotas_df = create_df(
        spark, [(0, 12_800), (1, 25_600), (2, 12_800)], "source long, quota long"
    )
    counts = [
        row["count"]
        for row in allocate_quotas(quotas_df, 512, 0).filter("source = 2").collect()
    ]
    assert statistics.variance(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.2)


def test_draws_follow_hypergeometric_distribution(spark):
    population, successes, draws = (
        F.lit(number).cast("long") for number in (30, 22, 12)
    )
    grouped = spark.range(20_000).groupBy(
        sample_hypergeometric(population, successes, draws, F.col("id"))
    )
    outcome_counts = Counter(dict(grouped.count().collect()))
    for outcome in range(13):
        probability = (
            math.comb(22, outcome) * math.comb(8, 12 - outcome) / math.comb(30, 12)
        )
        assert outcome_counts[outcome] / 20_000 == pytest.approx(
            probability, abs=0.01 if probability else 0
        )


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": (-1,)}, {"max_passes": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,), **settings})
