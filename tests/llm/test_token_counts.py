"""Test histogram-based token statistics against values computed directly from the documents."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from stallwise.llm import queries
from stallwise.llm.token_counts import (
    length_histogram,
    quantiles,
    corpus_totals,
    truncation_stats,
)
from tests.llm.corpus import sample_rows
from tests.support import assert_rows, assert_same_rows, create_df


def reference_costs(lengths: list[int], limits) -> list[tuple]:
    token_counts, rows = np.array(lengths), []
    for limit in limits:
        n_truncated = int((token_counts > limit).sum())
        kept_tokens = int(np.minimum(token_counts, limit).sum())
        fit_fraction = (len(token_counts) - n_truncated) / len(token_counts)
        total_tokens = int(token_counts.sum())
        n_at_limit = int((token_counts == limit).sum())
        rows.append(
            (
                limit,
                n_at_limit,
                n_truncated,
                fit_fraction,
                kept_tokens,
                total_tokens - kept_tokens,
                len(token_counts),
                total_tokens,
            )
        )
    return rows


def reference_quantile(lengths: list[int], probability: float) -> int:
    return sorted(lengths)[
        max(math.ceil(Fraction(str(probability)) * len(lengths)), 1) - 1
    ]


def test_sample_report_covers_every_context_limit(spark, sample_dir, library_tokenizer):
    texts = sample_rows(sample_dir, "documents", "text")
    lengths = [len(library_tokenizer.encode(text)) for (text,) in texts]
    report = queries.context_limit_costs(spark, sample_dir).collect()
    assert_same_rows(
        [row[:-1] for row in report], reference_costs(lengths, range(max(lengths) + 1))
    )
    quantile_limits = {p: row.context_limit for row in report for p in row.quantiles}
    assert len(quantile_limits) == 11 and quantile_limits == {
        p: reference_quantile(lengths, p) for p in quantile_limits
    }


def test_handles_nulls_ties_long_texts_and_custom_limits(
    spark, tokenizer, like_large_data
):
    lengths = [0, 0, 3, 3, 3, 4, 7, 7, 20, 30_000]
    texts = [None, *(" a" * length for length in lengths[1:])]
    docs_df = create_df(spark, [(text, 1) for text in texts], "text string, length int")
    histogram_df = length_histogram(docs_df, tokenizer)
    assert_rows(corpus_totals(histogram_df), [(10, sum(lengths))])
    limits = [0, 3, 5, 29_999, 30_000, 2**40]
    assert_rows(
        truncation_stats(histogram_df, limits), reference_costs(lengths, limits)
    )
    probabilities = [0.0, 0.2, 0.21, 0.3, 0.5, 0.6, 0.7, 0.9, 1.0]
    expected = [(p, reference_quantile(lengths, p)) for p in probabilities]
    assert_rows(quantiles(histogram_df, probabilities), expected)


def test_empty_corpus_has_zero_totals(spark, tokenizer):
    histogram_df = length_histogram(create_df(spark, [], "text string"), tokenizer)
    assert_rows(corpus_totals(histogram_df), [(0, 0)])
    assert (
        truncation_stats(histogram_df).collect()
        == quantiles(histogram_df, [0.5]).collect()
        == []
    )
