"""Exact corpus token statistics, derived from a single histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so
the histogram is small and worth persisting: it can be reused for any context limit chosen later.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.bpe import Tokenizer
from stallwise.operators.ranking import in_order
from stallwise.sources.scratch import materialize

# Limits between two consecutive lengths are exploded in chunks of this size to keep rows small.
_LIMITS_PER_RUN = 4096


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct `length` in tokens, with its `n_docs` and suffix sums.

    `docs_from` and `tokens_from` count the documents of at least that length and their tokens, and
    `next_shorter` is the next lower length, or -1. Null and empty texts have length 0, long texts
    are not truncated, and duplicate rows are each counted. Other columns are ignored. Empty input
    produces empty output in every function of this module except `corpus_totals`.
    """
    lengths = docs.select(tokenizer.count(text_column).alias("length"))
    counts = materialize(
        lengths.groupBy("length").agg(
            F.count("*").alias("n_docs"), F.sum("length").alias("tokens")
        )
    )
    running_sums = {"docs_from": "n_docs", "tokens_from": "tokens"}
    next_shorter = F.coalesce("following.length", F.lit(-1)).alias("next_shorter")
    cumulative = in_order(
        counts, [F.desc("length")], running=running_sums, following=["length"]
    )
    return materialize(
        cumulative.select("length", "n_docs", *running_sums, next_shorter)
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with `total_docs` and `total_tokens`, both 0 for an empty corpus."""
    return histogram.agg(
        F.coalesce(F.max("docs_from"), F.lit(0)).alias("total_docs"),
        F.coalesce(F.max("tokens_from"), F.lit(0)).alias("total_tokens"),
    )


def quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each `share`, return the smallest `length` covering at least that fraction of documents."""
    if not shares or not all(0 <= share <= 1 for share in shares):
        raise ValueError("Give at least one share, each from 0 to 1.")
    total_docs, _ = corpus_totals(histogram).first()
    decimal_shares = F.array(
        *(F.lit(Decimal(str(share))).cast("decimal(18,17)") for share in shares)
    )
    rank = F.greatest(F.ceil(F.col("share") * total_docs), F.lit(1))
    shorter_docs = total_docs - F.col("docs_from")
    return (
        histogram.withColumn("share", F.explode(decimal_shares))
        .filter(rank.between(shorter_docs + 1, shorter_docs + F.col("n_docs")))
        .select(F.col("share").cast("double"), "length")
    )


def truncation_stats(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Compute the effect of truncating every document at each `context_limit`.

    Returns one row per value in `limits`, by default every limit from 0 to the maximum document
    length, with `n_docs` (of exactly that length), `docs_truncated`, `share_fitting` (the fraction
    not truncated), `tokens_kept`, `tokens_lost`, `total_docs` and `total_tokens`.
    """
    total_docs, total_tokens = (
        F.lit(total).cast("long") for total in corpus_totals(histogram).first()
    )
    limit = F.col("context_limit")
    length = F.col("length")
    min_limit = F.col("next_shorter") + 1
    if limits is None:
        run_starts = F.sequence(min_limit, length, F.lit(_LIMITS_PER_RUN))
        histogram = histogram.withColumn("run", F.explode(run_starts))
        row_limits = F.sequence(
            "run", F.least(length, F.col("run") + _LIMITS_PER_RUN - 1)
        )
    else:
        is_longest = F.col("docs_from") == F.col("n_docs")
        row_limits = F.filter(
            F.lit(sorted(set(limits))).cast("array<long>"),
            lambda x: (x >= min_limit) & ((x <= length) | is_longest),
        )

    def zero_unless(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(0)

    n_docs = zero_unless(limit == length, F.col("n_docs"))
    docs_truncated = zero_unless(limit <= length, F.col("docs_from") - n_docs)
    tokens_lost = zero_unless(
        limit <= length, F.col("tokens_from") - limit * F.col("docs_from")
    )
    return histogram.withColumn("context_limit", F.explode(row_limits)).select(
        limit,
        n_docs.alias("n_docs"),
        docs_truncated.alias("docs_truncated"),
        F.try_divide(total_docs - docs_truncated, total_docs).alias("share_fitting"),
        (total_tokens - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )
