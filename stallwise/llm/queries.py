"""Queries that run each corpus operator with production settings, given `(spark, data_dir)`.

A data folder holds `documents.parquet` (doc_id, text, lang, source, n_chars) and `pages.parquet`
(page_id, url, html). Every query does a full table scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm import (
    fingerprints,
    html_text,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from stallwise.llm.bpe import Tokenizer
from stallwise.sources.scratch import resolve_output_folder

# Source weights cycle through 1, 2 and 3. The mix targets the corpus size, in at most three passes.
DEFAULT_MIX_CONFIG = mixing.MixConfig(weights=(1, 2, 3), max_passes=3)

# Document length quantiles included in the token report.
_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards under the default mix."""
    usage = mixing.plan_mix(read_documents(spark, data_dir), DEFAULT_MIX_CONFIG).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts, and whether it is kept."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    spans = F.col("spans")

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter(spans, lambda span: span["kind"].isin(base_kinds))
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_text.extract_text(read_pages(spark, data_dir))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer = Tokenizer.load(spark).with_lexicon(docs)
    return docs.select(
        "doc_id", tokenizer.round_trip("text", packed=True).alias("coded")
    ).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def weighted_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint: 64 word samples weighted by term frequency."""
    return fingerprints.compute_fingerprints(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token id matrices, and return the segment manifest."""
    folder = f"{resolve_output_folder(spark, output_dir)}/packed"
    return packing.write_packed_shards(
        read_documents(spark, data_dir), Tokenizer.load(spark), folder
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the capture index."""
    folder = f"{resolve_output_folder(spark, output_dir)}/archives"
    warc.write_archives(read_pages(spark, data_dir), folder)
    return warc.build_capture_index(warc.read_archives(spark, folder))


def context_limit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kept and truncated token counts per context limit, with matching length quantiles."""
    docs = read_documents(spark, data_dir)
    histogram = token_counts.length_histogram(docs, Tokenizer.load(spark))
    quantiles_by_limit = (
        token_counts.quantiles(histogram, _QUANTILES)
        .groupBy(F.col("length").alias("context_limit"))
        .agg(F.sort_array(F.collect_list("share")).alias("quantiles"))
    )
    return (
        token_counts.truncation_stats(histogram)
        .join(F.broadcast(quantiles_by_limit), "context_limit", "left")
        .withColumn("quantiles", F.coalesce("quantiles", F.array()))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=4, radius=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
