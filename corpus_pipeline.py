"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage is a function of `(spark, docs, sf_dir)` that processes the full output of the previous
stage. Every stage except the last returns the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm import mixing, quality, secret_scan, simhash
from stallwise.llm.bpe import Tokenizer
from stallwise.llm.expressions import null_to_empty
from stallwise.llm.queries import DEFAULT_MIX_CONFIG, read_documents
from stallwise.sources.scratch import materialize_with_cleanup, release

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop short, repetitive or boilerplate-heavy documents."""
    return _recompute_n_chars(quality.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, radius=4
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and documents without secrets are unchanged."""
    return _recompute_n_chars(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mixing.mix(docs, DEFAULT_MIX_CONFIG).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether it round-trips. Null is treated as empty."""
    encoded = Tokenizer.load(spark).with_lexicon(docs).round_trip("text")
    return docs.select(
        "doc_id", "lang", "source", "text", encoded.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor only
    recomputes part of one stage. Earlier intermediate tables are deleted after each write.
    """
    docs = read_documents(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
