"""An inverted index from trigrams to documents, and Boolean queries over its postings.

A posting is a 64-bit bitmap for a block of 64 consecutive ids. This spreads a frequent trigram across
all blocks, and a single bitwise AND or OR computes the intersection or union for a whole block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.trigram_queries import TrigramQuery

# Texts are processed in chunks of this many bytes to bound memory use regardless of text length.
_CHUNK_SIZE = 4096


def build_index(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Build an index of `trigram`, `block` and `posting` rows for documents with an integer id.

    The index can be persisted to evaluate later rules without rescanning the texts. If it is queried
    directly, Spark pushes down the trigram filter and builds only the postings the query needs.
    """
    data, chunk = F.col("data"), F.col("piece")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    return (
        docs.filter(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
        .select(
            doc_block(F.col(id_column)).alias("block"),
            doc_bit(F.col(id_column)).alias("bit"),
            F.lower(text_column).cast("binary").alias("data"),
        )
        .withColumn("start", F.explode(chunk_starts))
        .select(
            "block",
            "bit",
            F.substring(data, F.col("start"), _CHUNK_SIZE + 2).alias("piece"),
        )
        .filter(F.length(chunk) >= 3)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(chunk) - 2)))
        .select("block", "bit", F.substring(chunk, F.col("at"), 3).alias("trigram"))
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("posting"))
    )


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each `block` with a candidate, and its `candidates`: one document bitmap per query.

    Every query must require at least one trigram.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    # Spark evaluates `isin` with a hash lookup for strings, but a slower tree search for binary.
    is_queried = (
        F.col("trigram").cast("string").isin([trigram.decode() for trigram in trigrams])
    )
    postings = F.map_from_entries(F.collect_list(F.struct(F.hex("trigram"), "posting")))

    def build_bitmap(node: TrigramQuery | bytes) -> Column:
        if isinstance(node, bytes):
            return F.coalesce(F.col("postings")[node.hex().upper()], F.lit(0))
        combine = Column.bitwiseAND if node.needs_all else Column.bitwiseOR
        return reduce(combine, map(build_bitmap, node.parts))

    return (
        index.filter(is_queried)
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*map(build_bitmap, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def doc_block(doc_id: Column) -> Column:
    """Return the block number for a document id."""
    return F.shiftright(doc_id.cast("long"), 6)


def doc_bit(doc_id: Column) -> Column:
    """Return the bitmask for a document id within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
