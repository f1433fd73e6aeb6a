"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact copies costs one row. Fingerprints
within the radius must match in some of their parts, so they can be bucketed without missing a pair.
Each bucket is compared using bit slicing, and yields a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stallwise.llm.bit_slices import find_spanning_edges
from stallwise.llm.expressions import (
    indices,
    null_to_empty,
    named_struct,
    unique_column_name,
)
from stallwise.llm.lookups import lookup_join
from stallwise.llm.ragged import flatten_values, iter_chunks
from stallwise.llm.workers import ship_library
from stallwise.operators.graphs import connected_components
from stallwise.sources.scratch import materialize_with_cleanup, materialize

_SEED = 42

# A bucket with more fingerprints than this is split into chunks of about this size.
CHUNK_SIZE = 8192

# Chunks are compared pairwise, so a bucket with more chunks than this is rebucketed more finely.
_MAX_CHUNKS = 8

# Number of parts that fingerprints must match in at the finest bucketing level.
_MAX_MATCHING_PARTS = 4

# Number of shingle hashes or fingerprints that a worker unpacks into bits at a time.
_BATCH_SIZE = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the lowest id in its group).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `radius`. Null and empty texts have fingerprint 0 and are matched like any other, and long texts
    are hashed in full. Duplicate rows are preserved. A row with a null id is assigned to its group
    but is ignored when choosing the `component_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    ship_library(docs.sparkSession)
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(F.col(id_column).alias("member"), fingerprint)
    )
    return _with_representatives(fingerprints, radius).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the lowest-id row, unchanged, of each group from `find_near_duplicate_groups`.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    ship_library(docs.sparkSession)
    doc_id = F.col(id_column)
    member = named_struct(
        unnamed=doc_id.isNull(), doc_id=doc_id, content=F.xxhash64(text_column)
    )
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(member.alias("member"), fingerprint))
    # The lookup table only needs rows to drop and rows that tie for group representative.
    duplicates = materialize(
        _with_representatives(fingerprints, radius)
        .groupBy(
            F.col("member").alias("key"),
            (F.col("member") == F.col("leader")).alias("leads"),
        )
        .agg(F.count("*").alias("uses"))
        .filter(~F.col("leads") | (F.col("uses") > 1))
    )
    lookup_column = unique_column_name(docs, "notice")
    duplicate_info = F.col(lookup_column)
    joined = lookup_join(docs, member, duplicates, lookup_column)
    deduplicated = joined.filter(duplicate_info.isNull())
    if not duplicates.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(duplicate_info["leads"]).dropDuplicates([lookup_column])
        )
    return deduplicated.drop(lookup_column)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A short text is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(hash_batch, "long")(null_to_empty(text).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return (`left`, `right`) edges that connect fingerprints within Hamming distance `radius`.

    `fingerprints` must be materialized and have distinct `key` values.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius has to be from 0 to 31 bits.")
    ship_library(fingerprints.sparkSession)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch.column(0)
            for tile_slice in iter_chunks(flatten_values(tiles)[1], _BATCH_SIZE):
                edges = find_spanning_edges(*flatten_values(tiles[tile_slice]), radius)
                yield pa.record_batch(list(edges), ["left", "right"])

    tiles = (
        _build_comparison_tiles(members, chunk_size)
        for members in _assign_buckets(fingerprints, radius, chunk_size)
    )
    return (
        reduce(DataFrame.union, tiles)
        .mapInArrow(find_edges, "left long, right long")
        .distinct()
    )


def bucket_masks(radius: int, matching_parts: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `radius` match under at least one.

    The 64 bits are assigned round-robin to `radius + matching_parts` parts, of which at most
    `radius` can differ. Each combination of `matching_parts` parts forms a mask. More parts mean
    more masks but smaller buckets.
    """
    n_parts = radius + matching_parts
    part_masks = [
        sum(1 << bit for bit in range(part, 64, n_parts)) for part in range(n_parts)
    ]
    masks = map(sum, combinations(part_masks, matching_parts))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `key`, `bucket` and `size`, an upper bound on the bucket's size.

    Every pair within `radius` shares a bucket. The masks are just selective enough for a typical
    bucket to fit in one chunk. A large cluster of near duplicates can still skew some buckets, and
    only their fingerprints are then rebucketed with finer masks.
    """
    count = fingerprints.count()
    for matching_parts in range(1, _MAX_MATCHING_PARTS + 1):
        is_finest = matching_parts == _MAX_MATCHING_PARTS
        if (
            count
            > 2 ** (64 * matching_parts // (radius + matching_parts)) * chunk_size / 2
            and not is_finest
        ):
            continue
        masks = F.explode(
            F.lit(bucket_masks(radius, matching_parts)).cast("array<long>")
        )
        members = fingerprints.select("key", masks.alias("mask")).select(
            "key",
            F.xxhash64("mask", F.col("key").bitwiseAND(F.col("mask"))).alias("bucket"),
        )
        large_buckets = materialize(
            members.groupBy(F.col("bucket").alias("key"))
            .agg(F.count("*").alias("uses"))
            .filter(F.col("uses") > chunk_size)
        )
        assignments = lookup_join(
            members, F.col("bucket"), large_buckets, "large"
        ).select(
            "key", "bucket", F.coalesce("large.uses", F.lit(chunk_size)).alias("size")
        )
        max_bucket_size = _MAX_CHUNKS * chunk_size
        if is_finest or large_buckets.filter(F.col("uses") > max_bucket_size).isEmpty():
            yield assignments
            return
        yield assignments.filter(F.col("size") <= max_bucket_size)
        fingerprints = materialize(
            assignments.filter(F.col("size") > max_bucket_size).select("key").distinct()
        )


def _build_comparison_tiles(members: DataFrame, chunk_size: int) -> DataFrame:
    """Build fingerprint arrays to compare: one per small bucket or chunk pair of a large bucket."""
    n_chunks = F.ceil(F.col("size") / chunk_size).cast("int")
    chunk = F.pmod(F.hash("key"), n_chunks)
    other_chunk = F.col("other")
    return (
        members.withColumn("other", F.explode(indices(n_chunks)))
        .filter((other_chunk != chunk) | (n_chunks == 1))
        .groupBy(
            F.xxhash64(
                "bucket", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
            )
        )
        .agg(F.collect_list("key").alias("tile"))
        .filter(F.size("tile") > 1)
        .select("tile")
    )


def _with_representatives(prints: DataFrame, radius: int) -> DataFrame:
    """Add each group's lowest member as `leader` to materialized (`member`, `fingerprint`) rows."""
    return lookup_join(
        prints,
        F.col("fingerprint"),
        materialize_with_cleanup(_find_representatives, prints, radius),
        "own",
    ).select(
        "member", "fingerprint", F.coalesce("own.leader", "member").alias("leader")
    )


def _find_representatives(prints: DataFrame, radius: int) -> DataFrame:
    """Return each fingerprint's representative as `leader`, omitting the many singleton groups."""
    distinct_fingerprints = materialize(
        prints.groupBy(F.col("fingerprint").alias("key")).agg(
            F.min("member").alias("first"), F.count("*").alias("uses")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius)
    )
    grouped = materialize(
        distinct_fingerprints.join(components, F.col("key") == F.col("node"), "left")
        .filter(F.col("node").isNotNull() | (F.col("uses") > 1))
        .select(
            *distinct_fingerprints.columns,
            F.coalesce("component", "key").alias("component"),
        )
    )
    representatives = materialize(
        grouped.groupBy(F.col("component").alias("key")).agg(
            F.min("first").alias("leader"), F.count("*").alias("uses")
        )
    )
    return lookup_join(grouped, F.col("component"), representatives, "own").select(
        "key", "uses", "own.leader"
    )
