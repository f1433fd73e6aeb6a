"""Test SimHash grouping against brute-force pairwise comparison, including skewed buckets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stallwise.llm import queries
from stallwise.llm.bit_slices import find_close_pairs, find_spanning_edges
from stallwise.llm.simhash import (
    bucket_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sample_rows, split_words
from tests.support import assert_rows, create_df

TEXT_SCHEMA = "doc_id long, text string"


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def reference_components(nodes, edges) -> dict:
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_near_pairs(fingerprints: dict, radius: int = 4) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(seed: int, count: int, max_flips: int) -> list[int]:
    """Generate fingerprints by flipping up to `max_flips` bits of a random earlier one."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        bits = rng.sample(range(64), rng.randint(1, max_flips))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    return values


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_close_pairs_match_brute_force_per_group(radius):
    values = make_clustered_fingerprints(radius, 400, radius + 2) + [0, 0]
    offsets = [0, 1, 1, 64, 130, 402]
    batches = find_close_pairs(to_signed_int64(values), np.array(offsets), radius)
    actual = sorted(
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    )
    groups = (
        {i: values[i] for i in range(*bounds)} for bounds in zip(offsets, offsets[1:])
    )
    assert actual == [
        pair for group in groups for pair in brute_force_near_pairs(group, radius)
    ]


def test_dense_cluster_reduces_to_spanning_tree():
    values = to_signed_int64((1 << i) + (1 << j) for i, j in combinations(range(64), 2))
    left, _ = find_spanning_edges(values, np.array([0, len(values)]), 4)
    assert len(left) == len(values) - 1


def test_refining_and_chunking_skewed_buckets_preserves_components(spark, either_plan):
    dense_cluster = [
        sum((pattern >> bit & 1) << 8 * bit for bit in range(8))
        for pattern in range(256)
    ]
    values = sorted(
        set(
            to_signed_int64(
                make_clustered_fingerprints(1, 500, 6) + dense_cluster
            ).tolist()
        )
    )
    edges_df = find_near_duplicate_edges(
        create_df(spark, [(value,) for value in values], "key long"), 4, chunk_size=8
    )
    expected = reference_components(
        values, brute_force_near_pairs(dict(zip(values, values)))
    )
    assert reference_components(values, edges_df.collect()) == expected


@pytest.mark.parametrize(("agreeing", "count"), [(1, 5), (2, 15), (3, 35), (4, 70)])
def test_at_least_one_mask_matches_at_hamming_distance_four(agreeing, count):
    masks = bucket_masks(4, agreeing)
    rng = random.Random(0)
    assert len(masks) == count
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_deduplicates_edge_case_rows_to_one_per_group(spark, either_plan):
    long_text = random_text(1, 70_000)
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} edited".upper(),
                "two words",
                "école",
            ]
        )
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    assert (component_ids[2], component_ids[9], component_ids[10]) == (0, 8, 4)
    extra_docs = [docs[3], docs[10], (None, "one"), (None, "all alone")]
    docs_df = create_df(
        spark,
        [(*doc, "mine") for doc in docs + extra_docs],
        f"{TEXT_SCHEMA}, notice string",
    )

    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows(
        groups_df, [*component_ids.items(), (3, 3), (10, 4), (None, 3), (None, None)]
    )
    deduplicated_docs = [
        doc for doc in docs if component_ids[doc[0]] == doc[0]
    ] + extra_docs[-1:]
    assert_rows(
        drop_near_duplicates(docs_df), [(*doc, "mine") for doc in deduplicated_docs]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [], TEXT_SCHEMA)).count() == 0
