"""Test consistent weighted sampling against the published formulas and expected collision rate."""

from __future__ import annotations

import math
import statistics
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stallwise.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    random_text,
    split_words,
)
from tests.support import assert_rows, create_df

TEXT_SCHEMA = "doc_id long, text string"


def reference_fingerprint(text: str | None, n_samples: int) -> bytes:
    """Compute a fingerprint with the unoptimized algorithm, using the same random numbers."""

    def hash_parts(*parts: bytes) -> int:
        state = 42
        for part in parts:
            state = xxh64_intdigest(part, state)
        return state

    def draw_candidate(word: str, weight: int, slot: int) -> tuple[float, int]:
        term_hash = hash_parts(struct.pack("<i", 0), word.encode())
        bits = struct.pack("<Q", hash_parts(struct.pack("<Q", term_hash ^ slot)))
        random_ints = struct.unpack("<4I", bits + struct.pack("<Q", hash_parts(bits)))
        u1, u3, _, u4 = ((value + 0.5) / 2**32 for value in random_ints)
        c = -math.log((1 - u3) * u4)
        r = -math.log(u1 * -math.log(1 - u3) / c)
        offset = -math.log(u1) / r
        step = math.floor(math.log(weight) / r + offset)
        score = c / (math.exp(r * (step - offset)) * math.exp(r))
        return score, hash_parts(bits, struct.pack("<q", step)) % 2**16

    term_counts = Counter(split_words((text or "").lower())).items()
    minima = (
        min((draw_candidate(*term, slot) for term in term_counts), default=(0, 0))
        for slot in range(n_samples)
    )
    return b"".join(sample.to_bytes(2) for _, sample in minima)


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 300) + " the of the" * 40,
        "x " * 100_000 + random_text(2, 5000),
    ]
    result_df = compute_fingerprints(
        create_df(spark, enumerate(texts), TEXT_SCHEMA), samples=16
    )
    assert_rows(
        result_df,
        [
            (doc_id, reference_fingerprint(text, 16))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert "Python" not in get_executed_plan(result_df)


def test_supports_arbitrary_sample_counts(spark):
    text = random_text(3, 60) + " again" * 5
    for n_samples in (1, 13, 256):
        result_df = compute_fingerprints(
            create_df(spark, [(1, text)], TEXT_SCHEMA), n_samples
        )
        assert_rows(result_df, [(1, reference_fingerprint(text, n_samples))])


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    # Weights of four words in two texts. The first three cases have an unweighted similarity of 1.
    cases = [
        ((1, 1, 1, 1), (3, 3, 3, 3)),
        ((40, 1, 2, 1), (1, 9, 2, 30)),
        ((5, 6, 7, 8), (5, 6, 7, 9)),
        ((1, 1, 1, 0), (0, 1, 1, 1)),
    ]
    docs = [
        (
            case,
            pair,
            side,
            " ".join(f"{pair}_{i} " * weight for i, weight in enumerate(weights)),
        )
        for case, weight_vectors in enumerate(cases)
        for side, weights in enumerate(weight_vectors)
        for pair in range(150)
    ]
    docs_df = create_df(spark, docs, "case int, pair int, side int, text string")
    grouped = compute_fingerprints(docs_df, keys=["case", "pair", "side"]).groupBy(
        "case", "pair"
    )
    rates = grouped.agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    ).collect()
    for case, (left, right) in enumerate(cases):
        similarity = sum(map(min, left, right)) / sum(map(max, left, right))
        mean_rate = statistics.mean(row[2] for row in rates if row.case == case)
        assert mean_rate == pytest.approx(similarity, abs=0.015)


def test_shingled_fingerprints_depend_on_word_order(spark):
    text = random_text(1, 40)
    texts = [
        text,
        text.upper(),
        " ".join(text.split()[::-1]),
        "too short",
        "short too",
        "",
    ]
    fingerprints = dict(
        compute_fingerprints(
            create_df(spark, enumerate(texts), TEXT_SCHEMA), 8, shingle_words=5
        ).collect()
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[5] == bytes(16)
        and len(set(fingerprints.values())) == 5
    )


def test_handles_duplicates_null_keys_and_column_name_collisions(spark):
    docs = [
        (1, "a b b", 0),
        (1, "a b b", 0),
        (None, "a b b", 0),
        (2, "a b", 0),
        (2, "b b", 0),
    ]
    result_df = compute_fingerprints(
        create_df(spark, docs, "slot long, text string, term int"), 8, keys=["slot"]
    )
    assert_rows(
        result_df, [(key, reference_fingerprint("a b b", 8)) for key in (1, None, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(create_df(spark, [], TEXT_SCHEMA), 8).collect() == []
