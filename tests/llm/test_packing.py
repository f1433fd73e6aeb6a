"""Test sequence packing: best-fit placement and lossless document reconstruction from shards."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from stallwise.llm import queries
from stallwise.llm.packing import (
    Segments,
    best_fit_decreasing,
    load_shard,
    write_packed_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sample_rows
from tests.support import create_df

TEXT_SCHEMA = "doc_id long, text string"


def reconstruct_documents(shard_dir: str, manifest: list) -> dict:
    """Assert that shard segments match the manifest, then return each document's token ids."""
    shards = {
        name: load_shard(shard_dir, name)
        for name in {row.shard for row in manifest} - {None}
    }
    for name, shard in shards.items():
        offsets, seq_len = shard["cu_seqlens"], shard["input_ids"].shape[1]
        assert offsets[0] == 0 and offsets[-1] == shard["input_ids"].size
        shard_entries = (row for row in manifest if row.shard == name)
        manifest_segments = [
            [row.row * seq_len + row.start, row.length] for row in shard_entries
        ]
        stored_segments = np.column_stack([offsets[:-1], np.diff(offsets)])[
            ~shard["is_padding"]
        ]
        assert stored_segments.tolist() == sorted(manifest_segments)

    documents = defaultdict(list)
    for row in sorted(manifest, key=lambda entry: entry.doc_offset):
        documents[row.doc_id] += []
        if row.length:
            segment_slice = row.row, slice(row.start, row.start + row.length)
            assert shards[row.shard]["position_ids"][segment_slice].tolist() == list(
                range(row.length)
            )
            documents[row.doc_id] += shards[row.shard]["input_ids"][
                segment_slice
            ].tolist()
    return documents


def test_sample_packing_is_lossless_with_low_padding(
    spark, sample_dir, library_tokenizer, tmp_path
):
    manifest = queries.packed_sequences(spark, sample_dir, str(tmp_path)).collect()
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = {doc_id: library_tokenizer.encode(text).ids for doc_id, text in docs}
    assert reconstruct_documents(f"{tmp_path}/packed", manifest) == expected
    assert all(row.length == row.n_tokens for row in manifest if row.n_tokens <= 2048)
    total_capacity = sum(
        np.load(path, mmap_mode="r").size for path in tmp_path.glob("packed/*.ids.npy")
    )
    assert sum(row.length for row in manifest) > 0.99 * total_capacity


def test_handles_edge_case_rows_and_small_shards(
    spark, tokenizer, library_tokenizer, tmp_path
):
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " a" * 16, " a" * 17, random_text(1, 3000), "", ""]
        ),
        (None, "no id"),
    ]
    docs_df = create_df(
        spark, [(*doc, 1) for doc in [*docs, (3, "one")]], f"{TEXT_SCHEMA}, shard int"
    )
    output_dir = f"{tmp_path}/out[1]"
    manifest = write_packed_shards(
        docs_df.coalesce(1), tokenizer, output_dir, 16, shard_tokens=40
    ).collect()
    expected = {
        doc_id: library_tokenizer.encode(text or "").ids for doc_id, text in docs
    }
    assert reconstruct_documents(output_dir, manifest) == expected | {
        3: expected[3] * 2
    }
    assert len({row.shard for row in manifest}) > 3
    with pytest.raises(AnalysisException, match="already exists"):
        write_packed_shards(docs_df, tokenizer, output_dir)


def test_manifest_excludes_shards_from_failed_task_attempts(
    spark, tokenizer, library_tokenizer, tmp_path, first_attempts_lost
):
    docs = [(doc_id, random_text(doc_id, 30)) for doc_id in range(10)]
    docs_df = create_df(spark, docs, TEXT_SCHEMA).coalesce(2)
    manifest = write_packed_shards(
        docs_df, tokenizer, str(tmp_path), 16, shard_tokens=200
    ).collect()
    expected = {doc_id: library_tokenizer.encode(text).ids for doc_id, text in docs}
    assert reconstruct_documents(str(tmp_path), manifest) == expected
    assert len(list(tmp_path.glob("*.ids.npy"))) == 2 * len(
        {row.shard for row in manifest}
    )


def test_empty_input_returns_empty_manifest(spark, tokenizer, tmp_path):
    assert (
        write_packed_shards(
            create_df(spark, [], TEXT_SCHEMA), tokenizer, str(tmp_path)
        ).collect()
        == []
    )


def test_layout_matches_hand_computed_example():
    segments = Segments(np.array([1, 6, 0, 3]), 4)
    rows = segments.matrix(np.arange(1, 11), np.uint16(0)).tolist()
    assert rows == [[2, 3, 4, 5], [8, 9, 10, 1], [6, 7, 0, 0]]
    assert {name: values.tolist() for name, values in segments.layout().items()} == {
        "cu_seqlens": [0, 4, 7, 8, 10, 12],
        "is_padding": [False, False, False, False, True],
        "position_ids": [[0, 1, 2, 3], [0, 1, 2, 0], [0, 1, 0, 1]],
    }


@settings(deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(1, 33))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    offsets = best_fit_decreasing(lengths, capacity)
    free_space = []
    for segment in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, start = divmod(offsets[segment], capacity)
        best_fit = min(
            (space for space in free_space if space >= lengths[segment]),
            default=capacity,
        )
        if best_fit == capacity:
            free_space.append(capacity)
        assert free_space[row] == best_fit == capacity - start
        free_space[row] -= lengths[segment]
