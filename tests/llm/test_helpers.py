"""Test array expressions, lookup joins and file writes from Spark tasks."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from stallwise.llm import task_files
from stallwise.llm.expressions import scan, unique_column_name, split_on_whitespace
from stallwise.llm.lookups import lookup_join
from stallwise.llm.ragged import iter_chunks
from stallwise.sources.files import qualify_path
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows, create_df


def test_splits_on_ascii_whitespace(spark):
    df = create_df(spark, [(text,) for text in EDGE_CASE_TEXTS], "text string")
    assert_rows(
        df.select("text", split_on_whitespace("text")),
        [(text, split_words(text)) for text in EDGE_CASE_TEXTS],
    )


def test_scan_carries_state_across_blocks(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 512, 1000)]
    df = create_df(spark, [(array,) for array in arrays], "values array<int>")
    prefix_sums = scan(F.col("values"), F.lit(0), lambda total, value: total + value)
    assert_rows(
        df.select(prefix_sums), [(list(accumulate(array)),) for array in arrays]
    )


def test_unique_column_name_is_case_insensitive(spark):
    assert (
        unique_column_name(create_df(spark, [], "Spans int, _spans int"), "spans")
        == "__spans"
    )


def test_lookup_join_does_not_lose_or_duplicate_rows(spark, either_plan):
    df = create_df(spark, [(1,)] * 5 + [(2,), (3,), (None,)], "key int")
    lookup_df = create_df(
        spark, [(1, 5, 10), (2, 1, 20), (4, 0, 40)], "key int, uses long, value int"
    )
    matched = [(1, 10)] * 5 + [(2, 20)]
    for how, expected in (
        ("inner", matched),
        ("left", [*matched, (3, None), (None, None)]),
    ):
        result_df = lookup_join(df, F.col("key"), lookup_df, "entry", how)
        assert_rows(result_df.select("key", "entry.value"), expected)


def test_chunks_respect_row_boundaries_and_isolate_oversized_rows():
    offsets = np.array([0, 2, 4, 4, 20, 21])
    assert list(iter_chunks(offsets, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_task_file_paths_treat_special_characters_literally(spark, tmp_path):
    path = qualify_path(spark, f"{tmp_path}/out [1] 100%25 #?") + "/file"
    with task_files.create(path) as file:
        file.write(b"content")
    assert (tmp_path / "out [1] 100%25 #?" / "file").read_bytes() == b"content"
