"""Test byte-level BPE against the tokenizers library, and transducer correctness and minimality."""

from __future__ import annotations

import hashlib
import os
import struct
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from pyspark.sql import functions as F

from stallwise.llm import queries
from stallwise.llm.bpe.lexicon import Lexicon, compile_lexicon
from stallwise.llm.bpe.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sample_rows
from tests.support import assert_rows, create_df

TEXT_FRAGMENTS = [
    *"' ' s t re ve m ll d S a 1 ! . é 中 ² \U0001f600".split(),
    *"  \n\t\u00a0\x85\x1c",
]
TEXT_STRATEGY = st.one_of(
    st.text(),
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|end", "oftext|>"])
    ).map("".join),
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def reference_token_ids(library_tokenizer, text: str | None) -> list[int]:
    return library_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_digests_match_library(spark, sample_dir, library_tokenizer):
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library_tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library_tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_batch_encoding_matches_library(tokenizer, library_tokenizer, texts):
    chunks = tokenizer.encode_portions(pa.array(texts, pa.string()))
    encoded = [ids for chunk in chunks for ids in chunk.to_pylist()]
    assert encoded == [reference_token_ids(library_tokenizer, text) for text in texts]


@pytest.mark.parametrize("lexicon_size", [0, 3, 1000])
def test_edge_case_encoding_is_independent_of_lexicon_size(
    spark, tokenizer, library_tokenizer, lexicon_size
):
    long_words = [
        "a" * 64,
        "a" * 65,
        "=" * 5000,
        " " * 300,
        random_text(3, 500).replace(" ", ""),
    ]
    texts = [*EDGE_CASE_TEXTS, *long_words, "it's <|endoftext|> we'll<|endoftext|>"] * 2
    docs_df = create_df(
        spark, [(text, "mine") for text in texts], "text string, word string"
    )
    fitted = tokenizer.with_lexicon(docs_df, size=lexicon_size)
    result_df = docs_df.select(
        fitted.encode("text"), fitted.count("text"), fitted.round_trip("text")
    )
    expected = [
        (reference_token_ids(library_tokenizer, text), text or "") for text in texts
    ]
    assert_rows(result_df, [(ids, len(ids), (ids, text)) for ids, text in expected])


def test_text_longer_than_chunk_size_round_trips(spark, tokenizer):
    docs_df = spark.range(3).select(
        F.expr("repeat('één woord, ', int(id) * 150000)").alias("text")
    )
    round_trips = tokenizer.decode(tokenizer.encode("text")) == F.col("text")
    assert_rows(docs_df.coalesce(1).select(round_trips), [(True,)] * 3)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library_tokenizer
):
    id_lists = [[], [50256, 13], [127], [127, 60000, 102], [8582, 246], [220, 8582, 13]]
    ids_df = create_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 13]]], "ids array<int>"
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert_rows(
        ids_df.select(tokenizer.decode("ids")),
        [(text,) for text in [*expected, "", "."]],
    )


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        invalid_df.select(tokenizer.round_trip("text")["decoded"]).first()[0]
        == "a\ufffdb"
    )
    empty_df = invalid_df.limit(0)
    assert (
        empty_df.select(tokenizer.with_lexicon(empty_df).encode("text")).collect() == []
    )


def test_lexicon_contains_most_frequent_words(spark, tokenizer):
    docs_df = create_df(
        spark, [(" red" * 3 + " green" * 2 + " blue" * 4 + " once",)], "text string"
    )
    lexicon = Lexicon(
        SparkFiles.get(tokenizer.with_lexicon(docs_df, size=2).lexicon_file)
    )
    in_lexicon, _ = lexicon.transduce(
        pa.array([b" red", b" green", b" blue", b" once", b" re"])
    )
    assert in_lexicon.tolist() == [True, False, True, False, False]


WORD_STRATEGY = st.text("ab", min_size=1, max_size=4).map(str.encode)


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 1), max_size=3), min_size=1),
    st.lists(WORD_STRATEGY),
)
def test_transducer_is_exact_and_minimal(tmp_path_factory, entries, extra_words):
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(path))
    words = [*entries, *extra_words]
    in_lexicon, (word_indices, ids) = lexicon.transduce(pa.array(words))
    actual = [
        ids[word_indices == i].tolist() if in_lexicon[i] else None
        for i in range(len(words))
    ]
    assert actual == [entries.get(word) for word in words]

    def compute_residual(prefix: bytes) -> frozenset:
        """Return the (suffix, output ids) pairs for a prefix, excluding ids already emitted."""
        suffix_outputs = {
            word[len(prefix) :]: entries[word]
            for word in entries
            if word.startswith(prefix)
        }
        n_emitted = len(commonprefix(list(suffix_outputs.values()))) if prefix else 0
        return frozenset(
            (suffix, tuple(output[n_emitted:]))
            for suffix, output in suffix_outputs.items()
        )

    residuals = {
        compute_residual(word[:length])
        for word in entries
        for length in range(len(word) + 1)
    }
    assert len(np.unique(lexicon.keys // 257)) == len(residuals)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
