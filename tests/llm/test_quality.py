"""Test quality metrics against a Python reference, and verdicts against hand-computed results."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd

from stallwise.llm import queries
from stallwise.llm.quality import (
    QualityThresholds,
    assess_quality,
    clean_documents,
    text_metrics,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    random_text,
    split_words,
)
from tests.support import assert_rows, create_df

LIMITS = QualityThresholds(max_line_documents=2)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_reference_sql(result_df, sample_dir, "documents", "quality_verdicts")


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", " ", " ", "\n", "#", "\t"]
    random_texts = ["".join(rng.choices(fragments, k=count)) for count in range(90)]
    # The long text has enough trigrams to cause collisions in the short hash.
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        "a b c",
        "x " * 50_000,
        random_text(2, 250_000),
    ]
    docs_df = create_df(spark, enumerate(texts), "no int, text string")
    result_df = docs_df.select("no", text_metrics("text").alias("found")).select(
        "no", "found.*"
    )
    assert_rows(
        result_df, [(i, *reference_metrics(text)) for i, text in enumerate(texts)]
    )


def test_removes_boilerplate_lines_per_host(spark, either_plan):
    bodies = [random_text(doc_id, 60) for doc_id in range(10)]
    legal_notice = random_text(99, 70)
    docs = [
        (0, f"Copyright 2021, Acme!\n{bodies[0]}\n\n{legal_notice}", "a"),
        (1, f"{bodies[1]}\ncopyright  1999 ACME\n{legal_notice}", "a"),
        (2, f"{legal_notice}\nCOPYRIGHT 7 - acme\n{random_text(50, 49)}", "a"),
        (3, f"{bodies[3]}\n{legal_notice}", "b"),
        (4, f"Menu\n{bodies[4]}\nMenu\nMenu", "b"),
        *((doc_id, f"Home\n{bodies[doc_id]}", None) for doc_id in (5, 6, 7)),
    ]
    docs_df = create_df(spark, docs, DOCS_SCHEMA)
    verdicts_df = assess_quality(docs_df, LIMITS).select(
        "doc_id", "removed_lines", "n_removed_words", "kept"
    )
    unchanged_rows = [(3, [], 0, True), (4, [], 0, True)]
    null_host_rows = [(doc_id, [0], 1, True) for doc_id in (5, 6, 7)]
    stripped_rows = [
        (0, [0, 3], 73, True),
        (1, [1, 2], 73, True),
        (2, [0, 1], 74, False),
    ]
    assert_rows(verdicts_df, stripped_rows + unchanged_rows + null_host_rows)
    expected = [(0, f"{bodies[0]}\n", "a"), (1, bodies[1], "a"), docs[3], docs[4]]
    assert_rows(
        clean_documents(docs_df, LIMITS),
        expected + [(doc_id, bodies[doc_id], None) for doc_id in (5, 6, 7)],
    )


def test_boilerplate_threshold_scales_with_host_size(spark):
    texts = (
        random_text(doc_id, 50) + "\nRare" * (doc_id < 4) + "\nCommon" * (doc_id < 5)
        for doc_id in range(40)
    )
    docs = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.1)
    verdicts_df = assess_quality(create_df(spark, docs, DOCS_SCHEMA), thresholds).where(
        "n_removed_words > 0"
    )
    expected = [(doc_id, [1 + (doc_id < 4)]) for doc_id in range(5)]
    assert_rows(verdicts_df.select("doc_id", "removed_lines"), expected)


def test_removes_shared_passages_regardless_of_host_size(spark, tmp_path):
    wrapped_passage = "\n\n".join(
        random_text(seed, 1 + seed % 3) for seed in range(100, 130)
    )
    # (shared text, non-shared words per document, (removed lines, removed words, kept))
    cases = [
        (random_text(1, 60), 20, (1, 60, False)),
        (wrapped_passage, 20, (30, 60, False)),
        (random_text(2, 5), 60, (1, 5, True)),
        (random_text(3, 5).replace(" ", "\n"), 60, (5, 5, True)),
    ]
    docs, expected = [], []

    def add_documents(host, shared_text, n_body_words, verdict, count=6):
        for _ in range(count):
            doc_id = len(docs)
            text = f"{shared_text.format(random_text(2000 + doc_id, 3))}\n{random_text(1000 + doc_id, n_body_words)}"
            docs.append((doc_id, text, host))
            expected.append((doc_id, *verdict))

    for host in ("small", "large"):
        for case in cases:
            add_documents(host, *case)
        add_documents(host, random_text(4, 60), 20, (0, 0, True), count=5)
    nonadjacent_lines = f"{random_text(5, 4)}\n{{}}\n{random_text(6, 4)}"
    add_documents("small", nonadjacent_lines, 60, (2, 8, True))
    add_documents("large", nonadjacent_lines, 60, (0, 0, True))
    docs += [
        (doc_id, random_text(doc_id, 3), "large") for doc_id in range(10_000, 30_000)
    ]
    docs_pdf = pd.DataFrame(docs, columns=["doc_id", "text", "source"])
    docs_pdf.assign(lang="en", n_chars=docs_pdf.text.str.len()).to_parquet(
        tmp_path / "documents.parquet"
    )

    result_df = queries.quality_verdicts(spark, str(tmp_path))
    injected_df = result_df.where("doc_id < 10000")
    assert_rows(
        injected_df.select("doc_id", "n_removed_lines", "n_removed_words", "kept"),
        expected,
    )
    assert_matches_reference_sql(
        result_df, str(tmp_path), "documents", "quality_verdicts"
    )


def test_rejects_documents_that_are_mostly_boilerplate(spark):
    docs = [
        (count, f"{random_text(0, 400)}\n{random_text(count, count)}", "a")
        for count in (99, 100, 101)
    ]
    verdicts_df = assess_quality(create_df(spark, docs, DOCS_SCHEMA), LIMITS)
    assert_rows(
        verdicts_df.select("doc_id", "kept"), [(99, False), (100, True), (101, True)]
    )


def test_handles_duplicates_nulls_and_column_name_collisions(spark, either_plan):
    valid_text = random_text(1, 50)
    duplicate_docs = [
        (doc_id, valid_text, "a", "x", 1, 2) for doc_id in (1, 1, 2, 3, 4, None)
    ]
    invalid_docs = [
        (doc_id, text, None, "x", 1, 2)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "a b c " * 40])
    ]
    docs_df = create_df(
        spark,
        duplicate_docs + invalid_docs,
        f"{DOCS_SCHEMA}, verdict string, kept int, `doc.content` int",
    )
    assert_rows(clean_documents(docs_df, LIMITS), duplicate_docs)
    assert assess_quality(docs_df, LIMITS).count() == len(duplicate_docs + invalid_docs)


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(create_df(spark, [], DOCS_SCHEMA)).count() == 0
