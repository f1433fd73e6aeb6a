"""Test that each corpus pipeline stage handles its injected case and preserves clean documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from stallwise.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(doc_id, text, source="a"):
    return doc_id, text, None, source, None if text is None else len(text)


def test_pipeline_handles_injected_cases_end_to_end(spark, tmp_path, library_tokenizer):
    texts = {doc_id: random_text(doc_id, 60) for doc_id in range(36)}
    injected = {
        **{
            doc_id: f"{texts[doc_id]}\nAll rights reserved {doc_id}."
            for doc_id in range(0, 18, 3)
        },
        # Dummy password, not a real credential.
        1: texts[1][:-6] + "password=madeup123",
        100: texts[2],
        101: texts[4].upper().replace(" ", "\t"),
        102: "too short",
        103: None,
    }
    docs = [
        make_document(doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in (texts | injected).items()
    ]
    create_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert Counter(row.source for row in rows) == {"a": 6, "b": 12, None: 18}
    assert {row.doc_id for row in rows if row.source != "a"} == {
        doc_id for doc_id in texts if doc_id % 3
    }
    texts[1] = texts[1][:-6] + "password=[REDACTED]"
    for row in rows:
        assert row.token_ids == library_tokenizer.encode(texts[row.doc_id]).ids
        assert row.round_trips and row.n_tokens == len(row.token_ids)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = [
        make_document(doc_id, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 20_000)])
    ]
    docs += [docs[-1], make_document(None, random_text(2, 60), None), (None,) * 5]
    extra_columns = "coded int, shard int, spans int, key int"
    docs_df = materialize(
        create_df(
            spark,
            [(*doc, 1, 2, 3, 4) for doc in docs],
            f"{DOCUMENTS_SCHEMA}, {extra_columns}",
        )
    )
    results = {
        name: stage(spark, docs_df, "") for name, stage in corpus_pipeline.STAGES
    }
    assert all(
        result_df.dtypes == docs_df.dtypes[:5]
        for result_df in list(results.values())[:-1]
    )
    counts = {name: len(result_df.collect()) for name, result_df in results.items()}
    assert counts.pop("source_mixing") >= 5
    assert list(counts.values()) == [3, 8, len(docs), len(docs)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
