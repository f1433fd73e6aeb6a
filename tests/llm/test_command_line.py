"""Test the command-line interface for the corpus queries."""

from __future__ import annotations

import pytest

from stallwise.llm.__main__ import main
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import create_df


@pytest.mark.parametrize(
    ("name", "folders"),
    [("weighted_fingerprints", []), ("packed_sequences", ["packed"])],
)
def test_query_writes_to_output_directory(spark, tmp_path, name, folders):
    create_df(spark, [(1, "some text", "a")], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main([name, str(tmp_path), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/{name}").first().doc_id == 1
    assert {path.name for path in (tmp_path / "out").iterdir()} == {name, *folders}
