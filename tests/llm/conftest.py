"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
import tokenizers
from pyspark import TaskContext

from stallwise.llm import lookups, task_files
from stallwise.llm.bpe import Tokenizer


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with broadcast joins, and again with the shuffle joins used for large tables."""
    if request.param == "shuffled":
        request.getfixturevalue("like_large_data")
        monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", 1)


@pytest.fixture
def first_attempts_lost(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail each write task's first attempt, after it writes its files but before reporting them."""
    original_commit = task_files.commit_manifest

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss")

    def commit_with_task_failure(rows, folder):
        return original_commit(rows.mapInArrow(fail_first_attempt, rows.schema), folder)

    monkeypatch.setattr(task_files, "commit_manifest", commit_with_task_failure)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_file: str) -> Tokenizer:
    return Tokenizer.load(spark, tokenizer_file)
