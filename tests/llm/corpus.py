"""Synthetic test texts and helpers for the sample corpus."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stallwise.queries.plain_sql import read_sql
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003space \x1c\x85 here",
    "ÉCOLE İstanbul ΟΔΟΣ \U0001f600\U0001f600 e\u0301 \ufeff \x00",
    "line\r\nline\r\nline\n\n \nline",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnoqruvwyz", k=6)) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_reference_sql(
    df: DataFrame, data_dir: str, table: str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        expected = connection.execute(read_sql("llm", query_name))
        assert df.columns == [column[0] for column in expected.description]
        assert_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
