"""Test that validation fully checks only potentially invalid rows but accounts for every row."""

from __future__ import annotations

import pytest

from stallwise.plans.validation import ValidatedTables
from stallwise.queries import jobs
from stallwise.queries.plain_sql import read_sql
from stallwise.sources.marketplace import read_table
from stallwise.sources.schemas import CORE_TABLES
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    random_hex,
    track_shuffle_bytes,
    sql_rows,
)

pytestmark = pytest.mark.usefixtures("like_large_data")


def test_valid_rows_are_published_without_shuffle(spark, tmp_path):
    customers = [(f"c{i}", "person", "01000", random_hex(i, 1000)) for i in range(2000)]
    data_dir = add_rows(
        tmp_path / "in",
        customers=[*customers, customers[0], ("c1", "rival")],
        market_orders=[("o0", "c0"), ("o1", "c1"), ("o2", None), ("o3", "unknown")],
        order_items=[("o0", 1), ("o0", None), ("o1", 1), ("o1", 1)],
        order_payments=[("o0", 1), ("o0", 2, "voucher"), ("o0", 2), ("o3", 1)],
    )
    with track_shuffle_bytes(spark) as get_shuffle_bytes:
        counts_df = jobs.publish_validated_tables(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_matches_sql(
        counts_df, data_dir, read_sql("plans", "publish_validated_tables")
    )
    assert get_shuffle_bytes() < 200 * len(customers)


def test_saturated_bloom_filter_does_not_drop_or_misclassify_rows(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("stallwise.operators.sieves._WORDS", 1)
    counts_df = jobs.publish_validated_tables(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        counts_df, messy_dir, read_sql("plans", "publish_validated_tables")
    )
    tables = ValidatedTables(spark, str(tmp_path))
    for spec in CORE_TABLES:
        valid_df = read_table(spark, tables.folder(), spec)
        quarantined_df = tables.set_aside(spec)
        input_rows = sql_rows(messy_dir, f"SELECT * FROM {spec.name}")
        assert_rows(valid_df.union(quarantined_df.drop("outcome")), input_rows)
