"""Tests for marketplace sources, output tables and scratch storage."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.reports import sales
from stallwise.sources.schemas import SchemaMismatch
from stallwise.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    resolve_output_folder,
    release,
    shared_folder,
    staged,
)
from stallwise.sources.tables import BatchTable, UpsertTable
from tests.support import assert_rows, create_df, collect_sorted

KEY_VALUE_SCHEMA = "id string, value bigint"


def test_schema_mismatch_lists_every_invalid_column(spark, messy_dir):
    items_df = Marketplace.from_folder(spark, messy_dir).items
    invalid_df = items_df.drop("seller_id").withColumn(
        "price", F.col("price").cast("double")
    )
    with pytest.raises(
        SchemaMismatch, match="seller_id .* is missing; price .* is double"
    ):
        Marketplace.from_frames(order_items=invalid_df).items.count()


def test_catalog_tables_may_have_extra_columns(spark, messy_dir):
    market = Marketplace.from_folder(spark, messy_dir)
    extra_column_df = market.orders.select(F.lit(1).alias("extra"), "*")
    extra_column_df.createOrReplaceGlobalTempView("market_orders")
    catalog_market = Marketplace.from_catalog(spark, "global_temp")
    assert catalog_market.orders.columns == market.orders.columns
    assert collect_sorted(sales.weekday_pattern(catalog_market)) == collect_sorted(
        sales.weekday_pattern(market)
    )


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.latest()
    table.write(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    table.write(create_df(spark, [("again", 1)], KEY_VALUE_SCHEMA), 0)
    uncommitted_writer = create_df(spark, [("half", 2)], KEY_VALUE_SCHEMA).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "batch=0000000001_crashed"))
    assert_rows(table.read(), [("a", 1)])

    assert table.write(create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)) == 1
    reopened = BatchTable(spark, str(tmp_path))
    assert_rows(reopened.read(), [("a", 1), ("b", 2)])
    assert_rows(reopened.latest(), [("b", 2)])


def test_upserts_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=3)
    batches = [
        {"a": 0, None: 0},
        {"b": 1},
        {None: 2, "b": None},
        {},
        {"a": 4},
        {"a": 5, "c": 5},
    ]
    for batch in batches:
        table.upsert(create_df(spark, batch.items(), KEY_VALUE_SCHEMA))
    assert list(table.snapshots.batches()) == [3]

    expected = {}
    for batch_id, batch in enumerate(batches):
        expected |= batch
        assert_rows(table.read(as_of=batch_id), expected.items())


def test_superseded_folders_can_be_deleted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=2)
    for batch_id in range(5):
        table.upsert(create_df(spark, [(str(batch_id), batch_id)], KEY_VALUE_SCHEMA))
    assert len(table.superseded()) == 2
    for folder in table.superseded():
        shutil.rmtree(urlparse(folder).path)
    assert table.upsert(create_df(spark, [("5", 5)], KEY_VALUE_SCHEMA)) == 5
    assert_rows(table.read(), [(str(batch_id), batch_id) for batch_id in range(6)])


def test_registered_view_exposes_latest_batch_to_other_sessions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for version in range(2):
        table.write(create_df(spark, [("edition", version)], KEY_VALUE_SCHEMA))
        table.register_latest("default.published")
        assert_rows(
            spark.newSession().table("default.published"), [("edition", version)]
        )


def test_add_is_idempotent_per_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    schema = f"{KEY_VALUE_SCHEMA}, peak int"
    table.add(
        create_df(spark, [("a", 1, 9), (None, None, 1)], schema), 0, maxima=["peak"]
    )
    for _ in range(2):
        table.add(
            create_df(spark, [("a", 2, 3), (None, None, 2), ("b", 5, 5)], schema),
            1,
            ["peak"],
        )
    assert_rows(table.read(), [("a", 3, 9), (None, None, 2), ("b", 5, 5)])


def test_scratch_tables_are_stored_in_shared_folder(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    materialized_df = materialize(spark.range(5).withColumn("draw", F.expr("uuid()")))
    with staged(materialized_df) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert collect_sorted(staged_df) == collect_sorted(materialized_df)
    assert all(file.is_relative_to(shared_dir) and not file.exists() for file in files)
    assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_output_folder_is_logged(spark, caplog):
    assert resolve_output_folder(spark, None) in caplog.text


def test_only_scratch_tables_can_be_released(spark, messy_dir):
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{messy_dir}/customers.parquet"))


def test_materialize_with_cleanup_keeps_result_and_existing_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "stallwise.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    existing_df = materialize(spark.range(5))
    result_df = materialize_with_cleanup(
        lambda: materialize(materialize_with_cleanup(materialize, existing_df).limit(3))
    )
    assert (
        existing_df.count(),
        result_df.count(),
        len(list(tmp_path.glob("*/scratch-*"))),
    ) == (5, 3, 2)
