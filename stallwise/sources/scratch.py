"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.files import hadoop_path, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_LOG = logging.getLogger(__name__)

# Maps each scratch table to its folder. Only these folders are ever deleted.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Scratch tables created during the current `materialize_with_cleanup` call, if any.
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("by_products")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. Must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallwise-"))
    return sc.getCheckpointDir()


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{shared_folder(spark)}/stallwise/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return `chosen` if set; otherwise generate and log a new path under the shared folder."""
    if chosen:
        return chosen
    folder = _new_scratch_path(spark, "output")
    _LOG.warning(
        "No output folder was given. Writing to %s; name it to resume there.", folder
    )
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a scratch table, retained until `release` or application exit.

    This truncates the lineage and freezes nondeterministic values. It also gives Spark accurate
    size statistics, so the result is broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    folder = _new_scratch_path(spark, "scratch")
    rows.write.parquet(folder)
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(folder))
    _SCRATCH_FOLDERS[materialized_df] = folder
    _INTERMEDIATE_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(
    build: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of `build`, then release the scratch tables that `build` created."""
    intermediate_tables: list[DataFrame] = []
    token = _INTERMEDIATE_TABLES.set(intermediate_tables)
    try:
        df = build(*args)
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    materialized_df = materialize(df)
    release(*(table for table in intermediate_tables if table in _SCRATCH_FOLDERS))
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete scratch tables no longer needed. Pass the exact DataFrames `materialize` returned."""
    for table in tables:
        file_system, path = hadoop_path(table.sparkSession, _SCRATCH_FOLDERS.pop(table))
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and release them on exit, so that long-running jobs do not leak files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. They must be deterministic."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
