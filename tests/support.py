"""Helpers for building small test tables and comparing results against DuckDB."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.sources.schemas import (
    CORE_TABLES,
    EXTRACT_LINES,
    MONEY,
    ORDER_UPDATES,
    TIME,
)

SPECS = {spec.name: spec for spec in (*CORE_TABLES, ORDER_UPDATES, EXTRACT_LINES)}

# Disable partition coalescing and auto-broadcast so tiny tables are shuffled like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def track_shuffle_rows(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Track the shuffle rows written by jobs in a `with` block.

    Call the yielded function after the block exits to get the total.
    """
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffle_bytes(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Like `track_shuffle_rows`, but track the shuffle bytes written."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(
    spark: SparkSession, metric: str
) -> Iterator[Callable[[], int]]:
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        single_task_rdd = spark.sparkContext.range(1, numSlices=1)
        return single_task_rdd.map(lambda _: TaskContext.get().stageId()).sum()

    def sum_metric() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        # In a long session, Spark evicts skipped stages first, then the oldest stages that ran.
        get_stage_info = spark.sparkContext.statusTracker().getStageInfo
        assert get_stage_info(start_id)
        stages = map(
            jvm_context.statusStore().lastStageAttempt,
            filter(get_stage_info, range(start_id, end_id)),
        )
        return sum(getattr(stage, metric)() for stage in stages)

    start_id = run_marker_stage()
    yield sum_metric
    end_id = run_marker_stage()


def random_hex(seed: object, length: int) -> str:
    """Return a seeded random hex string that shuffle compression cannot shrink."""
    return random.Random(str(seed)).randbytes(length // 2).hex()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def add_rows(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each table.

    Timestamps and monetary amounts may be strings. Short rows are padded with nulls.
    """
    parsers = {
        TIME: lambda ts: datetime.fromisoformat(str(ts)),
        MONEY: lambda x: Decimal(str(x)),
    }
    for name, rows in tables.items():
        schema = SPECS[name].schema
        records = [
            {
                field.name: parsers.get(field.dataType, lambda x: x)(value)
                for field, value in zip(schema, row)
                if value is not None
            }
            for row in rows
        ]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), file)
    return str(data_dir)


def run_sql(data_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SPECS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir: str | Path, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (x is not None, round(x, 6) if isinstance(x, float) else x) for x in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return _sort_rows(df.collect())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows(df, rows)
