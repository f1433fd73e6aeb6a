"""Load CSV extracts into typed tables exactly once, recording the outcome of every line."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.plans import catalog
from stallwise.plans.concurrency import run_concurrently
from stallwise.sources.extracts import (
    BAD_KEY,
    HEADER,
    LOADED,
    REJECTED,
    REJECTS_SCHEMA,
    accepted_lines,
    parse_lines,
    rejected_lines,
    make_verdict,
)
from stallwise.sources.marketplace import Marketplace, loaded_table_path
from stallwise.sources.schemas import BIGINT, DATASETS, INTEGER, TEXT, make_schema
from stallwise.sources.scratch import staged
from stallwise.sources.tables import BatchTable

_COUNT_COLUMNS = ("data_lines", *REJECTED, LOADED)
_LOAD_LOG_SCHEMA = make_schema(
    dataset=TEXT, file_name=TEXT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)
_PROCESSED_LINES_SCHEMA = make_schema(file_name=TEXT, line_no=INTEGER, checksum=BIGINT)


class TableLoader:
    """Incremental loader for one dataset's typed table, rejected lines and load log.

    Every loaded or rejected line is recorded as processed in `receipts`, by file name, line number
    and checksum of its text. Only recorded lines are skipped, so files may grow, arrive in any
    chunks, or be replaced under the same name, and any new or changed lines are loaded.

    A load writes the same batch number to all its tables, and commits by writing the typed table
    last. An uncommitted batch is ignored, and the next load reprocesses its lines.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, dataset: str):
        self.dataset = dataset
        self.spec = DATASETS[dataset]
        self.warehouse_dir = warehouse_dir
        storage_schema = StructType(
            [*self.spec.schema, *make_schema(source_line_id=BIGINT)]
        )
        self.table = BatchTable(
            spark, loaded_table_path(warehouse_dir, self.spec), storage_schema
        )
        self._rejects = BatchTable(
            spark, f"{warehouse_dir}/rejects/{self.spec.name}", REJECTS_SCHEMA
        )
        self._log = BatchTable(
            spark, f"{warehouse_dir}/load_log/{self.spec.name}", _LOAD_LOG_SCHEMA
        )
        self._receipts = BatchTable(
            spark, f"{warehouse_dir}/receipts/{self.spec.name}", _PROCESSED_LINES_SCHEMA
        )

    def create(self, seed_df: DataFrame | None = None) -> None:
        """Create the table if missing, either empty or from `seed_df`, whose keys must be unique."""
        initial_df = self.table.read([]) if seed_df is None else seed_df
        self.table.write(
            initial_df.withColumn("source_line_id", F.lit(None).cast(BIGINT)),
            batch_no=0,
        )

    def load(self, extract_lines: DataFrame) -> None:
        """Append this dataset's new lines. Existing rows are never modified."""
        self.create()
        lines = extract_lines.filter(F.col("dataset") == self.dataset)
        if not self._finished():
            self._load_batch(lines)
        else:
            # Compare checksums to find new lines without shuffling the line text.
            incoming = lines.select("line_id", *_processed_line_columns())
            unprocessed = incoming.join(
                self._receipts.read(self._finished()),
                _PROCESSED_LINES_SCHEMA.names,
                "anti",
            )
            with staged(unprocessed.select("line_id")) as new_line_ids:
                if not new_line_ids.isEmpty():
                    self._load_batch(lines.join(new_line_ids, "line_id", "semi"))
        for database in catalog.list_registered_databases(
            self.table.spark, self.warehouse_dir
        ):
            self.register(database)

    def register(self, database: str) -> None:
        """Register the table and its committed batches under both its dataset and table names."""
        for name in {self.dataset, self.spec.name}:
            catalog.register_table(
                self.table, self.spec.schema, self.warehouse_dir, database, name
            )

    def rows(self) -> DataFrame:
        """Read the table's declared columns."""
        return self.table.read().select(self.spec.columns)

    def rejects(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reasons."""
        return self._rejects.read(self._finished())

    def line_counts(self) -> DataFrame:
        """Return the number of non-header lines per file, in total and by outcome."""
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return (
            self._log.read(self._finished())
            .groupBy("dataset", "file_name")
            .agg(*totals)
        )

    def _finished(self) -> list[int]:
        """Return the committed batch numbers, excluding batch 0, the table's initial contents."""
        return [batch_no for batch_no in self.table.batches() if batch_no]

    def _load_batch(self, lines: DataFrame) -> None:
        # `_receipts` is written first, so no interrupted batch can have a higher number.
        batch_no = max([*self._receipts.batches(), *self.table.batches()]) + 1
        with staged(parse_lines(lines, self.spec)) as parsed_df, self._key_checked(
            parsed_df
        ) as validated_df:
            records = accepted_lines(validated_df).withColumnRenamed(
                "line_id", "source_line_id"
            )
            self._receipts.write(parsed_df.select(*_processed_line_columns()), batch_no)
            self._log.write(_build_log_entries(validated_df), batch_no)
            self._rejects.write(
                rejected_lines(validated_df).hint("rebalance"), batch_no
            )
            self.table.write(records.select(self.table.schema.names), batch_no)

    @contextmanager
    def _key_checked(self, parsed_df: DataFrame) -> Iterator[DataFrame]:
        """Reject lines whose primary key already exists in the table or on an earlier valid line.

        Only keys and line ids are shuffled. Each key's first occurrence is found by aggregation and
        joined on line id, so even a heavily skewed key is never collected in one task.
        """
        key = self.spec.primary_key
        if key is None:
            yield parsed_df
            return
        valid_df = accepted_lines(parsed_df)
        first_per_key = valid_df.groupBy(key).agg(F.min("line_id").alias("line_id"))
        new_keys = first_per_key.join(self.table.read(), key, "anti")
        duplicate_verdict = make_verdict(BAD_KEY, f"{key} is taken").alias("taken")
        with staged(
            valid_df.select("line_id", duplicate_verdict).join(
                new_keys, "line_id", "anti"
            )
        ) as duplicates:
            final_verdict = F.coalesce("taken", "verdict")
            yield parsed_df.join(duplicates, "line_id", "left").withColumn(
                "verdict", final_verdict
            )


def _build_log_entries(validated_df: DataFrame) -> DataFrame:
    outcome = F.col("verdict.outcome")
    return validated_df.groupBy("dataset", "file_name").agg(
        F.count_if(outcome != HEADER).alias("data_lines"),
        *(F.count_if(outcome == name).alias(name) for name in (*REJECTED, LOADED)),
    )


def _processed_line_columns() -> list[Column]:
    return [
        F.col("file_name"),
        F.col("line_no"),
        F.xxhash64("line_text").alias("checksum"),
    ]


class Warehouse:
    """The four typed tables stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.loaders = {
            dataset: TableLoader(spark, path, dataset) for dataset in DATASETS
        }

    def exists(self) -> bool:
        """Return whether any of the tables has been created."""
        return any(loader.table.batches() for loader in self.loaders.values())

    def create(self, seed: Marketplace) -> None:
        """Create any missing tables by copying them from `seed`."""
        loaders = self.loaders.values()
        run_concurrently(
            self.spark, lambda loader: loader.create(seed.table(loader.spec)), loaders
        )

    def register(self, database: str | None = None) -> str:
        """Register the tables and both dashboard views in a catalog database, and return its name.

        Later loads are visible in any session sharing that catalog. Registration is idempotent.
        The name defaults to the previously registered one, or else one derived from the path.
        """
        database = database or catalog.default_database(self.spark, self.path)
        for loader in self.loaders.values():
            loader.create()
            loader.register(database)
        catalog.define_dashboard_views(self.spark, database)
        return database

    def load(self, extract_lines: DataFrame) -> None:
        """Create any missing tables and load all new lines, ignoring unknown datasets."""
        run_concurrently(
            self.spark, lambda loader: loader.load(extract_lines), self.loaders.values()
        )

    def line_counts(self) -> DataFrame:
        """Return the load log for all datasets, one row per file."""
        return _union_all(loader.line_counts() for loader in self.loaders.values())

    def rejects(self) -> DataFrame:
        """Return the rejected lines of all datasets with their rejection reasons."""
        return _union_all(loader.rejects() for loader in self.loaders.values())

    def marketplace(self) -> Marketplace:
        """Return a snapshot of the current tables."""
        tables = {loader.spec.name: loader.rows() for loader in self.loaders.values()}
        return Marketplace.from_frames(**tables)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
