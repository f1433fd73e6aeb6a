"""Publish the four tables with unique keys and referential integrity; quarantine invalid rows."""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.money import total
from stallwise.operators.sieves import flag_possible_matches, build_bloom_filter
from stallwise.plans.concurrency import run_concurrently
from stallwise.reports.audits import NATURAL_KEYS
from stallwise.sources.files import escape_glob
from stallwise.sources.marketplace import Marketplace, read_table, table_path
from stallwise.sources.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    ITEMS,
    MONEY,
    ORDERS,
    PAYMENTS,
    TableSpec,
)
from stallwise.sources.scratch import staged
from stallwise.sources.tables import BatchTable

_KEYS_BY_DATASET = {spec.name: key for spec, key in NATURAL_KEYS}
_PARENT_DATASETS = {ORDERS.name: CUSTOMERS, ITEMS.name: ORDERS, PAYMENTS.name: ORDERS}
_AMOUNT_COLUMNS = {ITEMS.name: "price", PAYMENTS.name: "payment_value"}

# A row's duplicates are expanded in chunks of this size, so they can be spread across tasks.
_COPIES_PER_CHUNK = 4096


class ValidatedTables:
    """Versioned snapshots of the four tables with unique keys and referential integrity enforced.

    Invalid rows are quarantined intact with the first matching reason: 'null_key', 'copy' (exact
    duplicate), 'conflict' (a different row has the same key) or 'orphan' (no valid parent). Each
    version has its own data folder and replaces the previous one only once fully written.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.path = f"{output_dir}/validated"
        self.summaries = BatchTable(spark, f"{self.path}/summaries")

    def publish(self, market: Marketplace) -> DataFrame:
        """Publish a new version and return row counts and total amounts by table and outcome."""
        version = f"edition_{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{version}"
        for specs in ([CUSTOMERS], [ORDERS], [ITEMS, PAYMENTS]):
            run_concurrently(
                self.spark, lambda spec: self._sort(market, spec, folder), specs
            )
        counts = reduce(
            DataFrame.union, (self._count(spec, folder) for spec in CORE_TABLES)
        )
        return self.summaries.publish(
            counts.agg(F.lit(version), F.collect_list(F.struct("*"))).toDF(
                "edition", "counts"
            )
        ).select(F.inline("counts"))

    def folder(self) -> str:
        """Return the latest version's data folder, which any report can use as input."""
        return f"{self.path}/{self.summaries.latest().first().edition}"

    def set_aside(self, spec: TableSpec, folder: str | None = None) -> DataFrame:
        """Read the quarantined rows and their `outcome` for a version (the latest by default)."""
        path = table_path(f"{folder or self.folder()}/set_aside", spec)
        return self.spark.read.parquet(escape_glob(path))

    def _sort(self, market: Marketplace, spec: TableSpec, folder: str) -> None:
        """Validate one table and write its valid and quarantined rows separately.

        Only possible duplicates and orphans are shuffled in full and classified; all other rows go
        straight from the scan to the output. Identical rows are aggregated first, so no single task
        has to hold all the rows for a key.
        """
        df = market.table(spec)
        key_cols = _KEYS_BY_DATASET[spec.name]
        has_key = reduce(Column.__and__, map(F.isnotnull, key_cols))
        with ExitStack() as stack:

            def stage(table: DataFrame) -> DataFrame:
                return stack.enter_context(staged(table))

            keyed = df.filter(has_key)
            key_hash = F.xxhash64(*key_cols)
            duplicate_hashes = (
                keyed.groupBy(key_hash.alias("hash")).count().filter("count > 1")
            )
            flagged = flag_possible_matches(
                keyed,
                key_hash,
                stage(build_bloom_filter(duplicate_hashes, F.col("hash"))),
                "shared",
            )
            needs_check, orphan_keys = F.col("shared"), None
            if parent := _PARENT_DATASETS.get(spec.name):
                foreign_key = parent.primary_key
                fk_hash = F.xxhash64(parent.primary_key)
                parents = read_table(self.spark, folder, parent)
                orphan_keys = stage(_find_orphan_keys(keyed, parents, foreign_key))
                flagged = flag_possible_matches(
                    flagged, fk_hash, build_bloom_filter(orphan_keys, fk_hash), "lost"
                )
                needs_check |= F.col("lost")

            row_counts = stage(
                flagged.filter(needs_check).groupBy(spec.columns).count()
            )
            classified = stage(_classify_rows(row_counts, spec, orphan_keys))
            is_valid = F.col("outcome") == "kept"
            unflagged = flagged.filter(~needs_check).select(spec.columns)
            unflagged.union(classified.filter(is_valid).drop("outcome")).write.parquet(
                table_path(folder, spec)
            )
            quarantined = (
                classified.filter(~is_valid)
                .union(
                    _expand_duplicates(row_counts).select(*spec.columns, F.lit("copy"))
                )
                .union(df.filter(~has_key).withColumn("outcome", F.lit("null_key")))
            )
            quarantined.write.parquet(table_path(f"{folder}/set_aside", spec))

    def _count(self, spec: TableSpec, folder: str) -> DataFrame:
        valid_rows = read_table(self.spark, folder, spec).withColumn(
            "outcome", F.lit("kept")
        )
        amount = _AMOUNT_COLUMNS.get(spec.name, F.lit(None).cast(MONEY))
        return (
            valid_rows.unionByName(self.set_aside(spec, folder))
            .groupBy(F.lit(spec.name).alias("table_name"), "outcome")
            .agg(F.count("*").alias("row_count"), total(amount).alias("amount"))
        )


def _find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of the foreign `key`, including null, that match no parent.

    Unlike a join, aggregation shuffles each value once per task, however many children share it.
    """
    child_keys = children.select(key, F.lit(False).alias("known"))
    all_keys = child_keys.union(parents.select(key, F.lit(True)))
    return (
        all_keys.groupBy(key)
        .agg(F.max("known").alias("known"))
        .filter("NOT known")
        .select(key)
    )


def _classify_rows(
    row_counts: DataFrame, spec: TableSpec, orphan_keys: DataFrame | None
) -> DataFrame:
    key_cols = _KEYS_BY_DATASET[spec.name]
    conflicts = (
        row_counts.groupBy(key_cols)
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    joined = row_counts.join(conflicts, key_cols, "left")
    outcome = F.when(F.isnotnull("rivals"), "conflict")
    if orphan_keys is not None:
        [foreign_key] = orphan_keys.columns
        joined = joined.join(
            orphan_keys.withColumn("lost", F.lit(True)), foreign_key, "left"
        )
        outcome = outcome.when(F.isnull(foreign_key) | F.col("lost"), "orphan")
    return joined.select(*spec.columns, outcome.otherwise("kept").alias("outcome"))


def _expand_duplicates(row_counts: DataFrame) -> DataFrame:
    """Return `count` - 1 copies of each row."""
    count, start = F.col("count"), F.col("run")
    return (
        row_counts.filter(count > 1)
        .withColumn(
            "run", F.explode(F.sequence(F.lit(2), count, F.lit(_COPIES_PER_CHUNK)))
        )
        .hint("rebalance")
        .withColumn(
            "copy",
            F.explode(F.sequence(start, F.least(count, start + _COPIES_PER_CHUNK - 1))),
        )
    )
