"""Parquet tables with idempotent writes: retries after a crash do not lose or duplicate rows.

Every write goes to a new folder and is committed once Spark writes its `_SUCCESS` marker. Nothing
is overwritten, renamed or deleted, so readers never see a partial write, even on object stores.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.operators.joins import join_null_safe
from stallwise.operators.ranking import top_per_group
from stallwise.sources.files import escape_glob, glob_paths, parquet_relation
from stallwise.sources.scratch import staged

_FINISHED_BATCH = re.compile(r"(?P<folder>.*/batch=(?P<number>\d+)_\w+)/_SUCCESS")


class BatchTable:
    """A folder of numbered batches, each committed at most once.

    Use `read` when batches are incremental, and `latest` when each is a full snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self, batch_nos: Iterable[int] | None = None) -> dict[int, str]:
        """Return committed batch folders by ascending number, optionally limited to `batch_nos`."""
        batch_glob = (
            "*"
            if batch_nos is None
            else "{" + ",".join(f"{n:010d}" for n in batch_nos) + "}"
        )
        pattern = f"{escape_glob(self.path)}/batch={batch_glob}_*/_SUCCESS"
        markers = glob_paths(self.spark, pattern)
        matches = filter(None, map(_FINISHED_BATCH.fullmatch, markers))
        return {int(match["number"]): match["folder"] for match in matches}

    def write(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write a batch (the next one by default) unless already committed; return its number."""
        if batch_no is None:
            batch_no = max(self.batches(), default=-1) + 1
        if not self.batches([batch_no]):
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            folder = f"{self.path}/batch={batch_no:010d}_{uuid.uuid4().hex[:12]}"
            writer.parquet(folder, partitionBy=list(partition_by))
            if not self.batches([batch_no]):
                raise OSError(f"{folder} was written, but cannot be found again.")
        self.schema = self.schema or rows.schema
        return batch_no

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next batch and return a DataFrame that reads that batch."""
        return self.read([self.write(rows)])

    def read(self, batch_nos: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        committed = self.batches(batch_nos)
        numbers = committed if batch_nos is None else batch_nos
        folders = [escape_glob(committed[number]) for number in numbers]
        if self.schema:
            return (
                self.spark.read.schema(self.schema)
                .parquet(*folders)
                .select(self.schema.names)
            )
        if not folders:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self.spark.read.parquet(*folders)

    def latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(list(self.batches())[-1:])

    def register_latest(self, view_name: str) -> None:
        """Point a catalog view at the latest batch, for readers that do not use this library."""
        *_, folder = self.batches().values()
        source = parquet_relation(folder)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {source}")


class UpsertTable:
    """A merge-on-read table that holds the latest row for each key. Null is a valid key value.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table.
    Every `compact_every` batches the table is compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        compact_every: int = 16,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema)

    def exists(self) -> bool:
        return bool(self.changes.batches())

    def upsert(self, rows: DataFrame, batch_no: int | None = None) -> int:
        """Upsert `rows`, which must have unique keys. A committed `batch_no` is skipped."""
        batch_no = self.changes.write(rows, batch_no)
        if batch_no - max(self.snapshots.batches(), default=0) >= self.compact_every:
            self.snapshots.write(self.read(as_of=batch_no), batch_no)
        return batch_no

    def add(
        self, increments: DataFrame, batch_no: int, maxima: Sequence[str] = ()
    ) -> None:
        """Merge one increment per key into the table: max for `maxima`, sum for other columns."""
        if not self.exists():
            self.upsert(increments, batch_no)
            return
        with staged(increments) as increments:
            combined = self.lookup(increments).unionByName(
                increments, allowMissingColumns=True
            )
            value_cols = combined.drop(*self.keys).columns
            aggs = [
                (F.max if name in maxima else F.sum)(name).alias(name)
                for name in value_cols
            ]
            self.upsert(combined.groupBy(self.keys).agg(*aggs), batch_no)

    def read(
        self,
        as_of: float = float("inf"),
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table as of batch `as_of` (inclusive), or its current state by default.

        `prefilter` drops unwanted keys from each batch at scan time, before versions are merged.
        """
        snapshot_nos = [
            number for number in self.snapshots.batches() if number <= as_of
        ]
        change_nos = [number for number in self.changes.batches() if number <= as_of]
        if snapshot_nos:
            base = self.snapshots.read(snapshot_nos[-1:])
            delta_nos = [number for number in change_nos if number > snapshot_nos[-1]]
        else:
            base, delta_nos = self.changes.read(change_nos[:1]), change_nos[1:]
        base = prefilter(base)
        if not delta_nos:
            return base
        versions = reduce(
            DataFrame.unionByName,
            (self.changes.read([n]).withColumn("_batch", F.lit(n)) for n in delta_nos),
        ).transform(prefilter)
        latest = top_per_group(versions, self.keys, [F.desc("_batch")], 1).select(
            base.columns
        )
        return join_null_safe(base, versions, self.keys, "anti").unionByName(latest)

    def lookup(self, keys_df: DataFrame, as_of: float = float("inf")) -> DataFrame:
        """Return the stored rows whose keys appear in `keys_df`."""
        return join_null_safe(self.read(as_of), keys_df, self.keys, "semi")

    def superseded(self) -> list[str]:
        """List folders older than the second-latest snapshot, which a retention job may delete."""
        snapshots = self.snapshots.batches()
        retention_cutoff = list(snapshots)[-2] if len(snapshots) > 1 else 0
        folders = [*self.changes.batches().items(), *snapshots.items()]
        return [folder for number, folder in folders if number < retention_cutoff]
