"""Shared support for streaming tables: file sources, checkpoints and exactly-once batches.

No job sets a watermark, because orders and payments must be counted however late they arrive.

Jobs that read only streams aggregate in Spark's state store. Jobs that join to static tables do so
per micro-batch and merge the result into their output table instead: Spark disables adaptive query
execution in stateful plans, so a hot customer key would skew the join onto a single task.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwise.sources.files import escape_glob
from stallwise.sources.marketplace import table_path
from stallwise.sources.schemas import TableSpec
from stallwise.sources.scratch import is_local

# State grows with the number of orders, so it is kept on disk and only its changelog is uploaded.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def read_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the existing and newly added files of a table in a data folder."""
    folder, _, name = table_path(data_dir, spec).rpartition("/")
    return (
        spark.readStream.schema(spec.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark ignores new files whose modification time is more than a week old.
        .option("maxFileAge", "36500d")
        # Using a glob pattern allows the path to be a single file as well as a directory.
        .parquet(f"{escape_glob(folder)}/{{{name}}}")
    )


def trigger_options(every: str | None) -> dict[str, str | bool]:
    """Return options for a `processingTime` trigger if `every` is set, otherwise `availableNow`."""
    return {"processingTime": every} if every else {"availableNow": True}


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_STATE_SETTINGS` as defaults; a query copies the session at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamingTable(ABC):
    """A table maintained from one or more streams, stored in `output_dir` with its checkpoint.

    On restart, Spark replays the unfinished batch with the same number and rows. The output tables
    skip batches that they have already committed, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan whose new and updated rows are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or run until caught up."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.output_dir}/checkpoints/{type(self).__name__}",
            )
            .foreachBatch(self.write_batch)
            .trigger(**trigger_options(every))
        )
        with _QUERY_START_LOCK, _apply_state_settings(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
