"""Load CSV extracts of order lines as they arrive."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stallwise.sources.extracts import (
    REJECTS_SCHEMA,
    accepted_lines,
    parse_lines,
    rejected_lines,
)
from stallwise.sources.files import exists
from stallwise.sources.schemas import BIGINT, ITEMS, make_schema
from stallwise.streaming.base import trigger_options

_RECORD_SCHEMA = StructType([*make_schema(line_id=BIGINT), *ITEMS.schema])
_ACCEPTED = "order_items"
_REJECTED = "rejected_order_items"


class StreamingOrderItems:
    """Parse a stream of extract lines into typed order lines and rejected lines with reasons.

    Each of the two tables has its own query and checkpoint in `output_dir`. Spark's Parquet sink
    records the files of each committed batch in its metadata log and readers see only those files,
    so a restart does not lose or duplicate lines.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, extract_lines: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start both queries with a trigger interval such as "1 minute", or run until caught up."""
        parsed = parse_lines(
            extract_lines.filter(F.col("dataset") == "order_items"), ITEMS
        )
        outputs = {
            _ACCEPTED: accepted_lines(parsed).select(_RECORD_SCHEMA.names),
            _REJECTED: rejected_lines(parsed),
        }
        queries = []
        with ExitStack() as on_failure:
            for name, df in outputs.items():
                query = (
                    df.writeStream.format("parquet")
                    .option(
                        "checkpointLocation", f"{self.output_dir}/checkpoints/{name}"
                    )
                    .trigger(**trigger_options(every))
                    .start(f"{self.output_dir}/{name}")
                )
                on_failure.callback(query.stop)
                queries.append(query)
            on_failure.pop_all()
        return queries

    def catch_up(self, extract_lines: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the order lines."""
        queries = self.start(extract_lines)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Return the accepted lines from all committed batches."""
        return self._read(_ACCEPTED, _RECORD_SCHEMA)

    def read_rejects(self) -> DataFrame:
        """Return the rejected lines from all committed batches."""
        return self._read(_REJECTED, REJECTS_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.output_dir}/{name}"
        # Spark treats a sink path literally; glob-escaping it would bypass the metadata log.
        paths = [path] if exists(self.spark, f"{path}/_spark_metadata") else []
        return self.spark.read.schema(schema).parquet(*paths)
