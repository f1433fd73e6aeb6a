"""Persist training run artifacts: the model, its predictions and its evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.sources.files import escape_glob
from stallwise.sources.tables import BatchTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A training run with its own table directory. It is complete once its metrics are recorded."""

    spark: SparkSession
    model_dir: str
    run_id: str

    @classmethod
    def start(cls, spark: SparkSession, model_dir: str) -> TrainingRun:
        return cls(spark, model_dir, uuid.uuid4().hex)

    @classmethod
    def latest(cls, spark: SparkSession, model_dir: str) -> TrainingRun:
        """Return the most recently completed run."""
        metrics = BatchTable(spark, f"{model_dir}/quality").latest()
        return cls(spark, model_dir, metrics.first().run_id)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write one of the run's tables as Parquet and return a DataFrame that reads it back."""
        df.write.parquet(self._path(name))
        return self.spark.read.schema(df.schema).parquet(escape_glob(self._path(name)))

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self._path(name)))

    def finish(self, metrics: DataFrame) -> None:
        """Publish and log the run's single row of evaluation metrics."""
        table = BatchTable(self.spark, f"{self.model_dir}/quality")
        published = table.publish(metrics.withColumn("run_id", F.lit(self.run_id)))
        if logger.isEnabledFor(logging.INFO):
            logger.info("Quality of %s: %s", self.model_dir, published.first().asDict())

    def quality(self) -> DataFrame:
        all_runs = BatchTable(self.spark, f"{self.model_dir}/quality").read()
        return all_runs.filter(F.col("run_id") == self.run_id)

    def _path(self, name: str) -> str:
        return f"{self.model_dir}/runs/{self.run_id}/{name}"
