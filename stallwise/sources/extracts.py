"""Read CSV extracts as numbered lines and parse them into typed records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.functions.csv_fields import (
    field_text,
    is_fully_parsed,
    split_raw_fields,
    parse_typed_value,
)
from stallwise.operators.ranking import in_order
from stallwise.sources.files import exists, escape_glob
from stallwise.sources.marketplace import read_table, table_path
from stallwise.sources.schemas import (
    DATASETS,
    EXTRACT_LINES,
    TEXT,
    TableSpec,
    make_schema,
)
from stallwise.sources.scratch import materialize

# Possible validation outcomes for a line.
HEADER = "header"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
BAD_KEY = "bad_key"
LOADED = "loaded"
REJECTED = (MALFORMED, BAD_VALUE, BAD_KEY)

REJECTS_SCHEMA = StructType(
    [*EXTRACT_LINES.schema, *make_schema(outcome=TEXT, reason=TEXT)]
)


def read_extracts(spark: SparkSession, source: str | Mapping[str, str]) -> DataFrame:
    """Read extract lines from a mapping of dataset names to CSV paths, or from a directory.

    For a directory, read its `extract_lines` table if present, otherwise the CSV files in each
    dataset's subdirectory.
    """
    if isinstance(source, Mapping):
        return read_csv_files(spark, source)
    if exists(spark, table_path(source, EXTRACT_LINES)):
        return read_table(spark, source, EXTRACT_LINES)
    dataset_paths = {
        name: f"{source}/{name}"
        for name in DATASETS
        if exists(spark, f"{source}/{name}")
    }
    if not dataset_paths:
        raise FileNotFoundError(
            f"{source} has none of the folders {', '.join(DATASETS)}."
        )
    return read_csv_files(spark, dataset_paths)


def read_csv_files(spark: SparkSession, dataset_paths: Mapping[str, str]) -> DataFrame:
    """Read each dataset's CSV file or directory as extract lines, numbered in file name order.

    Large files are split into blocks that are read in parallel. Each task numbers its lines
    locally, and cumulative line counts then give each block's offset.
    """
    if not dataset_paths or not dataset_paths.keys() <= DATASETS.keys():
        raise ValueError(
            f"Name files for some of {', '.join(DATASETS)}, and for nothing else."
        )

    def read_text(dataset: str) -> DataFrame:
        return spark.read.text(escape_glob(dataset_paths[dataset])).select(
            F.lit(dataset).alias("dataset"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )

    lines = materialize(reduce(DataFrame.unionByName, map(read_text, dataset_paths)))
    block_keys = ["dataset", "file_name", "file_block_start"]
    block_stats = lines.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    file_window = Window.partitionBy("dataset", "file_name").orderBy("file_block_start")
    block_ends = in_order(
        block_stats, block_keys, running={"last_id": "lines"}
    ).withColumn("last_no", F.sum("lines").over(file_window))
    offset_from_end = F.col("last") - F.col("serial")
    return (
        lines.join(block_ends, block_keys)
        .withColumn("line_id", F.col("last_id") - offset_from_end)
        .withColumn("line_no", (F.col("last_no") - offset_from_end).cast("int"))
        .select(EXTRACT_LINES.columns)
    )


def make_verdict(outcome: str, reason: Column | str | None = None) -> Column:
    """Build a struct of a line's validation outcome and optional rejection reason."""
    return F.struct(
        F.lit(outcome).alias("outcome"), F.lit(reason).cast("string").alias("reason")
    )


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines into the typed columns of `spec` and add a `verdict` from row-level checks."""
    line, fields = F.col("line_text"), F.col("fields")
    text_cols = {
        f"{name}_text": field_text(F.get(fields, index))
        for index, name in enumerate(spec.columns)
    }
    typed_cols = {
        field.name: parse_typed_value(F.col(text_col), field.dataType)
        for field, text_col in zip(spec.schema, text_cols)
    }
    first_invalid_col = F.coalesce(
        *(
            F.when(F.isnotnull(text_col) & F.isnull(name), name)
            for name, text_col in zip(typed_cols, text_cols)
        )
    )
    field_count_error = F.format_string(
        f"%d fields instead of {len(typed_cols)}", F.size(fields)
    )
    verdict = (
        F.when(F.col("line_no") == 1, make_verdict(HEADER))
        .when(line == "", make_verdict(MALFORMED, "empty line"))
        .when(~is_fully_parsed(line, fields), make_verdict(MALFORMED, "broken quoting"))
        .when(
            F.size(fields) != len(typed_cols),
            make_verdict(MALFORMED, field_count_error),
        )
        .when(
            first_invalid_col.isNotNull(),
            make_verdict(BAD_VALUE, F.concat(F.lit("invalid "), first_invalid_col)),
        )
    )
    if key := spec.primary_key:
        verdict = verdict.when(
            F.isnull(key), make_verdict(BAD_KEY, f"{key} is missing")
        )
    return (
        lines.withColumn("fields", split_raw_fields(line))
        .withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("verdict", verdict.otherwise(make_verdict(LOADED)))
        .drop("fields", *text_cols)
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict.outcome") == LOADED)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their `outcome` and `reason`."""
    rejected = parsed.filter(F.col("verdict.outcome").isin(*REJECTED))
    return rejected.select(*EXTRACT_LINES.columns, "verdict.*")
