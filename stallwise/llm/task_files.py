"""Task-side file I/O for formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns rows that list them. Spark commits the
rows of one attempt per task as the folder's manifest. A lost executor can leave orphaned files,
but the manifest lists each record exactly once, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.files import exists, escape_glob

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def attempt_file_names() -> Iterator[str]:
    """Generate file names that are unique to the current task attempt."""
    prefix = f"part-{TaskContext.get().partitionId():05d}-{uuid4().hex[:12]}"
    return (f"{prefix}-{index:04d}" for index in count())


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _resolve_location(location)
    if isinstance(file_system, fs.LocalFileSystem):
        file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_for_reading(location: str, start: int = 0) -> pa.NativeFile:
    """Open a file for sequential reading from byte offset `start`."""
    file_system, path = _resolve_location(location)
    file = file_system.open_input_file(path)
    file.seek(start)
    return pa.input_stream(file, compression=None, buffer_size=2**20)


def get_file_size(location: str) -> int:
    """Return the file size in bytes."""
    file_system, path = _resolve_location(location)
    with file_system.open_input_file(path) as file:
        return file.size()


def commit_manifest(rows: DataFrame, folder: str) -> DataFrame:
    """Compute `rows` and write them as the manifest. A folder can be written only once."""
    rows.write.parquet(f"{folder}/manifest")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(f"{folder}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a folder's manifest, or return None if it does not exist."""
    if not exists(spark, f"{folder}/manifest"):
        return None
    return spark.read.parquet(escape_glob(f"{folder}/manifest"))


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style location to an Arrow file system and path."""
    parts = _LOCATION_PATTERN.fullmatch(location)
    if not parts or parts["scheme"] == "file":
        return fs.LocalFileSystem(), parts["path"] if parts else location
    scheme = "s3" if parts["scheme"] == "s3a" else parts["scheme"]
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{parts['host'] or ''}/")
    return file_system, root.rstrip("/") + parts["path"]
