"""Distribute code and read-only files to Python workers, including on executors added later."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from stallwise.sources.files import hadoop_path
from stallwise.sources.scratch import shared_folder

_CONTEXTS_WITH_LIBRARY: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on workers, unless it was already distributed as an archive."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(_write_shared_file(spark, archive.getvalue(), "zip"))
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def ship_file(spark: SparkSession, content: bytes, extension: str) -> str:
    """Distribute one copy of `content` per executor and return its name for `SparkFiles.get`."""
    uri = _write_shared_file(spark, content, extension)
    spark.sparkContext.addFile(uri)
    return uri.rpartition("/")[2]


def _write_shared_file(spark: SparkSession, content: bytes, extension: str) -> str:
    """Write a new file to the shared folder and mark it for deletion when the application exits."""
    path = f"{shared_folder(spark)}/stallwise/shipped-{uuid.uuid4().hex}.{extension}"
    file_system, location = hadoop_path(spark, path)
    stream = file_system.create(location, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(location)
    return file_system.makeQualified(location).toUri().toString()
