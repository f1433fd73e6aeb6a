"""Read and write web archives in the Zstandard WARC format.

Tasks stream one record at a time, so memory use stays low regardless of archive size. Large archives
are split across tasks at frame boundaries. Duplicate payloads are detected by aggregating only their
digests.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallwise.llm import task_files, warc_format
from stallwise.llm.expressions import null_to_empty, sanitize_utf8
from stallwise.llm.lookups import lookup_join
from stallwise.llm.warc_format import FrameReader, WarcError
from stallwise.llm.workers import ship_library
from stallwise.sources.files import escape_glob, qualify_path
from stallwise.sources.scratch import materialize

# WARC extension field that stores the page id.
PAGE_ID_FIELD = "Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Sizes of an archive's compression dictionary and of the sample of leading records used to train it.
_DICTIONARY_BYTES, _TRAINING_BYTES = 2**15, 2**20

# Target size of each record batch emitted by a read task.
_BATCH_BYTES = 2**22


class _Split(NamedTuple):
    """An archive's frames in the byte range [`start`, `end`), and any earlier dictionary's offset."""

    archive: str
    start: int
    end: int
    dictionary_offset: int | None


_SPLIT_SCHEMA = pa.schema(
    {"archive": pa.string(), **dict.fromkeys(_Split._fields[1:], pa.int64())}
)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    split_bytes: int = 2**28,
) -> DataFrame:
    """Read the archives in a folder's manifest, or all `*.warc.zst` under it if there is no manifest.

    Returns one row per record with `archive`, `offset`, `record_type`, `record_id`, `url`, `fields`
    (keyed by lowercase name), `http_head`, `payload` and `error`. Versions, mandatory fields,
    lengths, checksums and digests are validated. If `strict`, corrupt input fails the job with the
    file and offset. Otherwise it produces a row with an `error`, and reading continues if the next
    frame can be located. Empty files produce no rows.

    An archive larger than `split_bytes` is first scanned for frame boundaries, without decoding the
    records, and then read in splits of about that size. The split size does not affect the result.
    """
    if split_bytes < 1:
        raise ValueError("A split needs at least one byte.")
    ship_library(spark)

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                splits = _plan_splits(archive, split_bytes, max_record_bytes)
                yield pa.RecordBatch.from_pylist(
                    [split._asdict() for split in splits], _SPLIT_SCHEMA
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                records = _read_split(_Split(**split), strict, max_record_bytes)
                while rows := list(_take_until_size(records, _BATCH_BYTES)):
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    cores = spark.sparkContext.defaultParallelism
    archives = _list_archives(spark, folder).repartition(cores)
    splits = materialize(
        archives.mapInArrow(split_archives, from_arrow_schema(_SPLIT_SCHEMA))
    )
    repartitioned = splits.repartitionByRange(
        min(max(splits.count(), 1), 16 * cores), "archive", "start"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder and return its manifest of `archive` and `records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest integer id
    is stored as a response and the others as revisits of it. An archive is closed once it reaches
    `archive_bytes` uncompressed. Null HTML becomes an empty payload, long pages are not truncated,
    and a missing URL is written as about:blank. Duplicate rows produce duplicate records, and a page
    with a null id has no id field. Other columns are ignored, and empty input produces no archives.
    """
    ship_library(pages.sparkSession)
    folder = qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        sanitize_utf8(url_column).alias("url"),
        null_to_empty(html_column).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    payload_hash = F.unhex(F.sha2("payload", 256))
    duplicates = materialize(
        captures.groupBy(payload_hash.alias("key"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
    )
    original_id = F.col("same.original")
    is_revisit = (F.length("payload") >= min_revisit_bytes) & ~original_id.eqNullSafe(
        F.col("page_id")
    )
    annotated = lookup_join(captures, payload_hash, duplicates, "same").select(
        *captures.columns, F.when(is_revisit, original_id).alias("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        serialized = (
            _build_page_record(date, *(value.as_py() for value in row)) for row in rows
        )
        records = ((record, len(record)) for record in serialized)
        for first, name in zip(records, task_files.attempt_file_names()):
            archive_records = _take_until_size(chain([first], records), archive_bytes)
            count = _write_archive(f"{folder}/{name}.warc.zst", archive_records)
            yield pa.record_batch({"archive": [f"{name}.warc.zst"], "records": [count]})

    manifest = annotated.mapInArrow(write_partition, "archive string, records long")
    return task_files.commit_manifest(manifest, folder)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index the responses and revisits in `records`, resolving each revisit to its original payload.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1 in hex), `record_type`, `refers_to`
    (the page id of a revisit's response) and `url`. Size and digest are computed from the stored
    payload; they are null for a revisit whose response is missing from `records`.
    """
    record_type = F.col("record_type")
    fields = F.col("fields")
    captures = materialize(
        records.where(record_type.isin("response", "revisit")).select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            record_type,
            F.lit(None).cast("long").alias("refers_to"),
            "url",
            F.md5(
                F.when(record_type == "revisit", fields["warc-refers-to"]).otherwise(
                    F.col("record_id")
                )
            ).alias("key"),
        )
    )
    responses = captures.where(record_type == "response")
    revisits = captures.where(record_type == "revisit")
    payload_info = F.struct("page_id", "payload_bytes", "payload_digest")
    response_lookup = materialize(
        revisits.groupBy("key")
        .agg(F.count("*").alias("uses"))
        .join(responses, "key")
        .groupBy("key", "uses")
        .agg(F.max(payload_info).alias("stored"))
    )
    resolved = lookup_join(
        revisits, F.col("key"), response_lookup, "response"
    ).withColumns(
        {
            "payload_bytes": F.col("response.stored.payload_bytes"),
            "payload_digest": F.col("response.stored.payload_digest"),
            "refers_to": F.col("response.stored.page_id"),
        }
    )
    return responses.unionByName(resolved.drop("response")).drop("key")


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    manifest = task_files.read_manifest(spark, folder)
    if manifest is not None:
        location = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "archive")
        return manifest.select(location.alias("archive"))
    files = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter="*.warc.zst",
        recursiveFileLookup=True,
    )
    return files.select(F.col("path").alias("archive"))


def _take_until_size(sized_items: Iterator[tuple], limit: int) -> Iterator:
    """Yield items from (item, size) pairs until their cumulative size reaches `limit`."""
    for item, size in sized_items:
        yield item
        limit -= size
        if limit <= 0:
            return


def _plan_splits(archive: str, split_bytes: int, max_bytes: int) -> Iterator[_Split]:
    """Yield splits covering an archive. A corrupt frame is left for the last split's reader to report."""
    size = task_files.get_file_size(archive)
    reader = FrameReader(max_bytes)
    remaining = _Split(archive, 0, size, None)
    if size > split_bytes:
        with suppress(WarcError):
            for _ in _iter_split_frames(remaining, reader):
                if reader.offset - remaining.start >= split_bytes:
                    yield remaining._replace(end=reader.offset)
                    remaining = _Split(
                        archive, reader.offset, size, reader.dictionary_offset
                    )
    yield remaining


def _iter_split_frames(split: _Split, reader: FrameReader) -> Iterator[bytes]:
    """Load the split's dictionary, if any, then yield its compressed records."""
    offset = split.dictionary_offset
    dictionary_ranges = [] if offset is None else [(offset, offset + 1)]
    for start, end in [*dictionary_ranges, (split.start, split.end)]:
        with task_files.open_for_reading(split.archive, start) as stream:
            yield from reader.walk(stream, start, end)


def _read_split(
    split: _Split, strict: bool, max_bytes: int
) -> Iterator[tuple[dict, int]]:
    """Yield a (row, size) pair for each record in the split."""
    archive = split.archive
    reader = FrameReader(max_bytes)

    def handle_error(error: WarcError) -> tuple[dict, int]:
        if strict:
            raise WarcError(f"{archive} at byte {reader.offset}: {error}") from error
        return {"archive": archive, "offset": reader.offset, "error": str(error)}, len(
            archive
        )

    try:
        for frame in _iter_split_frames(split, reader):
            try:
                data = reader.decompress(frame)
                yield _record_to_row(
                    archive, reader.offset, warc_format.parse_record(data)
                ), len(data)
            except WarcError as error:
                if strict:
                    raise
                yield handle_error(error)
    except WarcError as error:
        yield handle_error(error)


def _record_to_row(archive: str, offset: int, record: warc_format.Record) -> dict:
    return {
        "archive": archive,
        "offset": offset,
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_head": record.http_head.decode("latin-1") or None,
        "payload": record.payload,
    }


def _build_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original_id: int | None
) -> bytes:
    """Build a record with an id derived from page id and payload, so revisits can reference it."""
    digest = warc_format.format_sha1_digest(hashlib.sha1(payload).digest())

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    block = _HTTP_HEADER_TEMPLATE % len(payload)
    if original_id is None:
        return warc_format.format_record(fields, block + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id),
    }
    return warc_format.format_record(fields, block)


def _write_archive(location: str, records: Iterator[bytes]) -> int:
    """Write the dictionary followed by one frame per record, and return the record count."""
    samples = list(
        _take_until_size(((record, len(record)) for record in records), _TRAINING_BYTES)
    )
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        # Too few records to train on. Fall back to a raw-content dictionary, which can be any text.
        dictionary = zstandard.ZstdCompressionDict(samples[0][:_DICTIONARY_BYTES])
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    with task_files.create(location) as file:
        file.write(warc_format.dictionary_frame(dictionary))
        for count, record in enumerate(chain(samples, records), 1):
            file.write(compressor.compress(record))
    return count
