"""Tests for WARC archives: round trips, third-party archives, and error handling.

The corrupt records in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from stallwise.llm import queries
from stallwise.llm.warc import build_capture_index, read_archives, write_archives
from stallwise.llm.warc_format import WarcError, parse_record
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    random_text,
    sample_rows,
)
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id long, url string, html string"

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Note: folded\r\n\tvalue\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_sample_pages_round_trip_byte_for_byte(spark, sample_dir, tmp_path):
    result = queries.archived_pages(spark, sample_dir, str(tmp_path))
    assert_matches_reference_sql(result, sample_dir, "pages", "archived_pages")
    records = read_archives(spark, f"{tmp_path}/archives")
    pages = sample_rows(sample_dir, "pages", "url", "html")
    assert_rows(
        records.select("url", "payload"), [(url, html.encode()) for url, html in pages]
    )

    # Any record can be decompressed independently, given its offset and the leading dictionary.
    record = records.orderBy("record_id").first()
    data = (tmp_path / "archives" / record.archive.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        data[record.offset :]
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
        record.payload + b"\r\n\r\n"
    )


def test_ignores_archives_from_failed_task_attempts(
    spark, tmp_path, first_attempts_lost
):
    pages = [(i, f"http://example.org/{i}", random_text(i, 30)) for i in range(10)]
    manifest = write_archives(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(2), str(tmp_path)
    )
    records = read_archives(spark, str(tmp_path)).select("url", "payload")
    assert_rows(records, [(url, html.encode()) for _, url, html in pages])
    assert len(list(tmp_path.glob("*.warc.zst"))) == 2 * manifest.count()


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, either_plan
):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\n" * 100
    texts = [
        large,
        small,
        large,
        small,
        large,
        warc_like,
        warc_like,
        random_text(1, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    pages = [(i, f"http://example.org/{i}", text) for i, text in enumerate(texts)]
    pages += [pages[0], pages[4], (None, None, large), (99, "a b\r\nWARC-Type: é", "")]
    pages_df = create_df(
        spark, [(*page, 1) for page in pages], f"{PAGES_SCHEMA}, payload int"
    )
    output_dir = f"{tmp_path}/out [1]"
    manifest = write_archives(pages_df.coalesce(1), output_dir, archive_bytes=3000)
    assert manifest.count() > 3 and sum(
        row.records for row in manifest.collect()
    ) == len(pages)

    def expected_index_row(page_id, url, text):
        payload = (text or "").encode()
        original_id = {large: 4, warc_like: 6}.get(text, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        url = {None: "about:blank", 99: "a%20b%0D%0AWARC-Type:%20%C3%A9"}.get(
            page_id, url
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            url,
        )

    # Orphan files left by a failed task attempt are not in the manifest.
    (tmp_path / "out [1]" / "part-lost.warc.zst").write_bytes(
        zstandard.compress(RECORD)[:-3]
    )
    assert_rows(
        build_capture_index(read_archives(spark, output_dir)),
        [expected_index_row(*page) for page in pages],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert build_capture_index(read_archives(spark, str(tmp_path))).collect() == []


def test_reads_third_party_archives(spark, tmp_path):
    archive_dir = tmp_path / "crawl [1]" / "100% deep"
    archive_dir.mkdir(parents=True)
    dict_compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    )
    no_size_compressor = zstandard.ZstdCompressor(write_content_size=False)
    block = bytes(400_000) + random.Random(0).randbytes(200_000)
    header = RECORD.partition(b"WARC-Block")[0]
    large_record = b"%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header,
        len(block),
        block,
    )
    archives = {
        "raw": make_skippable_frame(0x184D2A5D, RECORD)
        + dict_compressor.compress(RECORD),
        "plain": make_skippable_frame(0x184D2A50, b"note").join(
            map(no_size_compressor.compress, (large_record, RECORD))
        ),
        "empty": b"",
    }
    for name, content in archives.items():
        (archive_dir / f"{name}.warc.zst").write_bytes(content)
    records = read_archives(spark, str(archive_dir.parent)).select(
        "fields.note", "payload"
    )
    assert_rows(
        records, [("folded value", payload) for payload in (b"hello", b"hello", block)]
    )


def test_large_archive_is_split_across_tasks_with_correct_dictionaries(spark, tmp_path):
    notes = [random_text(i, 20) for i in range(3)]
    content, expected = b"", []
    for index, note in enumerate(notes):
        record = RECORD.replace(b"folded\r\n\tvalue", note.encode())
        dictionary = zstandard.ZstdCompressionDict(record) if index else None
        content += make_skippable_frame(0x184D2A5D, record) if index else b""
        for _ in range(40):
            expected.append((len(content), note))
            content += zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    (tmp_path / "joined.warc.zst").write_bytes(content)

    records = read_archives(spark, str(tmp_path), split_bytes=500)
    rows = records.selectExpr(
        "offset", "fields.note", "spark_partition_id() AS task"
    ).collect()
    assert sorted((row.offset, row.note) for row in rows) == expected
    assert all(
        len({row.task for row in rows if row.note == note}) > 1 for note in notes
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: 50", "Content-Length"),
        (b"Length: 5", b"Length: -4", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length"),
        (b"hello", b"jello", "digest"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri is missing"),
        (b"Note", b"WARC-Type", "twice"),
        (b"Note:", b"Note", "not a field"),
        (b"05Z", b"05", "UTC"),
    ],
    ids=range(11),
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORD.replace(old, new))


@pytest.mark.parametrize("split_bytes", [1, 10**6])
def test_corrupt_records_fail_job_or_become_error_rows(spark, tmp_path, split_bytes):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    frames = [
        valid_frame,
        valid_frame[:-1] + b"?",
        zstandard.compress(bytes(10**6)),
        valid_frame,
        valid_frame[:-9],
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames))
    with pytest.raises(
        PythonException, match=f"damaged.warc.zst at byte {len(valid_frame)}"
    ):
        read_archives(spark, str(tmp_path)).collect()

    limits = {"max_record_bytes": 1000, "split_bytes": split_bytes}
    rows = read_archives(spark, str(tmp_path), strict=False, **limits).collect()
    assert [row.offset for row in rows] == [sum(map(len, frames[:i])) for i in range(5)]
    assert [row.payload for row in rows] == [b"hello", None, None, b"hello", None]
    assert (
        "checksum" in rows[1].error
        and "larger" in rows[2].error
        and "ends" in rows[4].error
    )
