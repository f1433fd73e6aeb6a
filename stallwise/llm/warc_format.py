"""Serialize and parse WARC 1.1 records and Zstandard-compressed archives (`.warc.zst`).

An archive may start with a skippable frame containing a raw or compressed dictionary. Each record
is stored in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for a Zstandard frame, the 16 skippable frame types, and the dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY = 0x184D2A5D

# Fields required in every record, and additional required fields per record type.
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_MANDATORY_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
}

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)", re.DOTALL)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated record: fields keyed by lowercase name, any HTTP header block, and the payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given fields, adding the block digest and content length."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse `data` as exactly one record, validating its mandatory fields, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != _BLANK_LINE:
        raise WarcError("Content-Length does not match the record")
    block = body[: int(length)]
    _check_digest(fields, "warc-block-digest", block)

    http_head, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # Revisits and partial records declare the digest of a payload they do not fully contain.
    is_partial = "warc-segment-number" in fields or "warc-truncated" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_head, payload)


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable dictionary frame written at the start of an archive."""
    compressed = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", _DICTIONARY, len(compressed)) + compressed


class FrameReader:
    """Read an archive one frame at a time. `offset` is the byte offset of the current frame.

    Frame boundaries come from the block headers, so corrupt content affects only its own record.
    `dictionary_offset` is the byte offset of the active dictionary, if any.
    """

    def __init__(self, max_bytes: int):
        self.offset = 0
        self.dictionary_offset: int | None = None
        self._position = 0
        self._stream: BinaryIO = io.BytesIO()
        self._max_bytes = max_bytes
        self._decoder = zstandard.ZstdDecompressor()

    def walk(self, stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
        """Yield the compressed records that begin before `end`, from a stream positioned at `start`.

        Any dictionary encountered is loaded and stays active for subsequent calls.
        """
        self._stream, self._position = stream, start
        while self._position < end:
            self.offset = self._position
            magic_bytes = self._read(4)
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME:
                yield self._rest_of_frame(magic_bytes)
            elif magic in _SKIPPABLE:
                content = self._read(int.from_bytes(self._read(4), "little"))
                if magic == _DICTIONARY:
                    self._load_dictionary(content)
                    self.dictionary_offset = self.offset
            else:
                raise WarcError("no Zstandard frame starts here")

    def decompress(self, frame: bytes) -> bytes:
        """Decompress a frame, failing as soon as the output exceeds the size limit."""
        content = io.BytesIO()
        try:
            for chunk in self._decoder.read_to_iter(frame):
                if content.tell() + content.write(chunk) > self._max_bytes:
                    raise WarcError(
                        f"the record is larger than {self._max_bytes} bytes"
                    )
        except zstandard.ZstdError as error:
            raise WarcError(str(error)) from error
        return content.getvalue()

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(zstandard.FRAME_HEADER):
            self._decoder = zstandard.ZstdDecompressor()
            content = self.decompress(content)
        try:
            self._decoder = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise WarcError(f"the dictionary is damaged: {error}") from error

    def _rest_of_frame(self, prefix: bytes) -> bytes:
        prefix += self._read(1)
        parts = [prefix, self._read(zstandard.frame_header_size(prefix) - len(prefix))]
        is_last, has_checksum = False, prefix[4] & 4
        while not is_last:
            parts.append(self._read(3))
            header = int.from_bytes(parts[-1], "little")
            is_last = header & 1
            is_rle_block = header >> 1 & 3 == 1
            parts.append(self._read(1 if is_rle_block else header >> 3))
        return b"".join([*parts, self._read(4 if has_checksum else 0)])

    def _read(self, size: int) -> bytes:
        self._position += size
        if self._position - self.offset > self._max_bytes:
            raise WarcError(f"the frame is larger than {self._max_bytes} bytes")
        data = self._stream.read(size)
        if len(data) < size:
            raise WarcError("the archive ends inside a frame")
        return data


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    version, *lines = unfolded.split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("the record does not start with a known WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        if not (field := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"not a field: {line[:80]!r}")
        name = field[1].lower()
        value = field[2].strip(" \t")
        if name in fields and name in _MANDATORY_FIELDS:
            raise WarcError(f"{name} is given twice")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in (
        *_MANDATORY_FIELDS,
        *_MANDATORY_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise WarcError(f"{name} is missing")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("warc-date is not a UTC time")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a Base32 or hex digest field, if it is present and uses a supported algorithm."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(digest).decode().lower()
        if expected not in (base32, base32.rstrip("="), digest.hex()):
            raise WarcError(f"{name} does not match the content")
