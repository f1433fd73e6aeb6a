"""Pack documents into fixed-length rows of token ids using best-fit decreasing bin packing.

Only documents longer than a row are split, and no token is dropped. Each task tokenizes its
documents and packs a bounded number of tokens into each shard, so no shuffle is needed. A shard
holds thousands of documents, which keeps padding well under one percent.

A shard is two NumPy files. `<shard>.ids.npy` is the token id matrix, which can be memory-mapped.
`<shard>.layout.npz` holds `cu_seqlens`, the cumulative segment lengths of the flattened matrix;
`is_padding` for each segment; and `position_ids`, which restart at 0 in each segment.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm import task_files
from stallwise.llm.bpe import Tokenizer
from stallwise.llm.expressions import sanitize_utf8
from stallwise.llm.ragged import flatten_values, concat_ranges
from stallwise.sources.files import qualify_path

_MANIFEST_SCHEMA = "doc_id long, n_tokens long, doc_offset long, length long, row long, start long, shard string"


def write_packed_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    context_length: int = 2048,
    shard_tokens: int = 2**22,
    pad_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the shards and their manifest to a new folder, and return the manifest.

    The manifest has one row per segment: the integer `doc_id` and its `n_tokens`, the segment's
    `doc_offset` and `length`, and its location (`row`, `start` and `shard`). Only shards listed in
    the manifest belong to the output. A null or empty text gets one row of length 0 with a null
    location. Null ids are kept, duplicate rows are packed separately, and segments of equal length
    keep their order. Other columns are ignored, and empty input produces an empty manifest.
    """
    if context_length < 1 or shard_tokens < 1 or pad_id < 0:
        raise ValueError(
            "Rows and shards need room for a token, and pad_id cannot be negative."
        )
    folder = qualify_path(docs.sparkSession, folder)
    max_token_id = max(len(tokenizer.vocabulary.tokens) - 1, pad_id)
    id_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _iter_encoded_groups(batches, tokenizer, shard_tokens)
        for (doc_ids, token_ids), shard in zip(groups, task_files.attempt_file_names()):
            tokens, offsets = flatten_values(token_ids)
            segments = Segments(np.diff(offsets), context_length)
            if len(tokens):
                matrix = segments.matrix(tokens, id_dtype.type(pad_id))
                _write_shard(f"{folder}/{shard}", matrix, segments.layout())
            yield segments.manifest(doc_ids, shard)

    texts = docs.select(F.col(id_column).cast("long"), sanitize_utf8(text_column))
    return task_files.commit_manifest(
        texts.mapInArrow(pack_partition, _MANIFEST_SCHEMA), folder
    )


def load_shard(folder: str, shard: str) -> dict[str, np.ndarray]:
    """Load a shard's `input_ids`, `cu_seqlens`, `is_padding` and `position_ids` for training."""

    def load(suffix: str) -> np.ndarray | np.lib.npyio.NpzFile:
        with task_files.open_for_reading(f"{folder}/{shard}.{suffix}") as file:
            return np.load(io.BytesIO(file.read()))

    return {"input_ids": load("ids.npy"), **load("layout.npz")}


class CapacityTree:
    """Open rows indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def put(self, row: int, remaining: int) -> None:
        """Add a row with the given remaining capacity."""
        self._rows[remaining].append(row)
        self._update(remaining)

    def take(self, required: int) -> tuple[int, int] | None:
        """Pop the best fit for `required` as (row, remaining capacity), or None if no row fits."""
        if self._largest[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < required)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining

    def _update(self, remaining: int) -> None:
        largest = self._largest
        node = self._leaves + remaining
        largest[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            largest[node] = max(largest[2 * node], largest[2 * node + 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Pack segments longest first by best fit; return their offsets as row * capacity + start."""
    open_rows, row_count = CapacityTree(capacity), 0
    offsets = np.zeros(len(lengths), np.int64)
    for index, length in sorted(enumerate(lengths), key=lambda item: -item[1]):
        if length:
            row, remaining = open_rows.take(length) or (row_count, capacity)
            row_count = max(row_count, row + 1)
            offsets[index] = (row + 1) * capacity - remaining
            open_rows.put(row, remaining - length)
    return offsets


class Segments:
    """Documents split into segments that fit a row, with their offsets in the packed matrix."""

    def __init__(self, sizes: np.ndarray, width: int):
        segment_counts = np.maximum(-(-sizes // width), 1)
        self.width = width
        self.docs = np.repeat(np.arange(len(sizes)), segment_counts)
        self.doc_sizes = sizes[self.docs]
        self.doc_offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * width
        )
        self.lengths = np.minimum(self.doc_sizes - self.doc_offsets, width)
        self.places = best_fit_decreasing(self.lengths.tolist(), width)
        self.rows = int(self.places.max()) // width + 1

    def matrix(self, tokens: np.ndarray, pad_id: np.generic) -> np.ndarray:
        """Build the padded token id matrix from the concatenated tokens of all documents."""
        packed = np.full(self.rows * self.width, pad_id)
        src_offset = 0
        for dst_offset, length in zip(self.places.tolist(), self.lengths.tolist()):
            packed[dst_offset : dst_offset + length] = tokens[
                src_offset : src_offset + length
            ]
            src_offset += length
        return packed.reshape(self.rows, self.width)

    def layout(self) -> dict[str, np.ndarray]:
        """Return segment boundaries and position ids. A row's padding is a separate segment."""
        starts = self.places[self.lengths > 0]
        ends = np.append(self.places + self.lengths, self.rows * self.width)
        bounds = np.union1d(starts, ends).astype(np.int32)
        positions = np.arange(bounds[-1], dtype=np.int32) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        return {
            "cu_seqlens": bounds,
            "is_padding": ~np.isin(bounds[:-1], starts),
            "position_ids": positions.astype(np.min_scalar_type(self.width)).reshape(
                self.rows, -1
            ),
        }

    def manifest(self, doc_ids: pa.Array, shard: str) -> pa.RecordBatch:
        is_empty = self.lengths == 0
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(self.docs),
                "n_tokens": self.doc_sizes,
                "doc_offset": self.doc_offsets,
                "length": self.lengths,
                "row": pa.array(self.places // self.width, mask=is_empty),
                "start": pa.array(self.places % self.width, mask=is_empty),
                "shard": pa.array([shard] * len(is_empty), pa.string(), mask=is_empty),
            }
        )


def _iter_encoded_groups(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, shard_tokens: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield (document ids, token ids) groups, flushing each once it reaches `shard_tokens`."""
    buffered: list[tuple[pa.Array, pa.Array]] = []
    remaining = shard_tokens
    for batch in batches:
        doc_ids = batch.column(0)
        for ids in tokenizer.encode_portions(batch.column(1)):
            while len(ids):
                ends = np.cumsum(ids.value_lengths().to_numpy())
                count = min(int(np.searchsorted(ends, remaining)) + 1, len(ids))
                buffered.append((doc_ids[:count], ids[:count]))
                doc_ids = doc_ids[count:]
                ids = ids[count:]
                remaining = remaining - ends[count - 1]
                if remaining <= 0:
                    yield tuple(map(pa.concat_arrays, zip(*buffered)))
                    buffered, remaining = [], shard_tokens
    if buffered:
        yield tuple(map(pa.concat_arrays, zip(*buffered)))


def _write_shard(
    path_prefix: str, matrix: np.ndarray, layout: dict[str, np.ndarray]
) -> None:
    with task_files.create(f"{path_prefix}.ids.npy") as file:
        np.save(file, matrix)
    compressed = io.BytesIO()
    np.savez_compressed(compressed, **layout)
    with task_files.create(f"{path_prefix}.layout.npz") as file:
        file.write(compressed.getbuffer())
