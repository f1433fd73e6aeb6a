"""Byte-level BPE vocabulary and merge rules, with an exact implementation of BPE merging."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from stallwise.llm.ragged import flatten_bytes

# Parallel arrays of (word index, token id), with each word's tokens in order.
Tokens = tuple[np.ndarray, np.ndarray]

# Maximum word length in bytes for vectorized merging. Longer words are merged one at a time.
SHORT_WORD_LIMIT = 64

# Tokenizer file settings that this implementation requires or does not support.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_REQUIRED_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary:
    """A BPE vocabulary loaded from a JSON file in the tokenizers library's format.

    `tokens` maps each id to its bytes, and `specials` maps each added token to its id.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text("utf-8"))
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        self.specials = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }

        id_to_bytes = {token_id: text for text, token_id in self.specials.items()}
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        for token, token_id in ids.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

        merges = (
            rule.split() if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        table = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        self._pairs = pd.Index(self._pair_keys(table[:, 0], table[:, 1]))
        self._merged = table[:, 2].copy()
        self._byte_ids = np.array([ids[char] for char in alphabet], np.int32)

    def merge(self, words: pa.Array, indices: np.ndarray) -> Iterator[Tokens]:
        """Encode the words at `indices`, merging the lowest-rank pair first (leftmost on ties).

        Words with the same symbol count form a matrix and apply one merge each. Those that merged
        are then batched with the words one symbol shorter, so each width is processed once.
        """
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)[indices]
        for index in indices[lengths > SHORT_WORD_LIMIT]:
            ids = self._merge_long(
                self._byte_ids[data[offsets[index] : offsets[index + 1]]]
            )
            yield np.full(len(ids), index), ids

        max_width = int(lengths[lengths <= SHORT_WORD_LIMIT].max(initial=1))
        word_idx = indices[:0]
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_idx = indices[lengths == width]
            byte_ids = self._byte_ids[data[offsets[new_idx, None] + np.arange(width)]]
            word_idx = np.concatenate([word_idx, new_idx])
            symbols = np.concatenate([symbols, byte_ids])
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self._ranks(byte_ids[:, :-1], byte_ids[:, 1:])]
            )
            positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(positions)), positions] < len(self._merged)
            yield np.repeat(word_idx[~can_merge], width), symbols[~can_merge].ravel()
            word_idx = word_idx[can_merge]
            symbols, ranks = self._merge_at(
                symbols[can_merge], ranks[can_merge], positions[can_merge]
            )
        yield word_idx, symbols.ravel()

    def _merge_at(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row and recompute the ranks of the two adjacent pairs."""
        num_rows, width = ranks.shape
        rows = np.arange(num_rows)
        merged = self._merged[ranks[rows, positions]]
        symbols = np.delete(symbols, rows * (width + 1) + positions).reshape(
            num_rows, width
        )
        ranks = np.delete(ranks, rows * width + positions).reshape(num_rows, width - 1)
        symbols[rows, positions] = merged
        for pair_positions in (positions - 1, positions):
            row = np.flatnonzero((pair_positions >= 0) & (pair_positions < width - 1))
            col = pair_positions[row]
            ranks[row, col] = self._ranks(symbols[row, col], symbols[row, col + 1])
        return symbols, ranks

    def _merge_long(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge one word in O(n log n) time, using a heap of pairs and a linked list of symbols."""
        symbols = byte_ids.tolist()
        size = len(byte_ids)
        tombstone = -1
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or symbols[left] == tombstone or next_idx[left] == size:
                return None
            key = symbols[left] << 32 | symbols[next_idx[left]]
            return self._pairs.get_loc(key) if key in self._pairs else None

        ranks = self._ranks(byte_ids[:-1], byte_ids[1:]).tolist()
        heap = sorted(
            (rank, left) for left, rank in enumerate(ranks) if rank < len(self._merged)
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), tombstone
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for neighbour in (prev_idx[left], left):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return np.array([symbol for symbol in symbols if symbol != tombstone], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs (-1) wrap around to the uint32 maximum."""
        ranks = self._pairs.get_indexer(self._pair_keys(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _byte_level_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    visible = (byte != 32 and chr(byte).isprintable() for byte in range(256))
    return [
        chr(byte if is_visible else next(unused_code_points))
        for byte, is_visible in enumerate(visible)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = {"use_regex": True, **(spec["pre_tokenizer"] or {})}
    if (
        model.get("type", "BPE") != "BPE"
        or spec["normalizer"]
        or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        or any(
            pre_tokenizer.get(name) != value
            for name, value in _REQUIRED_PRE_TOKENIZER.items()
        )
        or any(
            added.get(name)
            for added in spec["added_tokens"]
            for name in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )
