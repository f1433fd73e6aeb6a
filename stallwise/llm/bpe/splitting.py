"""Pre-tokenize a batch of texts into the words that byte-level BPE encodes independently.

A word is an English contraction, whitespace, or a run of letters, digits or other symbols with an
optional leading space. Each rule depends only on adjacent characters, so a whole batch is split
with a few vectorized operations, several times faster than matching one word at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from stallwise.llm.ragged import unflatten_bytes, flatten_bytes, concat_ranges

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)

# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Lazily populated cache of each code point's character class.
_CHAR_CLASSES = np.full(0x110000, _UNKNOWN, np.uint8)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts, returning a flat array of words and each text's offset into it.

    Each occurrence of a special token becomes a separate word.
    """
    data, offsets = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_starts = np.searchsorted(byte_offsets, offsets)
    special_starts, special_ends = np.searchsorted(
        byte_offsets, _find_special_tokens(special_tokens, data, offsets)
    )

    # Words cannot cross text or special token boundaries.
    boundaries = np.zeros(len(byte_offsets), bool)
    boundaries[np.concatenate([text_starts, special_starts, special_ends])] = True
    is_word_start = _find_word_starts(code_points, boundaries)
    is_word_start[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    word_starts = np.flatnonzero(is_word_start)
    return unflatten_bytes(data, byte_offsets[word_starts]), np.searchsorted(
        word_starts, text_starts
    )


def _find_word_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    char_classes = _kinds(code_points)
    is_word_start = boundaries.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; a plain space becomes its prefix.
    is_whitespace = char_classes == _SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def _kinds(code_points: np.ndarray) -> np.ndarray:
    char_classes = _CHAR_CLASSES[code_points]
    if char_classes.all():
        return char_classes
    for code_point in np.unique(code_points[char_classes == _UNKNOWN]):
        _CHAR_CLASSES[code_point] = _classify_char(chr(code_point))
    return _CHAR_CLASSES[code_points]


def _classify_char(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_special_tokens(
    tokens: Collection[bytes], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end byte offsets of special tokens, using leftmost-longest matching."""
    spans = []
    if tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            spans += (match.span() for match in pattern.finditer(data.data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2).T
