"""A minimal acyclic finite-state transducer (FST) that maps a word's bytes to its token ids.

Each arc consumes a byte and emits the longest id prefix shared by all words that pass through it.
Emitting ids as early as possible lets common suffixes share states. The lexicon is stored as one
flat, memory-mapped array, so all workers on a machine share a single copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from stallwise.llm.bpe.vocabulary import Tokens
from stallwise.llm.ragged import flatten_bytes, lengths_to_offsets, concat_ranges

# Every word is terminated by the `_END` label, whose arc leads to the single accepting state.
_END, _LABELS, _ACCEPT = 256, 257, 0
_ENTRY_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal FST for a mapping of short words to token ids.

    Layout: the start state and arc count; the keys (state and label), target states and output
    offsets of the sorted arcs; and finally the outputs.
    """
    states: dict[tuple, int] = {(): _ACCEPT}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda word: word[0][depth]):
            subtree = list(group)
            prefix = (
                commonprefix([ids for _, ids in subtree])
                if subtree[1:]
                else subtree[0][1]
            )
            target = (
                _ACCEPT
                if label == _END
                else build_state(subtree, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state * _LABELS + arc[0], *arc[1:])
        for out_arcs, state in states.items()
        for arc in out_arcs
    ]
    buffer = [start, len(arcs)]
    buffer += (key for key, _, _ in arcs)
    buffer += (target for _, target, _ in arcs)
    buffer += lengths_to_offsets([len(output) for _, _, output in arcs]).tolist()
    buffer += (token for _, _, output in arcs for token in output)
    return np.array(buffer, _ENTRY_DTYPE).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped from a local file."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, _ENTRY_DTYPE, "r"))
        self.start, num_arcs = buffer[:2]
        self.keys, self.targets, self.output_offsets, self.outputs = np.split(
            buffer[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    def transduce(self, words: pa.Array) -> tuple[np.ndarray, Tokens]:
        """Look up words in one vectorized traversal, returning a match mask and the token ids."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(_ENTRY_DTYPE), offsets[1:], _END)
        found = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self.start, _ENTRY_DTYPE)
        words_by_step = [active[:0]]
        arcs_by_step = [active[:0]]
        while len(active):
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            active = active[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            words_by_step.append(active)
            arcs_by_step.append(arcs)
            states = self.targets[arcs]
            has_next = states != _ACCEPT
            found[active[~has_next]] = True
            active = active[has_next]
            positions = positions[has_next] + 1
            states = states[has_next]

        word_idx = np.concatenate(words_by_step)
        arcs = np.concatenate(arcs_by_step)
        starts = self.output_offsets[arcs]
        lengths = (self.output_offsets[arcs + 1] - starts) * found[word_idx]
        return found, (
            np.repeat(word_idx, lengths),
            self.outputs[concat_ranges(starts, lengths)],
        )
