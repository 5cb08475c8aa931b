"""SentencePiece normalisation rules, such as NFKC, implemented as a byte-to-byte transducer.

A model file stores the rule patterns as a double-array trie (Aoe, "An efficient digital search algorithm
by using a double-array structure", 1989), followed by their null-terminated replacements.
"""

import numpy as np

from tickflow.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Bit fields of a 32-bit trie unit. A unit is either a transition or, if its top bit is set, a rule's output.
_LABEL_MASK = 0x800000FF
_HAS_LEAF_BIT = 0x100
_EXTENDED_OFFSET_BIT = 0x200
_OFFSET_SHIFT = 10
_VALUE_MASK = 0x7FFFFFFF


class CharacterMap:
    """Normalises text using leftmost-longest rule matching. Unmatched characters are left unchanged."""

    def __init__(self, compiled_map: bytes):
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        if not 0 < trie_bytes < len(compiled_map) - 4:
            raise ValueError("the normaliser's character map is damaged")
        self._units = np.frombuffer(
            compiled_map, "<u4", trie_bytes // 4, offset=4
        ).astype(np.int64)
        self._outputs = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_bytes)
        self._output_ends = np.flatnonzero(self._outputs == 0)
        offsets = (
            self._units
            >> _OFFSET_SHIFT
            << np.where(self._units & _EXTENDED_OFFSET_BIT, 8, 0)
        )
        self._targets = np.arange(len(self._units)) ^ offsets

    def apply(self, texts: Ragged) -> Ragged:
        """Return the normalised bytes of each text. Matches never cross text boundaries."""
        starts, ends, outputs = self._longest_rules(texts)
        is_selected = _select_leftmost_spans(starts, ends)
        starts = starts[is_selected]
        ends = ends[is_selected]
        outputs = outputs[is_selected]
        output_lengths = (
            self._output_ends[np.searchsorted(self._output_ends, outputs)] - outputs
        )

        # Interleave unchanged spans with replacements, gathering both from one concatenated array.
        offsets, lengths = np.empty((2, 2 * len(starts) + 1), np.int64)
        offsets[::2], offsets[1::2] = np.append(0, ends), len(texts.values) + outputs
        lengths[::2], lengths[1::2] = (
            np.append(starts, len(texts.values)) - offsets[::2],
            output_lengths,
        )
        shifts = lengths_to_offsets(output_lengths - (ends - starts))[
            np.searchsorted(starts, texts.offsets)
        ]
        return Ragged(
            np.concatenate([texts.values, self._outputs])[
                concat_ranges(offsets, lengths)
            ],
            texts.offsets + shifts,
        )

    def _longest_rules(
        self, texts: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and output offset of the longest match at each character that has one."""
        data = texts.values
        text_end = np.repeat(texts.offsets[1:], texts.lengths)
        ends, outputs = np.zeros((2, len(data)), np.int64)
        start = pos = np.flatnonzero((data & 0xC0) != 0x80)
        state = np.full(len(start), self._targets[0])
        while len(start):
            transition = state ^ data[pos]
            matched = np.flatnonzero(self._units[transition] & _LABEL_MASK == data[pos])
            start = start[matched]
            pos = pos[matched] + 1
            state = self._targets[transition[matched]]
            terminal = np.flatnonzero(self._units[transition[matched]] & _HAS_LEAF_BIT)
            ends[start[terminal]], outputs[start[terminal]] = (
                pos[terminal],
                self._units[state[terminal]] & _VALUE_MASK,
            )
            active = np.flatnonzero(pos < text_end[start])
            start = start[active]
            pos = pos[active]
            state = state[active]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


def _select_leftmost_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping spans that a greedy left-to-right scan would select."""
    is_selected = np.append(
        starts >= np.maximum.accumulate(np.append(0, ends))[:-1], True
    )
    next_span = np.searchsorted(starts, ends)
    frontier = np.flatnonzero(is_selected[:-1])
    while len(frontier):
        frontier = next_span[frontier]
        frontier = frontier[~is_selected[frontier]]
        is_selected[frontier] = True
    return is_selected[:-1]
