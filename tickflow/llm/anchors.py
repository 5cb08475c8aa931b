"""Split texts into overlapping segments so that identical byte windows always get the same key.

A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings (Roberts, Hayes,
Hunt, Mount and Yorke, "Reducing storage requirements for biological sequence comparison", 2004). It
depends only on the window's content, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from tickflow.llm.ragged import Ragged, concat_ranges, flag_run_starts
from tickflow.llm.shingles import ODD_MULTIPLIER, sliding_uint64

_WINDOWS_PER_CHUNK = 1 << 15
_LOW_32_BITS_MASK = (1 << 32) - 1

# Periodic text has a single anchor. Capping its occurrences per segment yields short, identical segments.
_MAX_OCCURRENCES = 32


class Segments(NamedTuple):
    """Runs of windows sharing an ``anchor``. A run can contain duplicate windows only if ``recurs`` is true."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(texts: Ragged, window: int, anchor_bytes: int) -> Segments:
    """Split texts into segments that cover each sliding window of ``window`` bytes exactly once."""
    run_starts, anchor_positions, anchors = _find_anchor_runs(
        texts.values, window, anchor_bytes
    )

    rows = np.flatnonzero(texts.lengths >= window)
    low = texts.offsets[rows]
    high = texts.offsets[rows + 1] - window + 1
    first_run = np.searchsorted(run_starts, low, "right") - 1
    n_runs = np.searchsorted(run_starts, high) - first_run
    run_ids = concat_ranges(first_run, n_runs)
    row_ids = np.repeat(rows, n_runs)
    starts = np.maximum(run_starts[run_ids], np.repeat(low, n_runs))
    ends = np.minimum(
        np.append(run_starts, len(texts.values))[run_ids + 1], np.repeat(high, n_runs)
    )

    indices = np.arange(len(run_ids))
    occurrence = indices - np.maximum.accumulate(
        indices * flag_run_starts(row_ids, anchors[run_ids])
    )
    first = np.flatnonzero(occurrence % _MAX_OCCURRENCES == 0)
    last = np.append(first, len(run_ids))[1:] - 1
    return Segments(
        row_ids[first],
        starts[first] - texts.offsets[row_ids[first]],
        ends[last] - starts[first],
        anchors[run_ids[first]],
        anchor_positions[run_ids[last]] != anchor_positions[run_ids[first]],
    )


def flag_candidate_duplicates(texts: Ragged, window: int) -> np.ndarray:
    """Flag each window that shares its hash with another. Every text must be at least ``window`` bytes long."""
    if not len(texts):
        return np.zeros(0, bool)
    hashes = _hash_substrings(texts.values, window)[
        concat_ranges(texts.offsets[:-1], texts.lengths - window + 1)
    ]
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes)))
    is_run_start = flag_run_starts(sorted_keys >> index_bits)
    is_candidate = np.empty(len(hashes), bool)
    is_candidate[sorted_keys & ((1 << index_bits) - 1)] = ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_candidate


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the start, anchor position and anchor hash of each run of windows sharing a leftmost minimizer."""
    chunk_runs = [(np.zeros(0, np.int64),) * 3]
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1],
            anchor_bytes,
        )
        minimizers = _sliding_minima(
            hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes)),
            window - anchor_bytes + 1,
        )
        starts = np.flatnonzero(flag_run_starts(minimizers))
        positions = minimizers[starts] & _LOW_32_BITS_MASK
        chunk_runs.append(
            (chunk_start + starts, chunk_start + positions, hashes[positions])
        )
    columns = list(map(np.concatenate, zip(*chunk_runs)))
    return [column[flag_run_starts(columns[1])] for column in columns]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    words = sliding_uint64(data) * ODD_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = np.full(len(data) - length + 1, length, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
