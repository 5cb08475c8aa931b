"""Compute 64-bit hashes of the words and word n-grams (shingles) in a batch of texts."""

import numpy as np

from tickflow.llm.ragged import Ragged, concat_ranges, flag_run_starts

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one hash per span, computed over all of its bytes."""
    n_blocks = (lengths + 7) // 8
    block_offsets = Ragged.of_lengths(8 * concat_ranges(0, n_blocks), n_blocks)
    span_indices = block_offsets.owners
    blocks = sliding_uint64(data)[starts[span_indices] + block_offsets.values]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[span_indices] - block_offsets.values, 8)
    ]
    block_hashes = mix64(
        blocks + (block_offsets.values + 1).astype(np.uint64) * ODD_MULTIPLIER
    )
    return block_offsets.sum_of(block_hashes, np.uint64) + lengths.astype(np.uint64)


def hash_byte_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return per-text hashes of the maximal byte runs selected by ``mask``, and a flat array of run lengths."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return (
        Ragged(
            hash_spans(texts.values, starts, lengths),
            np.searchsorted(starts, texts.offsets),
        ),
        lengths,
    )


def hash_lowercase_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Lowercase A-Z and hash the words delimited by ASCII whitespace using ``hash_byte_runs``."""
    data = texts.values
    lowercased = data | ((data - np.uint8(ord("A")) < 26) * np.uint8(0x20))
    return hash_byte_runs(
        Ragged(lowercased, texts.offsets), (data != 0x20) & (data - np.uint8(0x09) > 4)
    )


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each text. A non-empty sequence of fewer than ``n`` words yields one n-gram."""
    n_words = words.lengths
    padded_starts = words.offsets[:-1] + (n - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (n - 1) * (len(words) + 1), np.uint64)
    padded[concat_ranges(padded_starts, n_words)] = words.values
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes = hashes * ODD_MULTIPLIER + padded[shift : shift + len(hashes)]
    counts = np.maximum(n_words - n + 1, n_words > 0)
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(padded_starts, counts)]), counts
    )


def distinct(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in range(len(sorted_rows)):
        sorted_rows[row].sort()
    is_first = flag_run_starts(sorted_rows.values)
    is_first[sorted_rows.offsets[:-1][sorted_rows.lengths > 0]] = True
    return sorted_rows.where(is_first)
