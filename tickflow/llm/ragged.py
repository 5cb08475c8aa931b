"""Rows of unequal length in one NumPy array: the form in which tasks work on a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """The bytes of a string or binary column. A null is an empty row."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """The numbers of a list column. A null is an empty row."""
        return cls.of_lengths(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.cut(self.offsets[rows], self.lengths[rows])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """New rows out of stretches of ``values``."""
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values marked in ``keep``."""
        places = np.flatnonzero(keep)
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def sum_of(self, amounts: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Per row, the sum of ``amounts``, of which there is one for each value."""
        filled = self.lengths > 0
        sums = np.zeros(len(self), dtype)
        sums[filled] = np.add.reduceat(amounts, self.offsets[:-1][filled], dtype=dtype)
        return sums

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first element, and each one that differs from the one before it in any of ``columns``."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def make_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """A column of arrays of structs."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to at most ``limit`` plus the last one of the slice."""
    firsts = np.flatnonzero(
        flag_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def slice_by_text_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Slices of about ``max_bytes`` of text, which keep the temporary arrays of a task small."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into the ``text_portions`` of their column ``text``."""
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[rows]
