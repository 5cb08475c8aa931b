"""Arrays and a priority queue that spill to disk, so a task can process data that does not fit in memory."""

import mmap
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from tickflow.llm.ragged import flag_run_starts


@dataclass(frozen=True)
class SpillSpace:
    """Allocator that backs arrays larger than ``memory_bytes`` with memory-mapped files in ``folder``.

    Arrays are processed ``chunk`` items at a time. The files are anonymous, so they are deleted when the
    array is released or the task exits. If ``folder`` is None, everything stays in memory.
    """

    folder: str | None
    memory_bytes: int = 8 << 20
    chunk: int = 1 << 16

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        n_bytes = length * np.dtype(dtype).itemsize
        if self.folder is None or n_bytes <= self.memory_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            file.truncate(n_bytes)
            return np.frombuffer(mmap.mmap(file.fileno(), n_bytes), dtype)

    def chunks(self, start: int, end: int) -> list[slice]:
        return [
            slice(offset, min(offset + self.chunk, end))
            for offset in range(start, end, self.chunk)
        ]

    def concatenate(self, arrays: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
        buffer = SpillBuffer(self, dtype)
        for array in arrays:
            buffer.append(array)
        return buffer.content


class SpillBuffer:
    """An append-only dynamic array allocated from a ``SpillSpace``."""

    def __init__(self, space: SpillSpace, dtype: np.dtype):
        self._space = space
        self._room = np.zeros(0, dtype)
        self._length = 0

    @property
    def content(self) -> np.ndarray:
        return self._room[: self._length]

    def append(self, items: np.ndarray) -> None:
        end = self._length + len(items)
        if end > len(self._room):
            content, self._room = self.content, self._space.zeros(
                2 * end, self._room.dtype
            )
            self._room[: self._length] = content
        self._room[self._length : end], self._length = items, end


class SuffixQueue:
    """A monotone priority queue of ``(suffix, lcp)`` tuples, FIFO within each priority.

    ``capacities`` gives the number of tuples each priority will receive, so each has a preallocated bucket
    that is filled from the front. Popping scans the buckets in order and stops at the first empty slot,
    which belongs to a tuple that has not been pushed yet. Once drained, the backing arrays are in sorted order.

    Suffixes must be positive. The first tuple in each bucket has its LCP set to the ``unknown`` sentinel.
    """

    def __init__(self, space: SpillSpace, capacities: np.ndarray, lcp_dtype: np.dtype):
        self._space = space
        self._head = 0
        self._look_ahead = 1
        self._starts, self._tails = (
            space.zeros(len(capacities) + 1, capacities.dtype) for _ in range(2)
        )
        np.cumsum(capacities, dtype=capacities.dtype, out=self._starts[1:])
        self._tails[:] = self._starts
        self.suffixes = space.zeros(int(self._starts[-1]), capacities.dtype)
        self.lcps = space.zeros(len(self.suffixes) + 1, lcp_dtype)
        self.unknown = np.iinfo(lcp_dtype).max

    def push(
        self,
        priorities: np.ndarray,
        suffixes: np.ndarray,
        lcps: np.ndarray | int | None,
    ) -> None:
        """Enqueue a batch of tuples. Tuples with the same priority must be contiguous."""
        if not len(priorities):
            return
        run_starts = np.flatnonzero(flag_run_starts(priorities))
        buckets = priorities[run_starts]
        counts = np.append(run_starts[1:], len(priorities)) - run_starts
        tails = self._tails[buckets]
        slots = np.repeat(tails - run_starts, counts) + np.arange(len(priorities))
        self._tails[buckets] = tails + counts
        self.suffixes[slots] = suffixes
        if lcps is not None:
            self.lcps[slots] = lcps
            self.lcps[tails[tails == self._starts[buckets]]] = self.unknown

    def has_all(self, priority: int) -> bool:
        return self._tails[priority] == self._starts[priority + 1]

    def pushed(self, priority: int) -> np.ndarray:
        """Return all suffixes pushed with ``priority`` so far, including those already popped."""
        return self.suffixes[self._starts[priority] : self._tails[priority]]

    def drain(self) -> Iterator[slice]:
        """Pop batches, yielding each as a slice into ``suffixes`` and ``lcps``. Pushing between batches is allowed."""
        while self._head < len(self.suffixes):
            lookahead = self.suffixes[self._head : self._head + self._look_ahead]
            min_index = int(lookahead.argmin())
            count = len(lookahead) if lookahead[min_index] else min_index
            if not count:
                raise RuntimeError(
                    "the queue lacks a tuple that its capacities promise"
                )
            self._look_ahead = min(4 * count + 256, self._space.chunk)
            self._head += count
            yield slice(self._head - count, self._head)

    def backwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over a drained queue in reverse, pairing each suffix with its LCP to the previous one in that order."""
        for chunk in reversed(self._space.chunks(0, len(self.suffixes))):
            yield self.suffixes[chunk][::-1].astype(np.intp), self.lcps[
                chunk.start + 1 : chunk.stop + 1
            ][::-1]
