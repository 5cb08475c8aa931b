"""Suffix array and LCP array construction for one task's text, using external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) with the priority queues and LCP induction of Bingmann,
Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013). A suffix is *S-type* if it
sorts before the next one and *L-type* otherwise; an S-type suffix after an L-type one is *LMS* (leftmost
S-type). Given the sorted LMS suffixes, one pass over a queue sorts the L-type suffixes and a second sorts
the S-type ones. LMS suffixes are sorted by naming the LMS substrings and recursing on the names. Recursion
stops once the names fit in memory: nearly all are then distinct, so a queue would pop very small batches.

Longest common prefix (LCP) lengths are measured in bytes of the original text at every recursion level, up
to a cap. A queue entry derives its LCP from the entry that induced it. Direct comparison is only needed for
the first entry of each priority, entries inside single-symbol runs, and the LMS suffixes of the base case.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickflow.llm.ragged import Ragged, slice_by_size, concat_ranges, flag_run_starts
from tickflow.llm.spill import SpillSpace, SuffixQueue

SuffixBatches = Iterable[tuple[np.ndarray, np.ndarray | int | None]]


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, space: SpillSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array in chunks, with each suffix's LCP to its predecessor, capped at ``max_lcp``."""
    if len(text):
        windows = sliding_window_view(
            space.concatenate([text, np.zeros(max_lcp, np.uint8)], np.uint8), max_lcp
        )
        for suffixes, lcps in (
            _RecursionLevel(text, 256, None, windows, space).sort().backwards()
        ):
            yield suffixes - 1, lcps


class _RecursionLevel:
    """One level of the SA-IS recursion. Positions are 1-based; below the top level, ``origins`` maps them to the text.

    ``keys`` holds ``2 * symbol``, plus 1 for an S-type suffix, so key order matches bucket order.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        n_symbols: int,
        origins: np.ndarray | None,
        windows: np.ndarray,
        space: SpillSpace,
    ):
        self.origins = origins
        self.windows = windows
        self.space = space
        self.length = len(symbols)
        self.n_keys = 2 * n_symbols
        self.cap = windows.shape[1]
        self.index_type = np.int32 if len(windows) < 1 << 30 else np.int64
        self.lcp_type = np.min_scalar_type(self.cap + 1)
        self.keys = space.zeros(
            self.length + 2, np.int16 if self.n_keys < 1 << 15 else self.index_type
        )
        self.keys[[0, -1]] = -1
        for chunk in reversed(space.chunks(0, self.length)):
            doubled = 2 * symbols[chunk].astype(self.keys.dtype)
            run_starts = np.flatnonzero(flag_run_starts(doubled))
            is_s_type = doubled[run_starts] < np.append(
                doubled[run_starts[1:]], self.keys[chunk.stop + 1]
            )
            self.keys[1:][chunk] = doubled + np.repeat(
                is_s_type, np.diff(run_starts, append=len(doubled))
            )

    def sort(self) -> SuffixQueue:
        """Return a drained queue of all suffixes in descending order."""
        chunks = self.space.chunks(0, self.length)
        lms_chunks = (
            chunk.start
            + 1
            + np.flatnonzero(self.keys[1:][chunk] & ~self.keys[chunk] & 1)
            for chunk in chunks
        )
        lms = self.space.concatenate(
            chain(lms_chunks, [[self.length + 1]]), self.index_type
        )
        capacities = self._capacities(lms[:-1])
        return self._induce(
            self._sorted_valleys(lms, capacities), capacities, with_lcps=True
        )

    def _zeros(self, length: int) -> np.ndarray:
        return self.space.zeros(length, self.index_type)

    def _in_text(self, positions: np.ndarray) -> np.ndarray:
        return positions - 1 if self.origins is None else self.origins[positions - 1]

    def _capacities(self, lms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the entries per priority for the ascending pass (L-type and LMS only) and the descending pass."""
        ascending_counts = self._zeros(self.n_keys)
        total_counts = self._zeros(self.n_keys)
        one = self.index_type(1)
        for chunk in self.space.chunks(1, self.length + 1):
            np.add.at(total_counts, self.keys[chunk], one)
        ascending_counts[::2] = total_counts[::2]
        for chunk in self.space.chunks(0, len(lms)):
            np.add.at(ascending_counts, self.keys[lms[chunk]], one)
        return ascending_counts, total_counts[::-1]

    def _sorted_valleys(
        self, lms: np.ndarray, capacities: tuple[np.ndarray, np.ndarray]
    ) -> SuffixBatches:
        """Return the LMS suffixes in ascending order, with LCPs. ``lms`` ends with the sentinel position."""
        chunks = self.space.chunks(0, len(lms) - 1)
        if not chunks:
            return []
        unsorted = (
            (lms[chunk][_stable_argsort(self.keys[lms[chunk]])], None)
            for chunk in chunks
        )
        names, n_names = self._names(
            lms, self._induce(unsorted, capacities, with_lcps=False)
        )
        if 8 * len(names) <= self.space.memory_bytes:
            order = _sort_by_prefix_doubling(names)
            return (
                (lms[order[chunk]], np.iinfo(self.lcp_type).max) for chunk in chunks
            )
        origins = self.space.concatenate(
            (self._in_text(lms[chunk]) for chunk in chunks), self.index_type
        )
        reduced = _RecursionLevel(
            names, n_names, origins, self.windows, self.space
        ).sort()
        return ((lms[suffixes - 1], lcps) for suffixes, lcps in reduced.backwards())

    def _names(
        self, lms: np.ndarray, substring_queue: SuffixQueue
    ) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (dense rank) of each LMS substring and the number of distinct names."""
        names = self._zeros(len(lms) - 1)
        lms_id_by_position = self._zeros(self.length + 1)
        for chunk in self.space.chunks(0, len(names)):
            lms_id_by_position[lms[chunk]] = np.arange(chunk.start, chunk.stop) + 1
        n_names, previous = 0, (0, 0)
        for suffixes, _ in substring_queue.backwards():
            lms_ids = lms_id_by_position[suffixes]
            if not len(lms_ids := lms_ids[lms_ids > 0].astype(np.intp)):
                continue
            starts = lms[lms_ids - 1]
            lengths = lms[lms_ids] - lms[lms_ids - 1] + 1
            previous_starts = np.append(previous[0], starts[:-1])
            compare_lengths = np.where(
                lengths == np.append(previous[1], lengths[:-1]), lengths, 0
            )
            ranks = n_names + np.cumsum(
                (compare_lengths == 0)
                | self._differ(starts, previous_starts, compare_lengths)
            )
            names[lms_ids - 1] = ranks - 1
            n_names = int(ranks[-1])
            previous = (starts[-1], lengths[-1])
        return names, n_names

    def _differ(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of equal-length substrings differs in any key."""
        differs = np.empty(len(starts), bool)
        for chunk in slice_by_size(lengths, self.space.chunk):
            left, right = (
                self.keys[concat_ranges(offsets[chunk], lengths[chunk])]
                for offsets in (starts, other_starts)
            )
            differs[chunk] = Ragged.of_lengths(left, lengths[chunk]).sum_of(
                left != right, bool
            )
        return differs

    def _induce(
        self,
        lms_batches: SuffixBatches,
        capacities: tuple[np.ndarray, np.ndarray],
        with_lcps: bool,
    ) -> SuffixQueue:
        ascending, descending = (
            SuffixQueue(self.space, sizes, self.lcp_type) for sizes in capacities
        )
        for suffixes, lcps in chain(
            [(np.array([self.length]), np.zeros(1, self.lcp_type))], lms_batches
        ):
            ascending.push(self.keys[suffixes], suffixes, lcps)
        self._sweep(ascending, mirrored=False, with_lcps=with_lcps)

        for suffixes, lcps in ascending.backwards():
            keys = self.keys[suffixes]
            is_l_type = (keys & 1) == 0
            descending.push(
                self.n_keys - 1 - keys[is_l_type],
                suffixes[is_l_type],
                lcps[is_l_type] if with_lcps else None,
            )
        self._sweep(descending, mirrored=True, with_lcps=with_lcps)
        return descending

    def _sweep(self, queue: SuffixQueue, mirrored: bool, with_lcps: bool) -> None:
        """Drain the queue, pushing the suffix one position before each entry if its priority is even."""

        def get_priorities(positions: np.ndarray) -> np.ndarray:
            return (
                self.n_keys - 1 - self.keys[positions]
                if mirrored
                else self.keys[positions]
            )

        last_inducer = self._zeros(self.n_keys * with_lcps)
        range_minima = _RangeMinima(queue.lcps)
        for batch in queue.drain():
            popped = queue.suffixes[batch].astype(np.intp)
            preceding = popped - 1
            popped_priorities = get_priorities(popped)
            priorities = get_priorities(preceding)
            inducers = np.flatnonzero(
                ((priorities & 1) == 0)
                & (priorities != popped_priorities)
                & (preceding > 0)
            )
            inducers = inducers[_stable_argsort(priorities[inducers])]
            priorities = priorities[inducers]
            preceding = preceding[inducers]
            lcps = None
            if with_lcps:
                self._compare_firsts(queue, batch)
                ends = batch.start + inducers + 1
                run_starts = np.flatnonzero(flag_run_starts(priorities))
                starts = np.concatenate([ends[:1], ends[:-1]])
                starts[run_starts] = last_inducer[priorities[run_starts]]
                last_inducer[priorities[run_starts - 1]] = ends[run_starts - 1]
                stride = self._in_text(preceding + 1) - self._in_text(preceding)
                lcps = np.minimum(
                    stride + range_minima.of(batch, starts, ends), self.cap
                )
            queue.push(priorities, preceding, lcps)
            if not queue.has_all(popped_priorities[-1]):
                self._push_runs(queue, popped_priorities[-1])

    def _push_runs(self, queue: SuffixQueue, priority: int) -> None:
        """Fill the bucket at the head of the queue, whose remaining entries can only be induced from within it.

        Each existing entry ends a single-symbol run. Regular induction would need one batch per position.
        Once all pending runs fit in one chunk, they advance several positions per iteration.
        """
        key = self.keys[queue.pushed(priority)[0]]
        n_steps = 8
        n_done = 0
        while len(pending := queue.pushed(priority)[n_done:]):
            frontier = pending[: self.space.chunk].astype(np.intp)
            n_steps = max(min(4 * n_steps, self.space.chunk // len(pending)), 1)
            suffixes = frontier - np.arange(1, n_steps + 1)[:, None]
            in_run = np.logical_and.accumulate(
                self.keys.take(suffixes, mode="clip") == key
            )
            queue.push(np.full(in_run.sum(), priority), suffixes[in_run], queue.unknown)
            n_done += len(frontier) + in_run[:-1].sum()

    def _compare_firsts(self, queue: SuffixQueue, batch: slice) -> None:
        """Compute a batch's unknown LCPs by comparing the text directly."""
        slots = batch.start + np.flatnonzero(queue.lcps[batch] == queue.unknown)
        if len(slots):
            current = self._in_text(queue.suffixes[slots])
            previous = self._in_text(queue.suffixes[slots - 1])
            differs = np.ones((len(slots), self.cap + 1), bool)
            np.not_equal(
                self.windows[current], self.windows[previous], out=differs[:, :-1]
            )
            bytes_left = len(self.windows) - 1 - np.maximum(current, previous)
            queue.lcps[slots] = np.minimum(differs.argmax(axis=1), bytes_left) * (
                slots > 0
            )


class _RangeMinima:
    """Range minimum queries over popped LCPs, using a sparse table per batch and a monotonic stack of earlier values."""

    def __init__(self, lcps: np.ndarray):
        self._lcps = lcps
        self._stairs = np.zeros(0, np.intp)

    def of(self, batch: slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``lcps[start:end]`` ending in ``batch``. Must be called for every batch, in order."""
        stack = self._stairs
        values = np.concatenate([self._lcps[stack], self._lcps[batch]])
        shift = len(stack) - batch.start
        table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        table[0] = values
        for level in range(len(table) - 1):
            np.minimum(
                table[level, : -(1 << level)],
                table[level, 1 << level :],
                out=table[level + 1, : -(1 << level)],
            )

        cross_batch = np.flatnonzero(starts < batch.start)
        low, high = starts + shift, ends + shift
        low[cross_batch] = np.searchsorted(stack, starts[cross_batch])
        level = np.frexp((high - low).astype(np.float32))[1].astype(np.intp) - 1
        row_offset = level * len(values)

        running_min = np.minimum.accumulate(values[::-1])
        retained = len(values) - 1 - np.flatnonzero(flag_run_starts(running_min))[::-1]
        self._stairs = np.concatenate(
            [
                stack[retained[retained < len(stack)]],
                retained[retained >= len(stack)] - shift,
            ]
        )
        return np.minimum(
            table.take(row_offset + low), table.take(row_offset + high - (1 << level))
        )


def _sort_by_prefix_doubling(names: np.ndarray) -> np.ndarray:
    """Build the suffix array of a string of ranks in memory by prefix doubling."""
    ranks = names.astype(np.int64) + 1
    prefix_length = 1
    while True:
        pairs = ranks * (len(ranks) + 1)
        pairs[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(pairs)
        ranks[order] = np.cumsum(flag_run_starts(pairs[order]))
        if ranks[order[-1]] == len(ranks):
            return order
        prefix_length *= 2


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort by packing each key's index into its low bits and sorting."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
